"""Loads of new arrivals end where one full load ends, read no old rows and keep earlier states readable."""

from __future__ import annotations

from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest

from regiostat import schemas
from regiostat.plans import queries
from regiostat.plans.arrivals_job import ArrivalsLoad, fact_history
from tests import fixtures as fx

COMPARED = ["fact_id", "state_id", "population_year", "gdp_year", "population", "gdp_thousands", "gdp_per_capita",
            "gdp_per_capita_rank"]
T1, T2, T3 = datetime(2025, 1, 1), datetime(2025, 4, 1), datetime(2025, 8, 1)


def inputs_from(inputs, **changed):
    names = ("fetch_runs", "measure_rows", "place_feed", "region_feed", "fact_store")
    return SimpleNamespace(**{n: changed.get(n, getattr(inputs, n)) for n in names})


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def feeds(spark):
    """Three runs of one vintage and one of another; run 2 is newer than run 1 but run 1's rows land last."""
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023), (2, "ok", 24, 2024, 2023), (3, "ok", 48, 2024, 2023),
                                 (4, "ok", 0, 2023, 2022)])
    rows = [  # day landed, row, run, dataset, pos, place, value
        (1, 1, 2, "population", 1, "11", "100"), (1, 2, 2, "gdp", 1, "11", "500"),
        (1, 3, 4, "population", 1, "11", "90"), (1, 4, 4, "gdp", 1, "11", "450"),
        (1, 5, 3, "population", 1, "11", "300"), (1, 6, 2, "population", 2, "12", "200"),
        (5, 7, 1, "population", 1, "11", "1"), (5, 8, 1, "gdp", 1, "11", "1"),       # older run: replaces nothing
        (5, 9, 2, "gdp", 2, "12", "800"),                                            # completes run 2 for place 12
        (9, 10, 3, "gdp", 1, "11", "900"),                                           # run 3 is complete at last
    ]
    measures = spark.createDataFrame(
        [(row, run, dataset, pos, place, "n", v, fx.T0, fx.T0 + timedelta(days=day))
         for day, row, run, dataset, pos, place, v in rows], schemas.MEASURE_ROWS)
    places = fx.place_feed(spark, [(1, 1, 0, "11", "AA", "Um", None), (2, 3, 0, "12", "AB", "Dois", None)])
    return SimpleNamespace(fetch_runs=runs, measure_rows=measures, place_feed=places,
                           region_feed=fx.region_feed(spark, [(1, 1, 0, "x", "A", "Alfa")]),
                           fact_store=spark.createDataFrame([], schemas.FACT_STORE))


def figures(snapshot):
    rows = snapshot.read("facts", schemas.FACT_STORE).collect()
    return {(r.state_id, r.population_year): (r.population, float(r.gdp_thousands), r.gdp_per_capita_rank)
            for r in rows}


def test_late_rows_old_runs_and_places_listed_later(spark, feeds, tmp_path):
    load = ArrivalsLoad(spark, feeds, f"{tmp_path}/w")
    day = [fx.T0 + timedelta(days=d) for d in range(11)]
    first = load.load(day[2], until=fx.T0 + timedelta(hours=20))     # before any row landed but with run 1's list
    assert figures(first) == {} and {r.run_id for r in load.failed_runs().collect()} == {1, 4}
    second = load.load(day[2], until=day[2])
    assert figures(second) == {(11, 2024): (100, 500.0, 1), (11, 2023): (90, 450.0, 1)}
    third = load.load(day[6], until=day[6])     # place 12 gets its GDP and is listed by run 3
    assert figures(third) == {(11, 2024): (100, 500.0, 1), (12, 2024): (200, 800.0, 2), (11, 2023): (90, 450.0, 1)}
    unchanged = [f for f in second.folders("facts") if "population_year=2023" in f]
    assert unchanged and set(unchanged) < set(third.folders("facts"))
    fourth = load.load(day[10])
    assert figures(fourth)[11, 2024] == (300, 900.0, 2)
    report = {(r.run_id, r.source, r.record_id, r.empty_measures) for r in load.failed_runs().collect()}
    assert report == {(1, "regions", 1, None)}
    one = ArrivalsLoad(spark, feeds, f"{tmp_path}/one")
    assert figures(one.load(day[10])) == figures(fourth)


def test_two_loads_at_once_are_refused(spark, feeds, tmp_path):
    store = ArrivalsLoad(spark, feeds, f"{tmp_path}/w").store
    one, other = store.begin(), store.begin()
    store.commit(one)
    with pytest.raises(RuntimeError):
        store.commit(other)
