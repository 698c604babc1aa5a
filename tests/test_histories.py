"""Histories of places, yearly growth, faults of runs, line numbers and later columns (all rows are made up)."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F
from regiostat.operators import dimensions, facts
from regiostat.operators.ranking import line_numbers_by_rank
from tests.fixtures import T0, fetch_runs, measure_rows, place_feed, region_feed


def test_a_place_gets_a_version_with_each_change(spark):
    # Run 9 is the earliest: runs count in order of time, not of their ids.
    runs = fetch_runs(spark, [(9, "ok", 0, 2024, 2023), (2, "ok", 1, 2024, 2023), (3, "ok", 2, 2024, 2023),
                              (4, "ok", 3, 2024, 2023)])
    places = spark.createDataFrame(
        [(9, 11, "AA", "Alto", 1), (2, 11, "AA", "Alto", 1), (3, 11, "AA", "Alto", None), (4, 11, "AA", "Alto", 1),
         (9, 12, None, "Baixo", None), (4, 12, None, "Baixo", None)],
        "run_id long, state_id long, state_code string, state_name string, region_id int")
    hour = lambda n: T0 + timedelta(hours=n)
    got = dimensions.place_history(places, runs).orderBy("state_id", "version").collect()
    assert [tuple(r) for r in got] == [
        (11, 1, "AA", "Alto", 1, hour(0), hour(2)), (11, 2, "AA", "Alto", None, hour(2), hour(3)),
        (11, 3, "AA", "Alto", 1, hour(3), None), (12, 1, None, "Baixo", None, hour(0), None)]


def test_growth_needs_the_year_before(spark):
    ranked = spark.createDataFrame(
        [(1, 2020, 2019, 100, 50.0, 500.0, 3), (1, 2021, 2020, 102, 50.0, None, None), (1, 2023, 2022, 110, 60.0, 1.0, 1),
         (1, 2022, 2020, 7, 7.0, 7.0, 7), (2, 2020, 2019, 0, 10.0, None, 5), (2, 2021, 2020, 5, 5.0, 1.0, 2)],
        "state_id long, population_year int, gdp_year int, population long, gdp_thousands double, "
        "gdp_per_capita double, gdp_per_capita_rank int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in facts.yearly_development(ranked).collect()}
    none = (None,) * 4
    assert got == {(1, 2020, 2019): none, (1, 2021, 2020): (0.02, 0.0, None, None), (1, 2023, 2022): none,
                   (1, 2022, 2020): none, (2, 2020, 2019): none, (2, 2021, 2020): (None, -0.5, None, 3)}


def test_line_numbers_with_mostly_unranked_and_equal_rows(spark):
    df = spark.range(4000).selectExpr(
        "id", "CAST(id % 2 AS INT) AS g", "CASE WHEN id % 5 = 0 THEN CAST(id % 3 AS INT) END AS rank")
    order = [F.col("rank").asc_nulls_last(), F.col("id").desc()]
    want = df.withColumn("line", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    got = line_numbers_by_rank(df, ["g"], "rank", order[1:], "line").select(*want.columns)
    assert got.exceptAll(want).count() == 0 and got.count() == 4000
