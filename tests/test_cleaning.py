"""Cleaning rules: number parsing, ids, names and the strict/lenient differences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regiostat.functions.text import parse_locale_number, strip_ws, truncated_id
from regiostat.operators import cleaning
from tests import fixtures as fx


@pytest.mark.parametrize("text, expected", [
    ("1234567", 1234567.0), ("1.234.567", 1234567.0), ("1.234.567,89", 1234567.89),
    ("1234.5", 12345.0), ("-1.000", -1000.0), ("0", 0.0), (" 12 ", 12.0),
    ("Valor", None), ("...", None), ("-", None), ("X", None), ("1,2,3", None), ("1d", None),
    ("n/d", None), ("", None), (None, None), ("nan", None), ("inf", None),
])
def test_parse_locale_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(parse_locale_number(F.col("v"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("text, expected", [
    ("12", 12), (" 12 ", 12), ("12.0", 12), ("12.7", 12), ("-3.9", -3), ("9900017.0", 9900017),
    ("Código", None), ("XX", None), ("-", None), ("", None), (None, None), ("1e3", None), ("1.2.3", None),
])
def test_truncated_id(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(truncated_id(F.col("v"))).first()[0]
    assert got == expected


def test_strip_ws_keeps_inner_text(spark):
    # Made-up names with tabs, newlines and inner spaces.
    rows = spark.createDataFrame([("\t Estado  Um \n",), (None,)], "v string")
    assert [r[0] for r in rows.select(strip_ws(F.col("v"))).collect()] == ["Estado  Um", None]


def test_clean_measure_drops_header_and_junk_and_keeps_repeats(spark):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023), (2, "failed", 1, 2024, 2023)])
    rows = fx.measure_rows(spark, [
        (1, 1, "population", 0, "Código", "Local", "Valor"),
        (2, 1, "population", 1, " 11 ", " Um\t", "1.000"),
        (2, 1, "population", 1, " 11 ", " Um\t", "1.000"),      # redelivered copy
        (3, 1, "population", 2, "11", "Um", "2.000"),           # repeated place
        (4, 1, "gdp", 1, "11.0", "Um", "n/d"),
        (5, 2, "gdp", 1, "11", "Um", "5"),                      # failed run
    ])
    got = cleaning.clean_measure(rows, runs).orderBy("row_id").collect()
    assert [(r.row_id, r.state_id, r.state_name, r.value) for r in got] == [
        (2, 11, "Um", 1000.0), (3, 11, "Um", 2000.0)]
    rejects = cleaning.measure_rejects(rows, runs).orderBy("row_id").collect()
    assert [(r.row_id, r.reason) for r in rejects] == [(1, "bad_place"), (4, "bad_value")]


def test_strict_measure_fails_run_without_gdp(spark):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023), (2, "ok", 1, 2024, 2023)])
    rows = fx.measure_rows(spark, [
        (1, 1, "population", 1, "11", " Um ", "1.000"),
        (2, 1, "gdp", 1, "11", " Um ", "1.000"),
        (3, 2, "population", 1, "12", "Dois", "1.000"),
    ])
    got = cleaning.clean_measure_strict(rows, runs).collect()
    assert sorted((r.row_id, r.state_name) for r in got) == [(1, " Um "), (2, " Um ")]
    failed = cleaning.measure_strict_failures(rows, runs).collect()
    assert [(r.run_id, r.empty_measures) for r in failed] == [(2, "gdp")]


REGION_RECORDS = [
    (1, 1, 0, "1", "A", "Alfa"),
    (2, 1, 1, "2", None, " Beta "),
    (3, 1, 2, "1", "Z", "Outra"),
    (4, 1, 3, "3", "G", None),
    (5, 1, 4, "3", "G", "Gama"),
    (6, 1, 5, "0", "O", "Zero"),
    (7, 1, 6, "4", "D", ""),
]


def test_clean_regions_lenient(spark):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023)])
    feed = fx.region_feed(spark, REGION_RECORDS + [(8, 1, 7, "x", "E", "Ruim")])
    got = {r.region_id: (r.region_code, r.region_name) for r in cleaning.clean_regions(feed, runs).collect()}
    assert got == {1: ("A", "Alfa"), 2: (None, " Beta "), 3: ("G", "Gama"), 0: ("O", "Zero"), 4: ("D", "")}


def test_clean_regions_strict(spark):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023), (2, "ok", 1, 2024, 2023)])
    feed = fx.region_feed(spark, REGION_RECORDS + [(9, 2, 0, "1", "A", "Alfa"), (10, 2, 1, "3.0", "G", "Gama")])
    rows, failures = cleaning.clean_regions_strict_with_failures(feed, runs)
    got = {r.region_id: (r.region_code, r.region_name) for r in rows.collect()}
    assert got == {1: ("A", "Alfa"), 2: (None, " Beta "), 3: ("G", "Gama"), 0: ("O", "Zero")}
    assert [(r.run_id, r.record_id) for r in failures.collect()] == [(2, 10)]


PLACE_CASES = [
    # (id_raw, sigla, nome, regiao, lenient, strict)
    ("11", " AA ", "\tUm ", '{"id":"1"}', (11, "AA", "Um", 1), (11, " AA ", "\tUm ", 1)),
    ("13", "AC", "Tres", "null", (13, "AC", "Tres", None), (13, "AC", "Tres", None)),
    ("14", "AD", "Quatro", '"Alfa"', (14, "AD", "Quatro", None), "fail"),
    ("15", None, "Cinco", None, None, None),
    ("16.0", "AF", "Seis", '{"id": 2}', (16, "AF", "Seis", 2), "fail"),
    ("17", "AG", "Sete", '{"id": "x"}', (17, "AG", "Sete", None), "fail"),
    ("18", "AH", "Oito", "{}", (18, "AH", "Oito", None), (18, "AH", "Oito", None)),
]


@pytest.mark.parametrize("case", PLACE_CASES, ids=[c[0] for c in PLACE_CASES])
def test_clean_places_each_record(spark, case):
    id_raw, sigla, nome, regiao, lenient, strict = case
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023)])
    feed = fx.place_feed(spark, [(1, 1, 0, id_raw, sigla, nome, regiao)])
    got = [(r.state_id, r.state_code, r.state_name, r.region_id)
           for r in cleaning.clean_places(feed, runs).collect()]
    assert got == ([lenient] if lenient else [])
    rows, failures = cleaning.clean_places_strict_with_failures(feed, runs)
    got_strict = [(r.state_id, r.state_code, r.state_name, r.region_id) for r in rows.collect()]
    if strict == "fail":
        assert got_strict == [] and failures.count() == 1
    else:
        assert got_strict == ([strict] if strict else [])


def test_run_guards_counts_failed_runs_too(spark):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023), (2, "failed", 1, 2024, 2023), (3, "ok", 2, 2024, 2023)])
    rows = fx.measure_rows(spark, [
        (1, 1, "population", 1, "11", "Um", "1"), (2, 1, "gdp", 1, "11", "Um", "1"),
        (3, 2, "population", 1, "11", "Um", "1"), (4, 2, "gdp", 1, "11", "Um", "1"),
    ])
    got = {r.run_id: (r.population_rows, r.gdp_rows, r.passes)
           for r in cleaning.run_guards(rows, runs).collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False), 3: (0, 0, False)}


def test_only_whole_json_objects_give_a_region(spark):
    runs = fx.fetch_runs(spark, [(i, "ok", i, 2024, 2023) for i in (1, 2, 3)])
    feed = fx.place_feed(spark, [
        (1, 1, 0, "11", "AA", "Um", "[ ]"), (2, 1, 1, "12", "AB", "Dois", ' {"id": 3} '),
        (3, 2, 0, "11", "AA", "Um", '{"id": 3} x'), (4, 3, 0, "11", "AA", "Um", "[ ] x")])
    rows, failed = cleaning.clean_places_strict_with_failures(feed, runs)
    assert sorted((r.run_id, r.state_id, r.region_id) for r in rows.collect()) == [(1, 11, None), (1, 12, 3)]
    assert sorted(map(tuple, failed.collect())) == [(2, 3), (3, 4)]
    lenient = {(r.run_id, r.state_id): r.region_id for r in cleaning.clean_places(feed, runs).collect()}
    assert lenient == {(1, 11): None, (1, 12): 3, (2, 11): None, (3, 11): None}
