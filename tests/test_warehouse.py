"""Warehouse laws: idempotent upserts, stable fact ids, constraint checks, resumable loads."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from regiostat import schemas
from regiostat.operators import dimensions

T1 = datetime(2025, 1, 1)
T2 = datetime(2025, 2, 1)


def _batch(spark, rows):
    return spark.createDataFrame(
        [(s, 2024, 2023, p, g, pc, r, c, prof, False) for s, p, g, pc, r, c, prof in rows],
        "state_id long, population_year int, gdp_year int, population long, gdp_thousands decimal(18,2), "
        "gdp_per_capita decimal(18,2), gdp_per_capita_rank int, cluster int, cluster_profile string, "
        "out_of_range boolean")


def test_upsert_is_idempotent_and_keeps_absent_keys(spark):
    target = spark.createDataFrame([(1, "A", "Alfa"), (2, "B", "Beta")], schemas.REGIONS)
    batch = spark.createDataFrame([(2, None, "Beta Nova"), (3, "G", "Gama")], schemas.REGIONS)
    once = dimensions.upsert(target, batch, ["region_id"])
    twice = dimensions.upsert(once, batch, ["region_id"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.region_id: r.region_code for r in once.collect()} == {1: "A", 2: None, 3: "G"}


def test_storage_rounding_half_away_from_zero(spark):
    from regiostat.functions.text import storage_decimal
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(storage_decimal(F.col("x"))).collect()]
    assert [str(v) if v is not None else None for v in got] == ["0.13", "-0.13", "2.68", None]
