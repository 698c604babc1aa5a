"""Small invented inputs shaped like the landed feeds (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from regiostat import schemas

T0 = datetime(2024, 5, 1, 12, 0, 0)

# Golden set: (state_id, code, region_id, population, gdp_thousands).
GOLDEN = [
    (11, "AA", 1, 1000000, 10000000),
    (12, "AB", 1, 1250000, 12500000),
    (21, "BA", 2, 10000000, 200000000),
    (22, "BB", 2, 11000000, 231000000),
    (31, "GA", 3, 40000000, 2000000000),
    (32, "GB", 3, 42000000, 2184000000),
    (41, "XA", 3, 3000000, 300000000),
    (42, "XB", None, 2500000, 262500000),
]
GOLDEN_REGIONS = [(1, "A", "Alfa"), (2, "B", "Beta"), (3, "G", "Gama")]
# Expected (rank, profile position) per state of the golden set.
GOLDEN_EXPECTED = {11: (7, 1), 12: (7, 1), 21: (6, 2), 22: (5, 2), 31: (4, 3), 32: (3, 3),
                   41: (2, 4), 42: (1, 4)}


def fetch_runs(spark: SparkSession, runs) -> DataFrame:
    """runs: (run_id, status, started_offset_hours, population_year, gdp_year)."""
    rows = [(rid, "scheduled", T0 + timedelta(hours=h), T0 + timedelta(hours=h, minutes=5),
             status, py, gy, None) for rid, status, h, py, gy in runs]
    return spark.createDataFrame(rows, schemas.FETCH_RUNS)


def measure_rows(spark: SparkSession, records) -> DataFrame:
    """records: (row_id, run_id, dataset, pos, d1c, d1n, v)."""
    rows = [(rid, run, ds, pos, d1c, d1n, v, T0, T0) for rid, run, ds, pos, d1c, d1n, v in records]
    return spark.createDataFrame(rows, schemas.MEASURE_ROWS)


def golden_measures(spark: SparkSession, run_id: int = 1, rows=GOLDEN, start_id: int = 0) -> DataFrame:
    recs = [(start_id + 1, run_id, "population", 0, "Código", "Local", "Valor"),
            (start_id + 2, run_id, "gdp", 0, "Código", "Local", "Valor")]
    rid = start_id + 3
    for pos, (sid, code, _, pop, gdp) in enumerate(rows, start=1):
        recs.append((rid, run_id, "population", pos, str(sid), f"Estado {code}", f"{pop:,}".replace(",", ".")))
        recs.append((rid + 1, run_id, "gdp", pos, str(sid), f"Estado {code}", f"{gdp:,}".replace(",", ".") + ",00"))
        rid += 2
    return measure_rows(spark, recs)


def region_feed(spark: SparkSession, records) -> DataFrame:
    """records: (record_id, run_id, pos, id_raw, sigla, nome)."""
    return spark.createDataFrame([(*r, T0) for r in records], schemas.REGION_FEED)


def place_feed(spark: SparkSession, records) -> DataFrame:
    """records: (record_id, run_id, pos, id_raw, sigla, nome, regiao)."""
    return spark.createDataFrame([(*r, T0) for r in records], schemas.PLACE_FEED)


def golden_places(spark: SparkSession, run_id: int = 1) -> DataFrame:
    recs = []
    for pos, (sid, code, rid, _, _) in enumerate(GOLDEN):
        regiao = None if rid is None else f'{{"id": {rid}}}'
        recs.append((100 + pos, run_id, pos, str(sid), code, f"Estado {code}", regiao))
    return place_feed(spark, recs)


def golden_regions(spark: SparkSession, run_id: int = 1) -> DataFrame:
    return region_feed(spark, [(200 + i, run_id, i, str(r), c, n) for i, (r, c, n) in enumerate(GOLDEN_REGIONS)])
