"""Declared schemas of the input tables and of the warehouse tables.

Inputs are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

FETCH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("started_at", TS),
    T.StructField("finished_at", TS),
    T.StructField("status", T.StringType()),
    T.StructField("population_year", T.IntegerType()),
    T.StructField("gdp_year", T.IntegerType()),
    T.StructField("retry_of", T.LongType()),
])

MEASURE_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("d1c", T.StringType()),
    T.StructField("d1n", T.StringType()),
    T.StructField("v", T.StringType()),
    T.StructField("fetched_at", TS),
    T.StructField("landed_at", TS),
])

PLACE_FEED = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("id_raw", T.StringType()),
    T.StructField("sigla", T.StringType()),
    T.StructField("nome", T.StringType()),
    T.StructField("regiao", T.StringType()),
    T.StructField("fetched_at", TS),
])

REGION_FEED = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("id_raw", T.StringType()),
    T.StructField("sigla", T.StringType()),
    T.StructField("nome", T.StringType()),
    T.StructField("fetched_at", TS),
])

API_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("requested_year", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("received_at", TS),
    T.StructField("body", T.StringType()),
])

MONEY = T.DecimalType(18, 2)

FACT_STORE = T.StructType([
    T.StructField("fact_id", T.LongType()),
    T.StructField("state_id", T.LongType()),
    T.StructField("population_year", T.IntegerType()),
    T.StructField("gdp_year", T.IntegerType()),
    T.StructField("population", T.LongType()),
    T.StructField("gdp_thousands", MONEY),
    T.StructField("gdp_per_capita", MONEY),
    T.StructField("gdp_per_capita_rank", T.IntegerType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("cluster_profile", T.StringType()),
    T.StructField("loaded_at", TS),
])

# Columns added to the fact table after its first release; older tables lack them.
FACT_LATER_COLUMNS = ("gdp_per_capita_rank", "cluster", "cluster_profile")

REGIONS = T.StructType([
    T.StructField("region_id", T.IntegerType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("region_name", T.StringType()),
])

PLACES = T.StructType([
    T.StructField("state_id", T.LongType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("region_id", T.IntegerType()),
])

VIOLATIONS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("key", T.StringType()),
])

INPUT_TABLES = {
    "fetch_runs": FETCH_RUNS,
    "measure_rows": MEASURE_ROWS,
    "place_feed": PLACE_FEED,
    "region_feed": REGION_FEED,
    "api_payloads": API_PAYLOADS,
    "fact_store": FACT_STORE,
}

VINTAGE = ("population_year", "gdp_year")
