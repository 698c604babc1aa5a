"""Input profiling: row counts, missing values and per-run intake health."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.functions.text import parse_locale_number, truncated_id


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: stored rows (copies included) and distinct values of its first column."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"),
               F.count_distinct(df.columns[0]).alias("distinct_ids"))
        .select(F.lit(name).alias("table_name"), "row_count", "distinct_ids")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _is_missing(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows whose value is NULL (or NaN), and the table's row count.

    One aggregate pass per table; the wide result is unpivoted into rows.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count_if(_is_missing(df, c)).alias(c) for c in df.columns]
        wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
        long = wide.unpivot("__rows", df.columns, "column_name", "null_count")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("null_count").cast("long").alias("null_count"),
                                 F.col("__rows").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LATE_AFTER_HOURS = 2


def is_late(landed_at: F.Column, fetched_at: F.Column) -> F.Column:
    """A record landed more than two hours after it was fetched."""
    return landed_at > fetched_at + F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))


def run_health(fetch_runs: DataFrame, measure_rows: DataFrame) -> DataFrame:
    """Per run: landed, distinct, late, header, kept and rejected measure records."""
    per_row = measure_rows.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("run_id").alias("run_id"), F.first("pos").alias("pos"),
        F.first("d1c").alias("d1c"), F.first("v").alias("v"),
        F.first("fetched_at").alias("fetched_at"), F.first("landed_at").alias("landed_at"))
    kept = truncated_id(F.col("d1c")).isNotNull() & parse_locale_number(F.col("v")).isNotNull()
    per_run = per_row.groupBy("run_id").agg(
        F.sum("copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(is_late(F.col("landed_at"), F.col("fetched_at"))).alias("late_rows"),
        F.count_if(F.col("pos") == 0).alias("header_rows"),
        F.count_if(kept).alias("kept_rows"))
    counts = ["landed_rows", "distinct_rows", "late_rows", "header_rows", "kept_rows"]
    out = (fetch_runs.select("run_id", "kind", "status").join(per_run, "run_id", "left")
           .select("run_id", "kind", "status",
                   *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]))
    return out.withColumn("rejected_rows", F.col("distinct_rows") - F.col("kept_rows"))
