"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regiostat.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back, so later steps do not recompute it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
