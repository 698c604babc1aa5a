"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat import schemas


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns or types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table under ``base_dir`` with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(table_path(base_dir, name))


def read_fact_store(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored fact table with the declared fact schema.

    The columns added in later layouts (rank, cluster, profile) may be absent
    and then read as NULL; any other missing column, or a column whose type
    differs from the declaration, is refused.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schemas.FACT_STORE.fields:
        if field.name not in stored:
            if field.name in schemas.FACT_LATER_COLUMNS:
                continue
            raise SchemaMismatch(f"fact table lacks column {field.name}")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"fact column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    present = [f for f in schemas.FACT_STORE.fields if f.name in stored]
    df = spark.read.schema(T.StructType(present)).parquet(path)
    return df.select([
        F.col(f.name) if f.name in stored else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.FACT_STORE.fields
    ])


@dataclass
class Inputs:
    """The six input tables of one data folder, read lazily."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def fetch_runs(self) -> DataFrame:
        return self.table("fetch_runs")

    @property
    def measure_rows(self) -> DataFrame:
        return self.table("measure_rows")

    @property
    def place_feed(self) -> DataFrame:
        return self.table("place_feed")

    @property
    def region_feed(self) -> DataFrame:
        return self.table("region_feed")

    @property
    def api_payloads(self) -> DataFrame:
        return self.table("api_payloads")

    @property
    def fact_store(self) -> DataFrame:
        return read_fact_store(self.spark, table_path(self.base_dir, "fact_store"))
