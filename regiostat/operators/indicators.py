"""Indicator tables: facts joined to their place and region labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.operators.ranking import dense_rank_desc
from regiostat.schemas import VINTAGE

INDICATOR_COLUMNS = (
    "state_id", "state_code", "state_name", "region_id", "region_code", "region_name",
    "population_year", "gdp_year", "population", "gdp_thousands", "gdp_per_capita",
    "gdp_per_capita_rank",
)


def per_capita_rank(latest: DataFrame) -> DataFrame:
    """Dense rank of GDP per capita within each vintage, highest first; NULL values unranked."""
    ranked = dense_rank_desc(latest, VINTAGE, "gdp_per_capita", "gdp_per_capita_rank")
    return ranked.select("state_id", *VINTAGE, "gdp_per_capita", "gdp_per_capita_rank")


def ranked_facts(latest: DataFrame) -> DataFrame:
    """latest_facts with its per-vintage rank column."""
    return dense_rank_desc(latest, VINTAGE, "gdp_per_capita", "gdp_per_capita_rank")


def indicators_left(ranked: DataFrame, places: DataFrame, regions: DataFrame) -> DataFrame:
    """Every fact with place and region labels; unknown places or regions keep NULL labels."""
    p = places.select("state_id", "state_code", "state_name", "region_id")
    r = regions.select("region_id", "region_code", "region_name")
    return (ranked.join(p, "state_id", "left")
            .join(r, "region_id", "left")
            .select(*INDICATOR_COLUMNS))


def facts_known_places(ranked: DataFrame, places: DataFrame) -> DataFrame:
    """Facts whose place is in the place dimension; ranks keep the gaps of dropped places."""
    return (ranked.join(places.select("state_id"), "state_id", "left_semi")
            .select("state_id", *VINTAGE, "population", "gdp_thousands", "gdp_per_capita",
                    "gdp_per_capita_rank"))


def top_places(indicators: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` best-ranked places per vintage, cutting through ties; ties broken by code, then id.

    The row-number filter lets Spark keep only ``n`` rows per vintage in each
    task before the shuffle.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*VINTAGE).orderBy(
        F.col("gdp_per_capita_rank").asc_nulls_last(),
        F.col("state_code").asc_nulls_last(), F.col("state_id"))
    return (indicators.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= n)
            .select(*VINTAGE, F.col("position").cast("int").alias("position"),
                    "gdp_per_capita_rank", "state_id", "state_code", "state_name",
                    "region_name", "gdp_per_capita"))


def indicators_notebook(facts: DataFrame, places: DataFrame, regions: DataFrame) -> DataFrame:
    """Stored facts with place code, name and region name; facts of unknown places keep NULLs."""
    p = places.select("state_id", "state_code", "state_name", "region_id")
    r = regions.select("region_id", "region_name")
    return (facts.join(p, "state_id", "left").join(r, "region_id", "left")
            .select(*facts.columns, "state_code", "state_name", "region_id", "region_name"))


WAREHOUSE_INDICATOR_COLUMNS = (
    "fact_id", "state_id", "state_code", "state_name", "region_id", "region_code", "region_name",
    "population_year", "gdp_year", "population", "gdp_thousands", "gdp_per_capita",
    "gdp_per_capita_rank", "cluster", "cluster_profile", "loaded_at",
)


def indicators_warehouse(facts: DataFrame, places: DataFrame, regions: DataFrame) -> DataFrame:
    """Stored facts of every vintage inner-joined to places, left-joined to regions."""
    p = places.select("state_id", "state_code", "state_name", "region_id")
    r = regions.select("region_id", "region_code", "region_name")
    return (facts.join(p, "state_id").join(r, "region_id", "left")
            .select(*WAREHOUSE_INDICATOR_COLUMNS))


def warehouse_order(df: DataFrame) -> list:
    """The written order of the warehouse indicator table."""
    return [F.col("gdp_per_capita_rank").asc_nulls_last(), F.col("state_code").asc_nulls_last(),
            F.col("fact_id")]
