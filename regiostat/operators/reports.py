"""Regional summaries and the report datasets behind the analysis charts.

All grouping is per vintage, so several vintages never mix in one figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.text import round_half_even
from regiostat.schemas import VINTAGE

V = list(VINTAGE)


def regional_summary(indicators: DataFrame) -> DataFrame:
    """Per vintage and region id: population and GDP sums, unweighted mean per capita, place count.

    Rows without a region id are left out; unknown region ids stay with NULL labels.
    """
    return (indicators.where(F.col("region_id").isNotNull())
            .groupBy(*V, "region_id", "region_code", "region_name")
            .agg(F.sum("population").alias("population"),
                 F.sum("gdp_thousands").alias("gdp_thousands"),
                 F.avg("gdp_per_capita").alias("avg_gdp_per_capita"),
                 F.count(F.lit(1)).alias("state_count"))
            .select(*V, "region_id", "region_code", "region_name", "population",
                    "gdp_thousands", "avg_gdp_per_capita", "state_count"))


def region_population(indicators: DataFrame) -> DataFrame:
    """Total population per named region and vintage, also in millions with one decimal (ties to even)."""
    return (indicators.where(F.col("region_name").isNotNull())
            .groupBy(*V, "region_name").agg(F.sum("population").alias("population"))
            .withColumn("population_millions",
                        F.rint(F.col("population") / F.lit(100000.0)) / F.lit(10.0)))


def region_population_share(region_pop: DataFrame) -> DataFrame:
    """Each named region's percent of the vintage's population over named regions, one decimal."""
    total = F.sum("population").over(Window.partitionBy(*V))
    value = F.try_divide(F.lit(100.0) * F.col("population"), total)
    return region_pop.select(*V, "region_name", "population",
                             round_half_even(value, 1).alias("percent"))


def region_mean_gdp(indicators: DataFrame) -> DataFrame:
    """Mean GDP of the places of each named region, in thousands and in billions with one decimal."""
    return (indicators.where(F.col("region_name").isNotNull())
            .groupBy(*V, "region_name").agg(F.avg("gdp_thousands").alias("mean_gdp_thousands"))
            .withColumn("mean_gdp_billions",
                        round_half_even(F.col("mean_gdp_thousands") / F.lit(1e6), 1)))


def place_population(indicators: DataFrame) -> DataFrame:
    """Population of every place, in people and unrounded millions."""
    return indicators.select(*V, "state_id", "state_code", "population",
                             (F.col("population") / F.lit(1e6)).alias("population_millions"))


def place_gdp(indicators: DataFrame) -> DataFrame:
    """GDP of every place, also in whole millions (ties to even)."""
    return indicators.select(*V, "state_id", "state_code", "gdp_thousands",
                             F.rint(F.col("gdp_thousands") / F.lit(1000.0)).alias("gdp_millions"))


def place_per_capita(indicators: DataFrame) -> DataFrame:
    """GDP per capita of every place with its region name."""
    return indicators.select(*V, "state_id", "state_code", "region_name", "gdp_per_capita")


def population_vs_gdp(indicators: DataFrame) -> DataFrame:
    """Population in millions (one decimal) against GDP in whole millions, per place."""
    return indicators.select(
        *V, "state_id", "state_code", "region_name",
        round_half_even(F.col("population") / F.lit(1e6), 1).alias("population_millions"),
        F.rint(F.col("gdp_thousands") / F.lit(1000.0)).alias("gdp_millions"))


# Written order of each report dataset (ties broken by place id).
def report_order(name: str) -> list:
    """Written order of each report dataset (ties broken by place id or region name)."""
    return {
        "place_population": lambda: [F.col("population").asc_nulls_last(), F.col("state_id")],
        "region_population": lambda: [F.col("population").desc_nulls_last(), F.col("region_name")],
        "region_population_share": lambda: [F.col("region_name")],
        "place_gdp": lambda: [F.col("gdp_thousands").asc_nulls_last(), F.col("state_id")],
        "region_mean_gdp": lambda: [F.col("mean_gdp_thousands").desc_nulls_last(), F.col("region_name")],
        "place_per_capita": lambda: [F.col("gdp_per_capita").asc_nulls_last(), F.col("state_id")],
        "population_vs_gdp": lambda: [F.col("state_id")],
    }[name]()


def report_frames(indicators: DataFrame) -> dict[str, DataFrame]:
    """The seven report datasets computed from one indicator table."""
    region_pop = region_population(indicators)
    return {
        "place_population": place_population(indicators),
        "region_population": region_pop,
        "region_population_share": region_population_share(region_pop),
        "place_gdp": place_gdp(indicators),
        "region_mean_gdp": region_mean_gdp(indicators),
        "place_per_capita": place_per_capita(indicators),
        "population_vs_gdp": population_vs_gdp(indicators),
    }


def population_gdp_correlation(latest: DataFrame) -> DataFrame:
    """Per vintage: Pearson correlation of population and GDP; NULL under 2 rows or a constant measure."""
    both = F.col("population").isNotNull() & F.col("gdp_thousands").isNotNull()
    pop = F.when(both, F.col("population").cast("double"))
    gdp = F.when(both, F.col("gdp_thousands"))
    agg = latest.groupBy(*V).agg(
        F.count_if(both).alias("n"),
        F.corr(pop, gdp).alias("_r"),
        F.var_pop(pop).alias("_vp"),
        F.var_pop(gdp).alias("_vg"))
    ok = (F.col("n") >= 2) & (F.col("_vp") > 0) & (F.col("_vg") > 0)
    return agg.select(*V, "n", F.when(ok, F.col("_r")).alias("pearson_r"))


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def per_capita_quantiles_approx(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles of GDP per capita per vintage, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per task, so a vintage of any
    size is summarised without gathering its values; its rank error is about
    1 / accuracy.
    """
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = (latest.where(F.col("gdp_per_capita").isNotNull()).groupBy(*V)
           .agg(F.percentile_approx("gdp_per_capita", qs, accuracy).alias("_v"),
                F.count(F.lit(1)).alias("count")))
    return agg.select(*V, F.posexplode("_v").alias("_i", "value"), "count").select(
        *V, F.element_at(qs, F.col("_i") + 1).alias("q"), "value", "count")


def approx_distinct_places_by_region(indicators: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct places with a current fact per vintage and region (NULL region included)."""
    return (indicators.groupBy(*V, "region_id", "region_name")
            .agg(F.approx_count_distinct("state_id", rsd).alias("places_approx"))
            .select(*V, "region_id", "region_name", "places_approx"))
