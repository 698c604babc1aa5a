"""Indicators of a chosen population year and GDP year, straight from archived raw responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.operators import cleaning, dimensions, indicators, reports
from regiostat.operators.facts import per_capita
from regiostat.sinks.files import write_csv, write_ordered_by_vintage
from regiostat.sinks.scratch import written
from regiostat.sources import payloads


def latest_values(measures: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per place, its last population and GDP, each from the latest run that has a valid record of it."""
    def last(dataset: str):
        order = F.struct("started_at", "run_id", "pos")
        return F.max_by("value", F.when(F.col("dataset") == dataset, order)).alias(dataset)

    rows = cleaning.clean_measure_tagged(measures, fetch_runs)
    return (rows.groupBy("state_id").agg(last("population"), last("gdp"))
            .where(F.col("population").isNotNull() & F.col("gdp").isNotNull()))


def failed_responses(responses: DataFrame) -> DataFrame:
    """Pages without a successful response, and responses that hold no valid JSON."""
    failed = payloads.api_payload_source(responses).where("NOT ok").withColumn("reason", F.lit("not_delivered"))
    unreadable = payloads.unreadable_bodies(responses).withColumn("reason", F.lit("unreadable"))
    columns = ("payload_id", "run_id", "dataset", "page", "reason")
    return failed.select(*columns).unionByName(unreadable.select(*columns))


def indicators_for_years(responses: DataFrame, fetch_runs: DataFrame, population_year: int,
                         gdp_year: int) -> DataFrame:
    """The ranked indicator table of one pair of years.

    ``responses`` holds the measures of these years only, and region and place
    lists of any run. The latest run with a valid record counts, for each
    place, region and measure by itself.
    """
    records = written(payloads.payload_records(payloads.json_records(responses)), "records")
    feeds = payloads.record_feeds(records, responses)
    regions = dimensions.current_regions(cleaning.clean_regions(feeds["regions"], fetch_runs), fetch_runs)
    places = dimensions.current_places(cleaning.clean_places(feeds["places"], fetch_runs), fetch_runs)
    population = F.col("population").try_cast("bigint")
    latest = latest_values(feeds["measures"], fetch_runs).select(
        "state_id", F.lit(population_year).alias("population_year"), F.lit(gdp_year).alias("gdp_year"),
        population.alias("population"), F.col("gdp").alias("gdp_thousands"),
        per_capita(F.col("gdp"), population).alias("gdp_per_capita"))
    return indicators.indicators_left(indicators.ranked_facts(written(latest, "latest")), places, regions)


def export(table: DataFrame, out_dir: str) -> None:
    """Write the ranking in rank order and the regional summary."""
    write_ordered_by_vintage(table, f"{out_dir}/ranking", [
        F.col("gdp_per_capita_rank").asc_nulls_last(), F.col("state_code").asc_nulls_last(), F.col("state_id")])
    write_csv(reports.regional_summary(table), f"{out_dir}/regional_summary")
