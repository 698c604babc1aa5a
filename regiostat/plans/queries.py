"""Named jobs over one data folder, each a function of (spark, base_dir) returning a DataFrame.

Jobs that write (exports, warehouse loads, archives, streams) write under a
fresh folder below the session's checkpoint root and return what they wrote
or read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat import schemas
from regiostat.functions.stamps import file_stamp, iso_text
from regiostat.operators import (cleaning, clustering, dimensions, facts, indicators, intake_profiles,
                                 profiling, reports)
from regiostat.plans import years_job
from regiostat.plans.arrivals_job import ArrivalsLoad, fact_history as history_of_facts
from regiostat.plans.model import FileModel
from regiostat.schemas import VINTAGE
from regiostat.session import scratch_path
from regiostat.sinks import archive
from regiostat.sinks.scratch import written
from regiostat.sources.tables import Inputs, read_fact_store, table_path

# Load time used by the warehouse jobs when none is given: after the last run.
DEFAULT_LOAD_TIME = datetime(2025, 8, 1, 0, 0, 0)

INPUT_NAMES = ("fetch_runs", "measure_rows", "place_feed", "region_feed", "api_payloads", "fact_store")


def _inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(spark, base_dir)


# ------------------------------------------------------------------ cleaning

def parse_locale_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    from regiostat.functions.text import parse_locale_number
    rows = cleaning.distinct_rows(_inputs(spark, base_dir).measure_rows, "row_id")
    return rows.select("row_id", "v", parse_locale_number(F.col("v")).alias("value"))


def clean_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return cleaning.clean_measure(i.measure_rows, i.fetch_runs)


def clean_measure_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly cleaned measure records; runs that fail are reported in a table of their own."""
    i = _inputs(spark, base_dir)
    written(cleaning.measure_strict_failures(i.measure_rows, i.fetch_runs), "failed-measure-runs")
    return cleaning.clean_measure_strict(i.measure_rows, i.fetch_runs)


def measure_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected measure records, written to a quarantine table and read back."""
    i = _inputs(spark, base_dir)
    path = scratch_path(spark, "quarantine")
    cleaning.measure_rejects(i.measure_rows, i.fetch_runs).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return cleaning.clean_regions(i.region_feed, i.fetch_runs)


def clean_regions_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly cleaned region lists; runs that fail are reported in a table of their own."""
    i = _inputs(spark, base_dir)
    rows, failures = cleaning.clean_regions_strict_with_failures(i.region_feed, i.fetch_runs)
    written(failures, "failed-region-runs")
    return rows


def clean_places(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return cleaning.clean_places(i.place_feed, i.fetch_runs)


def clean_places_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly cleaned place lists; runs that fail are reported in a table of their own."""
    i = _inputs(spark, base_dir)
    rows, failures = cleaning.clean_places_strict_with_failures(i.place_feed, i.fetch_runs)
    written(failures, "failed-place-runs")
    return rows


def run_guards(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return cleaning.run_guards(i.measure_rows, i.fetch_runs)


# --------------------------------------------------------------------- facts

def build_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return facts.build_facts(i.measure_rows, i.fetch_runs)


def latest_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return FileModel(spark, base_dir).latest_facts


def per_capita_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return FileModel(spark, base_dir).per_capita_rank


def storage_rounding(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.storage_rounding(FileModel(spark, base_dir).latest_facts)


def measure_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return facts.measure_revisions(i.measure_rows, i.fetch_runs)


def yearly_development(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every place developed from one year to the next."""
    return facts.yearly_development(FileModel(spark, base_dir).ranked)


def population_gdp_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.population_gdp_correlation(FileModel(spark, base_dir).latest_facts)


def per_capita_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.per_capita_quantiles_approx(FileModel(spark, base_dir).latest_facts)


# ---------------------------------------------------------------- clustering

def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return clustering.standardize_features(FileModel(spark, base_dir).latest_facts)


def cluster_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return FileModel(spark, base_dir).cluster_places


def cluster_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return clustering.cluster_profiles(FileModel(spark, base_dir).clustered)


def choose_profile_count(spark: SparkSession, base_dir: str, largest: int = 8) -> DataFrame:
    """How well one to ``largest`` profiles fit each vintage."""
    m = FileModel(spark, base_dir)
    return clustering.choose_profile_count(m.keep(m.latest_facts, "facts"), largest)


# ---------------------------------------------------------------- dimensions

def current_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return FileModel(spark, base_dir).current_places


def current_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return FileModel(spark, base_dir).current_regions


def place_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which code, name and region each place had, from when to when."""
    m = FileModel(spark, base_dir)
    return dimensions.place_history(m.clean_places, m.fetch_runs)


def _strict_dims(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    i = _inputs(spark, base_dir)
    empty_r = spark.createDataFrame([], schemas.REGIONS)
    empty_p = spark.createDataFrame([], schemas.PLACES)
    regions = dimensions.upsert_runs(empty_r, cleaning.clean_regions_strict(i.region_feed, i.fetch_runs),
                                     i.fetch_runs, ["region_id"], ["region_code", "region_name"])
    places = dimensions.upsert_runs(empty_p, cleaning.clean_places_strict(i.place_feed, i.fetch_runs),
                                    i.fetch_runs, ["state_id"], ["state_code", "state_name", "region_id"])
    return regions, places


def upsert_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region dimension from strictly cleaned runs applied in run order; written and read back."""
    path = scratch_path(spark, "regions")
    _strict_dims(spark, base_dir)[0].write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.REGIONS).parquet(path)


def upsert_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place dimension from strictly cleaned runs applied in run order; written and read back."""
    path = scratch_path(spark, "places")
    _strict_dims(spark, base_dir)[1].write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.PLACES).parquet(path)


# ---------------------------------------------------------------- indicators

def indicators_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return FileModel(spark, base_dir).indicators


def facts_known_places(spark: SparkSession, base_dir: str) -> DataFrame:
    m = FileModel(spark, base_dir)
    return indicators.facts_known_places(m.ranked, _strict_dims(spark, base_dir)[1])


def top_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return indicators.top_places(FileModel(spark, base_dir).indicators)


def indicators_notebook(spark: SparkSession, base_dir: str) -> DataFrame:
    regions, places = _strict_dims(spark, base_dir)
    return indicators.indicators_notebook(_inputs(spark, base_dir).fact_store, places, regions)


def approx_distinct_places_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_places_by_region(FileModel(spark, base_dir).indicators)


# ------------------------------------------------------------------- reports

def regional_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.regional_summary(FileModel(spark, base_dir).indicators)


def _report(name: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return reports.report_frames(FileModel(spark, base_dir).indicators)[name]
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} report dataset per vintage."
    return job


region_population = _report("region_population")
region_population_share = _report("region_population_share")
region_mean_gdp = _report("region_mean_gdp")
place_population = _report("place_population")
place_gdp = _report("place_gdp")
place_per_capita = _report("place_per_capita")
population_vs_gdp = _report("population_vs_gdp")


# ------------------------------------------------------------------ payloads


def run_stamps(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = _inputs(spark, base_dir).fetch_runs
    return runs.select("run_id", file_stamp(F.col("started_at")).alias("stamp"),
                       iso_text(F.col("started_at")).alias("iso"))


def archive_raw_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    path = scratch_path(spark, "raw")
    archive.write_archive(archive.archive_rows(i.api_payloads, i.fetch_runs), path)
    return archive.read_archive(spark, path)


def indicators_for_years(spark: SparkSession, base_dir: str, population_year: int = 2024,
                         gdp_year: int = 2023) -> DataFrame:
    """Archive the responses by dataset and year, then build and export the indicators of two chosen years.

    Pages that failed or can't be read are reported in a table of their own.
    """
    i = _inputs(spark, base_dir)
    path = scratch_path(spark, "responses")
    archive.write_responses(i.api_payloads, path)
    responses = archive.read_responses(spark, path, {"population": population_year, "gdp": gdp_year})
    written(years_job.failed_responses(responses), "failed-responses")
    table = written(years_job.indicators_for_years(responses, i.fetch_runs, population_year, gdp_year), "indicators")
    years_job.export(table, scratch_path(spark, "years-out"))
    return table


def transform_run(spark: SparkSession, base_dir: str) -> DataFrame:
    from regiostat.plans.transform_job import transform_archived_runs
    return transform_archived_runs(spark, base_dir, scratch_path(spark, "runs"))


# ----------------------------------------------------------------- profiling

def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return profiling.table_counts({n: i.table(n) if n != "fact_store" else i.fact_store for n in INPUT_NAMES})


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return profiling.null_profile({n: i.table(n) if n != "fact_store" else i.fact_store for n in INPUT_NAMES})


def intake_profile(spark: SparkSession, base_dir: str, months: int = 12) -> DataFrame:
    """What the source delivered in the year up to each month, answered from stored monthly profiles."""
    i = _inputs(spark, base_dir)
    measures = cleaning.clean_measure_tagged(i.measure_rows, i.fetch_runs, further=("fetched_at",))
    profiles = written(intake_profiles.monthly_profiles(measures), "monthly-profiles")
    return intake_profiles.spans_ending_each_month(profiles, months)


def run_health(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return profiling.run_health(i.fetch_runs, i.measure_rows)


def read_fact_store_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_fact_store(spark, table_path(base_dir, "fact_store"))


# ----------------------------------------------------------------- warehouse


def load_new_arrivals(spark: SparkSession, base_dir: str, cut: datetime = datetime(2025, 1, 1),
                      first: datetime = datetime(2025, 1, 1), second: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Two loads of the warehouse: what arrived before ``cut``, then only what arrived since.

    Returns the fact table after the second. Runs that strict cleaning refused
    are reported in a table of their own.
    """
    load = ArrivalsLoad(spark, _inputs(spark, base_dir), scratch_path(spark, "arrivals"))
    load.load(first, until=cut)
    load.load(second)
    written(load.failed_runs(), "failed-runs")
    return load.facts()


HISTORY_LOADS = (datetime(2024, 7, 1), datetime(2025, 1, 1), datetime(2025, 4, 1), datetime(2025, 8, 1))


def fact_history(spark: SparkSession, base_dir: str, load_times: tuple[datetime, ...] = HISTORY_LOADS) -> DataFrame:
    """Every figure and rank that the warehouse showed, from which load to which; the last load takes everything."""
    load = ArrivalsLoad(spark, _inputs(spark, base_dir), scratch_path(spark, "arrivals"))
    for at in load_times:
        load.load(at, until=None if at == load_times[-1] else at)
    return history_of_facts(load.store)


# ----------------------------------------------------------------- streaming

def _stream_source(base_dir: str, name: str) -> str:
    """A glob matching the table's file(s), so the file stream source lists them under their folder."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def stream_hourly_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly intake counts over the measure feed read as a stream until it is consumed."""
    from regiostat.streaming.intake import hourly_result, start_hourly_intake
    out = scratch_path(spark, "hourly")
    query = start_hourly_intake(spark, _stream_source(base_dir, "measure_rows"), out, f"{out}/_checkpoint")
    query.awaitTermination()
    return hourly_result(spark, out)


def stream_measure_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current facts kept up to date by a stream over the measure feed, after it is consumed."""
    from regiostat.streaming.intake import CurrentFactsStream
    out = scratch_path(spark, "intake")
    job = CurrentFactsStream(spark, _inputs(spark, base_dir).fetch_runs, out)
    job.start(_stream_source(base_dir, "measure_rows"), f"{out}/_checkpoint").awaitTermination()
    return job.result()


# --------------------------------------------------------------------- adhoc

DEFAULT_ADHOC_SQL = """
SELECT f.population_year, f.gdp_year, p.region_id,
       count(*) AS facts, avg(CAST(f.gdp_per_capita AS DOUBLE)) AS avg_gdp_per_capita
FROM fact_store f LEFT JOIN places p ON f.state_id = p.state_id
GROUP BY f.population_year, f.gdp_year, p.region_id
"""


def adhoc_sql(spark: SparkSession, base_dir: str, sql_text: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Run free SQL over the warehouse views: fact_store, places, regions, latest_facts."""
    i = _inputs(spark, base_dir)
    regions, places = _strict_dims(spark, base_dir)
    i.fact_store.createOrReplaceTempView("fact_store")
    places.createOrReplaceTempView("places")
    regions.createOrReplaceTempView("regions")
    FileModel(spark, base_dir).latest_facts.createOrReplaceTempView("latest_facts")
    return spark.sql(sql_text)
