"""Fact building: pairing the two measures per place and picking the current figures.

Every step is an aggregate that Spark combines map-side (``max_by`` over a
struct), so a place re-fetched by very many runs reduces to one row per task
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.functions.text import storage_decimal
from regiostat.operators.cleaning import RUN_TAGS, clean_measure_tagged, ok_runs, parsed_measure
from regiostat.schemas import VINTAGE


def per_capita(gdp_thousands: F.Column, population: F.Column) -> F.Column:
    """GDP per capita in currency units: GDP (in thousands) x 1000 / population; NULL for 0 people."""
    return F.try_divide(gdp_thousands * F.lit(1000.0), population.cast("double"))


def build_facts(measure_rows: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Every population row paired with every GDP row of the same place within a run."""
    rows = clean_measure_tagged(measure_rows, fetch_runs)
    pop = rows.where(F.col("dataset") == "population").select(
        "run_id", "state_id", F.col("row_id").alias("pop_row_id"), "state_name",
        *VINTAGE, F.col("value").alias("pop_value"))
    gdp = rows.where(F.col("dataset") == "gdp").select(
        "run_id", "state_id", F.col("row_id").alias("gdp_row_id"),
        F.col("value").alias("gdp_thousands"))
    population = F.col("pop_value").try_cast("bigint")
    return (pop.join(gdp, ["run_id", "state_id"])
            .select("run_id", "pop_row_id", "gdp_row_id", "state_id", "state_name", *VINTAGE,
                    population.alias("population"), "gdp_thousands")
            .withColumn("gdp_per_capita", per_capita(F.col("gdp_thousands"), F.col("population"))))


# Measure rows that one task sorts out; a run may hold any number.
ROWS_A_TASK = 500_000


def place_values(measure_rows: DataFrame) -> DataFrame:
    """Readable values of all runs, copies included, dealt out by run and place.

    Runs that deliver every place hold most rows, so dealing by run alone would
    leave a whole delivery to one task. The number of tasks follows that of the rows.
    """
    tasks = max(measure_rows.sparkSession.sparkContext.defaultParallelism, measure_rows.count() // ROWS_A_TASK)
    return (parsed_measure(measure_rows, trim_names=False)
            .where(F.col("state_id").isNotNull() & F.col("value").isNotNull())
            .select("run_id", "state_id", "dataset", "pos", "value").repartition(tasks, "run_id", "state_id"))


def of_successful_runs(figures: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """``figures`` of successful runs with the start time and vintage of their run; only the runs are held in memory."""
    return figures.join(ok_runs(fetch_runs).hint("shuffle_hash"), "run_id")


def run_figures(measure_rows: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """What :func:`run_place_measures` gives for all cleaned rows of successful runs."""
    return of_successful_runs(run_place_measures(place_values(measure_rows), tags=()), fetch_runs)


def run_place_measures(rows: DataFrame, tags: tuple[str, ...] = RUN_TAGS) -> DataFrame:
    """Per run and place: the last (largest pos) population and GDP values of the run, with its ``tags``."""
    is_pop = F.col("dataset") == "population"
    is_gdp = F.col("dataset") == "gdp"
    return rows.groupBy("run_id", "state_id", *tags).agg(
        F.max_by("value", F.when(is_pop, F.col("pos"))).alias("pop_value"),
        F.max(F.when(is_pop, F.col("pos"))).alias("pop_pos"),
        F.max_by("value", F.when(is_gdp, F.col("pos"))).alias("gdp_value"),
        F.max(F.when(is_gdp, F.col("pos"))).alias("gdp_pos"),
    )


RUN_MEASURES = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("state_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()), *[T.StructField(c, T.IntegerType()) for c in VINTAGE],
    T.StructField("pop_value", T.DoubleType()), T.StructField("pop_pos", T.IntegerType()),
    T.StructField("gdp_value", T.DoubleType()), T.StructField("gdp_pos", T.IntegerType())])


def combine_run_measures(partials: DataFrame) -> DataFrame:
    """Merge results of :func:`run_place_measures` for the same run and place: the largest position wins."""
    return partials.groupBy("run_id", "state_id", "started_at", *VINTAGE).agg(
        F.max_by("pop_value", "pop_pos").alias("pop_value"), F.max("pop_pos").alias("pop_pos"),
        F.max_by("gdp_value", "gdp_pos").alias("gdp_value"), F.max("gdp_pos").alias("gdp_pos"))


def _complete() -> F.Column:
    return F.col("pop_pos").isNotNull() & F.col("gdp_pos").isNotNull()


def without_overtaken_runs(per_run: DataFrame) -> DataFrame:
    """Drop the runs older than a place's latest complete one: no later row can bring them back."""
    order = F.struct("started_at", "run_id")
    best = per_run.where(_complete()).groupBy("state_id", *VINTAGE).agg(F.max(order).alias("_best"))
    return (per_run.join(best, ["state_id", *VINTAGE], "left")
            .where(F.col("_best").isNull() | (order >= F.col("_best"))).select(*per_run.columns))


def latest_from_run_measures(per_run: DataFrame) -> DataFrame:
    """Current fact per place and vintage from per-run measures: the latest complete run wins."""
    complete = per_run.where(_complete())
    best = F.max_by(F.struct("run_id", "pop_value", "gdp_value"),
                    F.struct("started_at", "run_id")).alias("_b")
    population = F.col("_b.pop_value").try_cast("bigint")
    return (complete.groupBy("state_id", *VINTAGE).agg(best)
            .select("state_id", *VINTAGE, F.col("_b.run_id").alias("run_id"),
                    population.alias("population"),
                    F.col("_b.gdp_value").alias("gdp_thousands"))
            .withColumn("gdp_per_capita", per_capita(F.col("gdp_thousands"), F.col("population"))))


def latest_facts(measure_rows: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Current figures per place and vintage, from the latest successful run holding both measures."""
    return latest_from_run_measures(run_figures(measure_rows, fetch_runs))


def storage_rounding(latest: DataFrame) -> DataFrame:
    """GDP and GDP per capita rounded to two places, halves away from zero, as stored."""
    return latest.select(
        "state_id", *VINTAGE, "gdp_thousands", "gdp_per_capita",
        storage_decimal(F.col("gdp_thousands")).alias("gdp_thousands_stored"),
        storage_decimal(F.col("gdp_per_capita")).alias("gdp_per_capita_stored"))


def measure_revisions(measure_rows: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per place, measure and year: how many runs delivered it, how often it changed, first and last value."""
    return _revisions(of_successful_runs(_run_values(place_values(measure_rows)), fetch_runs))


def revisions_of(rows: DataFrame) -> DataFrame:
    """The same from cleaned rows with the tags of their runs; copies of a row change nothing."""
    return _revisions(_run_values(rows, RUN_TAGS))


def _run_values(rows: DataFrame, tags: tuple[str, ...] = ()) -> DataFrame:
    """Per run, place and measure: the last (largest pos) value."""
    return rows.groupBy("run_id", "state_id", "dataset", *tags).agg(F.max_by("value", "pos").alias("value"))


def _revisions(run_values: DataFrame) -> DataFrame:
    year = F.when(F.col("dataset") == "population", F.col("population_year")).otherwise(F.col("gdp_year"))
    per_run = run_values.withColumn("year", year)
    order = F.struct("started_at", "run_id")
    return per_run.groupBy("state_id", "dataset", "year").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("value").alias("distinct_values"),
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
        F.max_by("run_id", order).alias("last_run_id"),
    )


def yearly_development(ranked: DataFrame) -> DataFrame:
    """Growth of each ranked fact's figures against the same place's vintage one year earlier, and ranks gained.

    Growth is a fraction of the old figure. It is NULL without that vintage,
    without either figure or when the old one is 0.
    """
    years = (Window.partitionBy("state_id", F.col("population_year") - F.col("gdp_year"))
             .orderBy("population_year"))
    follows = F.lag("population_year").over(years) == F.col("population_year") - 1

    def growth(name: str) -> F.Column:
        new = F.col(name).cast("double")
        old = F.lag(new).over(years)
        return F.when(follows, F.try_divide(new - old, old))

    return ranked.select(
        "state_id", *VINTAGE,
        growth("population").alias("population_growth"), growth("gdp_thousands").alias("gdp_growth"),
        growth("gdp_per_capita").alias("per_capita_growth"),
        F.when(follows, F.lag("gdp_per_capita_rank").over(years) - F.col("gdp_per_capita_rank")).alias("rank_gain"))
