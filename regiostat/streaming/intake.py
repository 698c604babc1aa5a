"""Streaming intake of landed measure records.

Both jobs read the measure feed as a file stream. Files may arrive in any
order, and copies of a row in any batch; no row is dropped for lateness.

* Hourly counts: each micro-batch writes its own partial result under its batch
  id (a replayed batch overwrites the same folder). Partials keep row ids, so a
  row counts once.
* Current facts: Spark's streaming state holds the last record of each run,
  place and measure. A batch gives only the places whose figures it changed, and
  these are merged into the current facts. Merging a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat import schemas
from regiostat.functions.stamps import whole_hour
from regiostat.operators import facts
from regiostat.operators.cleaning import RUN_TAGS, parsed_measure, ok_runs, MEASURE_COLUMNS
from regiostat.operators.profiling import is_late
from regiostat.schemas import VINTAGE
from regiostat.sinks.scratch import written
from regiostat.sinks.snapshots import SnapshotStore, part_of


def measure_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed measure feed under ``path`` as a stream, copies included."""
    reader = spark.readStream.schema(schemas.MEASURE_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# ------------------------------------------------------------ hourly intake

def hourly_partials(batch: DataFrame) -> DataFrame:
    """The distinct rows of one micro-batch with their hour of fetch time and whether they landed late."""
    return batch.dropDuplicates(["row_id"]).select(
        whole_hour(F.col("fetched_at")).alias("window_start"), "row_id",
        is_late(F.col("landed_at"), F.col("fetched_at")).alias("late"))


def hourly_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows and late rows per hour of fetch time over all batches, each row counted once."""
    partial = (spark.read.schema("window_start timestamp_ntz, row_id long, late boolean, batch_id long")
               .parquet(f"{out_dir}/partials"))
    return partial.dropDuplicates(["row_id"]).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_if("late").alias("late_rows"))


def start_hourly_intake(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the hourly intake stream; returns the StreamingQuery."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (hourly_partials(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}"))

    writer = (measure_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ----------------------------------------------------------- current facts

def run_measures(rows: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per run and place: the last population and GDP record, kept as state when ``rows`` is a stream."""
    parsed = parsed_measure(rows.join(ok_runs(fetch_runs), "run_id"), trim_names=True)
    valid = parsed.where(F.col("state_id").isNotNull() & F.col("value").isNotNull())
    return facts.run_place_measures(valid.select(*MEASURE_COLUMNS, *RUN_TAGS))


class CurrentFactsStream:
    """Keeps the current facts up to date as measure records land.

    The table ``best`` holds, per place and vintage, the figures of the latest
    complete run; a batch reads and writes only the vintages that it touches.
    """

    def __init__(self, spark: SparkSession, fetch_runs: DataFrame, out_dir: str):
        self.spark = spark
        self.fetch_runs = fetch_runs
        self.store = SnapshotStore(spark, f"{out_dir.rstrip('/')}/tables")

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Merge the runs that a batch completed or changed into the best ones."""
        complete = written(changed.where("pop_pos IS NOT NULL AND gdp_pos IS NOT NULL"), "changed-runs")
        touched = {part_of(r, VINTAGE) for r in complete.select(*VINTAGE).distinct().collect()}
        if touched:
            new = self.store.begin()
            known = new.read("best", facts.RUN_MEASURES, only=touched).unionByName(complete)
            new.replace("best", facts.without_overtaken_runs(facts.combine_run_measures(known)), VINTAGE)
            self.store.commit(new, batch_id=batch_id)

    def start(self, source: str, checkpoint: str, available_now: bool = True,
              max_files_per_trigger: int | None = None):
        rows = measure_stream(self.spark, source, max_files_per_trigger)
        writer = (run_measures(rows, self.fetch_runs).writeStream.outputMode("update")
                  .foreachBatch(self.write_batch).option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def result(self) -> DataFrame:
        return facts.latest_from_run_measures(self.store.snapshot().read("best", facts.RUN_MEASURES))
