"""Streaming intake: results equal the batch answers, also after a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from regiostat.operators import facts
from regiostat.sources.tables import Inputs
from regiostat.streaming.intake import CurrentFactsStream, hourly_result, start_hourly_intake


def _land_in_two_parts(spark, inputs, folder):
    """Split the feed by landing time into two drops of files under ``folder``."""
    rows = inputs.measure_rows
    cut = rows.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    first = rows.where(F.col("landed_at") <= cut)
    second = rows.where(F.col("landed_at") > cut)
    return first, second


def test_current_facts_stream_resumes_without_loss(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = os.path.join(work, "landed")
    first, second = _land_in_two_parts(spark, inputs, source)
    first.write.mode("append").parquet(source)
    job = CurrentFactsStream(spark, inputs.fetch_runs, os.path.join(work, "out"))
    checkpoint = os.path.join(work, "checkpoint")
    job.start(source, checkpoint).awaitTermination()
    second.write.mode("append").parquet(source)
    # Redeliver a slice of already landed rows as well (exact copies).
    first.limit(50).write.mode("append").parquet(source)
    job.start(source, checkpoint).awaitTermination()
    got = job.result()
    want = facts.latest_facts(inputs.measure_rows, inputs.fetch_runs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hourly_intake_equals_batch_counts(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    work = tempfile.mkdtemp(prefix="hourly-", dir="/tmp")
    source = os.path.join(work, "landed")
    first, second = _land_in_two_parts(spark, inputs, source)
    first.write.mode("append").parquet(source)
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    start_hourly_intake(spark, source, out, checkpoint).awaitTermination()
    second.write.mode("append").parquet(source)
    start_hourly_intake(spark, source, out, checkpoint).awaitTermination()
    got = hourly_result(spark, out)
    rows = inputs.measure_rows.dropDuplicates(["row_id"])
    want = rows.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 2 HOURS")).alias("late_rows"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
