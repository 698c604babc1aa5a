"""Results hold every landed row, whatever the order of files, and files read back as written."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from regiostat.functions.text import storage_decimal
from regiostat.operators.profiling import is_late
from regiostat.plans import queries
from regiostat.sources.tables import Inputs
from regiostat.streaming.intake import CurrentFactsStream, hourly_result, start_hourly_intake


def test_streams_count_every_row_in_any_file_order(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    work = tempfile.mkdtemp(prefix="order-", dir="/tmp")
    source = os.path.join(work, "landed")
    rows = inputs.measure_rows
    # The newest rows land first; some rows come again in every file.
    for part in (3, 0, 2, 1):
        mine = rows.where(F.pmod("row_id", F.lit(4)) == part).union(rows.where(F.pmod("row_id", F.lit(50)) == 0))
        mine.orderBy(F.desc("landed_at")).coalesce(1).write.mode("append").parquet(source)
    job = CurrentFactsStream(spark, inputs.fetch_runs, os.path.join(work, "facts"))
    job.start(source, os.path.join(work, "c1"), max_files_per_trigger=1).awaitTermination()
    want = queries.latest_facts(spark, small_dir)
    assert job.result().exceptAll(want).count() == 0 and want.exceptAll(job.result()).count() == 0
    out = os.path.join(work, "hours")
    start_hourly_intake(spark, source, out, os.path.join(work, "c2"), max_files_per_trigger=1).awaitTermination()
    distinct = rows.dropDuplicates(["row_id"])
    got = hourly_result(spark, out).agg(F.sum("landed_rows"), F.sum("late_rows")).first()
    assert tuple(got) == (distinct.count(), distinct.where(is_late(F.col("landed_at"), F.col("fetched_at"))).count())


def test_later_files_show_in_the_next_answer(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    inputs = Inputs(spark, small_dir)
    inputs.fetch_runs.write.parquet(f"{folder}/fetch_runs.parquet")
    half = F.pmod(F.xxhash64("d1c"), F.lit(2))
    inputs.measure_rows.where(half == 0).write.parquet(f"{folder}/measure_rows.parquet")
    before = queries.per_capita_rank(spark, folder).count()
    inputs.measure_rows.where(half == 1).write.mode("append").parquet(f"{folder}/measure_rows.parquet")
    assert before < queries.per_capita_rank(spark, folder).count() == queries.latest_facts(spark, small_dir).count()


def test_money_is_rounded_once_and_never_overflows(spark):
    values = [1234.5749999999998, 0.125, -0.125, 0.0049999999999999996, 1.5e17, 1e300, None]
    got = spark.createDataFrame([(v,) for v in values], "x double").select(storage_decimal(F.col("x"))).collect()
    assert [None if r[0] is None else str(r[0]) for r in got] == ["1234.57", "0.13", "-0.13", "0.00", None, None, None]
