"""Region and place dimensions: the current record per id, and key-based upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _run_order(fetch_runs: DataFrame) -> DataFrame:
    return fetch_runs.select("run_id", "started_at")


def in_run_order(rows: DataFrame, fetch_runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the start of their run, dealt out by run and key.

    A run may list every place, and a place may be in every run; neither is left to one task to sort.
    """
    runs = _run_order(fetch_runs).hint("shuffle_hash")
    return rows.join(runs, "run_id").repartition("run_id", *keys)


def latest_per_key(rows: DataFrame, fetch_runs: DataFrame, keys: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """Per key, the values from the latest run by (started_at, run_id).

    Equivalent to applying each run's rows as an upsert in run order: each key
    carries the row of the latest run that has it, NULLs included.
    """
    best = F.max_by(F.struct("run_id", *values), F.struct("started_at", "run_id")).alias("_b")
    return (in_run_order(rows, fetch_runs, keys)
            .groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_b.{v}").alias(v) for v in values], F.col("_b.run_id").alias("run_id")))


def current_places(clean_places: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Each place's lenient record from the latest successful run that lists it."""
    return latest_per_key(clean_places, fetch_runs, ["state_id"],
                          ["state_code", "state_name", "region_id"])


def current_regions(clean_regions: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Each region's lenient record from the latest successful run that lists it."""
    return latest_per_key(clean_regions, fetch_runs, ["region_id"], ["region_code", "region_name"])


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key the batch holds, add new keys, keep the rest.

    The batch must hold one row per key. Batch values replace stored ones
    even when NULL; nothing is deleted. Applying the same batch twice gives
    the same table.
    """
    cols = target.columns
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*cols))


def upsert_runs(target: DataFrame, run_rows: DataFrame, fetch_runs: DataFrame,
                keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Apply many runs' rows to ``target`` in run order as one set-based upsert."""
    batch = latest_per_key(run_rows, fetch_runs, keys, values).drop("run_id")
    return upsert(target, batch, keys)


def place_history(clean_places: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Versions of each place: a new one starts with each run that changes its code, name or region.

    Runs that do not list a place neither end nor split a version; the last
    version of a place has no end.
    """
    in_time = Window.partitionBy("state_id").orderBy("started_at", "run_id")
    values = F.struct("state_code", "state_name", "region_id")
    changes = (clean_places.join(_run_order(fetch_runs), "run_id")
               .withColumn("_changed", ~values.eqNullSafe(F.lag(values).over(in_time))).where("_changed"))
    return changes.select(
        "state_id", F.row_number().over(in_time).alias("version"), "state_code", "state_name", "region_id",
        F.col("started_at").alias("valid_from"), F.lead("started_at").over(in_time).alias("valid_to"))
