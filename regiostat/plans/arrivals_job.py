"""Periodic warehouse loads that take in only what arrived since the last one.

A load reads measure rows that landed, and region and place lists of runs that
started, between the end of the last load and its own. Beside the warehouse
tables it keeps, per place and vintage, the figures of the best complete run
and of newer runs that still lack a measure. That is all a later row can
change. So late rows of old runs count, an old run that lands late replaces
nothing newer, and however the arrivals are cut into loads, the tables end the
same.

Only vintages with new figures, or with facts of places just listed for the
first time, are ranked, clustered and written again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat import schemas
from regiostat.operators import cleaning, clustering, dimensions, facts, indicators, warehouse
from regiostat.schemas import VINTAGE
from regiostat.sinks.files import CSV_OPTIONS, write_csv
from regiostat.sinks.scratch import written
from regiostat.sinks.snapshots import PendingSnapshot, Snapshot, SnapshotStore, changed_parts, part_of
from regiostat.sources.tables import Inputs

DELIVERIES = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("population", T.BooleanType()),
                           T.StructField("gdp", T.BooleanType())])
FAILED_RECORDS = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("source", T.StringType()),
                               T.StructField("record_id", T.LongType())])


def moment(at: datetime | str) -> Column:
    """A timestamp without zone, given as text so that no session time zone shifts it."""
    return F.lit(str(at)).cast("timestamp_ntz")


def between(column: str, since: str | None, until: str) -> Column:
    """Whether a time is in [since, until)."""
    before = F.col(column) < moment(until)
    return before & (F.col(column) >= moment(since)) if since else before


class ArrivalsLoad:
    """The warehouse under ``root``, kept current by loads of new arrivals."""

    def __init__(self, spark: SparkSession, inputs: Inputs, root: str, k: int = clustering.DEFAULT_K):
        self.spark, self.inputs, self.k = spark, inputs, k
        self.root = root.rstrip("/")
        self.store = SnapshotStore(spark, root)

    def facts(self) -> DataFrame:
        return self.store.snapshot().read("facts", schemas.FACT_STORE)

    def failed_runs(self) -> DataFrame:
        """Runs that strict cleaning refused so far: the record at fault, or the measures without a valid row.

        A run whose rows are still to land is listed until they do.
        """
        now = self.store.snapshot()
        delivered = (now.read("deliveries", DELIVERIES).groupBy("run_id")
                     .agg(F.bool_or("population").alias("population"), F.bool_or("gdp").alias("gdp")))
        missing = F.array_join(F.array_compact(F.array(*[
            F.when(~F.coalesce(F.col(name), F.lit(False)), name) for name in ("population", "gdp")])), ",")
        runs = self.inputs.fetch_runs.where((F.col("status") == "ok") & between("started_at", None, now.notes["until"]))
        measures = (runs.select("run_id").join(delivered, "run_id", "left").withColumn("empty_measures", missing)
                    .where("empty_measures <> ''")
                    .select("run_id", F.lit("measures").alias("source"), F.lit(None).cast("long").alias("record_id"),
                            "empty_measures"))
        return (now.read("failed_records", FAILED_RECORDS).withColumn("empty_measures", F.lit(None).cast("string"))
                .unionByName(measures))

    # ---------------------------------------------------------------- loading
    def create(self) -> None:
        """Take over the fact table as it was before the first load."""
        new = self.store.begin()
        new.replace("facts", self.inputs.fact_store, VINTAGE)
        self.store.commit(new, until=None)

    def load(self, loaded_at: datetime, until: datetime | None = None) -> Snapshot:
        """Load what arrived before ``until`` (all that is there by default) and was not loaded yet."""
        if self.store.snapshot().number == 0:
            self.create()
        new = self.store.begin()
        since = new.notes["until"]
        end = str(until) if until else self._end_of_arrivals(since)
        self._load_lists(new, since, end)
        self._load_facts(new, self._load_figures(new, since, end), loaded_at)
        return self.store.commit(new, until=end, loaded_at=str(loaded_at))

    def _end_of_arrivals(self, since: str | None) -> str:
        """A moment after all that has landed or started, and not before ``since``."""
        landed = self.inputs.measure_rows.agg(F.max("landed_at").alias("t"))
        started = self.inputs.fetch_runs.agg(F.max("started_at").alias("t"))
        last = landed.union(started).agg((F.max("t") + F.expr("INTERVAL 1 SECOND")).cast("string")).first()[0]
        return max(filter(None, (last, since)), default="1970-01-01 00:00:00")

    def _load_lists(self, new: PendingSnapshot, since: str | None, until: str) -> None:
        """Apply the region lists, then the place lists of the runs that started in the interval."""
        runs = self.inputs.fetch_runs.where(between("started_at", since, until))
        for table, schema, feed, clean in (
                ("regions", schemas.REGIONS, self.inputs.region_feed, cleaning.clean_regions_strict_with_failures),
                ("places", schemas.PLACES, self.inputs.place_feed, cleaning.clean_places_strict_with_failures)):
            rows, failures = clean(feed, runs)
            rows = written(rows, f"new-{table}")
            if not rows.isEmpty():
                key, *values = schema.names
                new.replace(table, dimensions.upsert_runs(new.read(table, schema), rows, runs, [key], values))
            new.append("failed_records", failures.select("run_id", F.lit(table).alias("source"), "record_id"))

    def _load_figures(self, new: PendingSnapshot, since: str | None, until: str) -> set[str]:
        """Add the new measure rows to the kept figures; returns the vintages whose facts may change."""
        rows = self.inputs.measure_rows.where(between("landed_at", since, until))
        arrived = written(facts.run_place_measures(
            cleaning.clean_measure_tagged(rows, self.inputs.fetch_runs, copies=True)), "new-figures")
        new.append("deliveries", arrived.groupBy("run_id").agg(
            F.bool_or(F.col("pop_pos").isNotNull()).alias("population"),
            F.bool_or(F.col("gdp_pos").isNotNull()).alias("gdp")))
        touched = self._vintages(arrived)
        if touched:
            kept = new.read("figures", facts.RUN_MEASURES, only=touched)
            new.replace("figures", facts.without_overtaken_runs(written(
                facts.combine_run_measures(kept.unionByName(arrived)), "figures")), VINTAGE)
        before = self.store.snapshot().read("places", schemas.PLACES)
        first_listed = new.read("places", schemas.PLACES).join(before, "state_id", "left_anti")
        if new.folders("places") != self.store.snapshot().folders("places"):
            touched |= self._vintages(new.read("figures", facts.RUN_MEASURES).join(first_listed, "state_id", "left_semi"))
        return touched

    @staticmethod
    def _vintages(df: DataFrame) -> set[str]:
        return {part_of(r, VINTAGE) for r in df.select(*VINTAGE).distinct().collect()}

    def _load_facts(self, new: PendingSnapshot, touched: set[str], loaded_at: datetime) -> None:
        """Rank, cluster and merge the current facts of the touched vintages, and write their files."""
        if touched:
            latest = written(facts.latest_from_run_measures(new.read("figures", facts.RUN_MEASURES, only=touched)),
                             "latest")
            ranked = written(indicators.ranked_facts(latest), "ranked")
            clustered = clustering.assign_profiles(ranked, VINTAGE, "state_id", self.k)
            known = indicators.facts_known_places(ranked, new.read("places", schemas.PLACES))
            merged = warehouse.merge_facts(new.read("facts", schemas.FACT_STORE, only=touched),
                                           warehouse.fact_batch(known, clustered), loaded_at, touch_equal=False)
            new.replace("facts", warehouse.fact_columns(merged), VINTAGE)
        self._write_files(new)

    def _write_files(self, new: PendingSnapshot) -> None:
        """The tables as CSV files below ``processed``; of the facts, only vintages written by this load."""
        write_csv(new.read("regions", schemas.REGIONS), f"{self.root}/processed/regions")
        write_csv(new.read("places", schemas.PLACES), f"{self.root}/processed/places")
        (changed_parts(self.store.snapshot(), new, "facts", schemas.FACT_STORE)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*VINTAGE)
         .options(**CSV_OPTIONS, emptyValue='""').csv(f"{self.root}/processed/facts"))


# ------------------------------------------------------------------- history

HISTORY_VALUES = ("population", "gdp_thousands", "gdp_per_capita", "gdp_per_capita_rank")


def fact_history(store: SnapshotStore) -> DataFrame:
    """Every version of every fact over all loads of ``store``: its figures and rank, from when to when.

    A load opens a version where it changed a figure or the rank; the stored
    facts from before the first load are first versions. Only vintages that a
    load wrote are read for it.
    """
    snapshots = [store.snapshot(n) for n in range(store.snapshot().number + 1)]
    states = []
    for before, after in zip(snapshots, snapshots[1:]):
        shown_from = F.col("loaded_at") if after.number == 1 else moment(after.notes["loaded_at"])
        states.append(changed_parts(before, after, "facts", schemas.FACT_STORE).select(
            *warehouse.FACT_KEY, "fact_id", *HISTORY_VALUES, F.lit(after.number).alias("_load"),
            shown_from.alias("valid_from")))
    rows = states[0]
    for state in states[1:]:
        rows = rows.unionByName(state)
    in_order = Window.partitionBy(*warehouse.FACT_KEY).orderBy("_load")
    values = F.struct(*HISTORY_VALUES)
    versions = rows.withColumn("_new", ~values.eqNullSafe(F.lag(values).over(in_order))).where("_new")
    return versions.select(
        *warehouse.FACT_KEY, F.row_number().over(in_order).alias("version"), "fact_id", *HISTORY_VALUES,
        "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))
