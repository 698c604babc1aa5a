"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from regiostat.operators import cleaning, clustering, dimensions, facts, indicators
from regiostat.sources.tables import Inputs
from tests import fixtures as fx


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_facts_and_ranks_ignore_partitioning(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    rows, runs = inputs.measure_rows, inputs.fetch_runs
    shuffled = rows.repartition(7).orderBy(F.rand(3))
    a = indicators.ranked_facts(facts.latest_facts(rows.coalesce(1), runs))
    b = indicators.ranked_facts(facts.latest_facts(shuffled, runs.repartition(3)))
    assert _same(a, b)


def test_profiles_ignore_partitioning(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    rows, runs = inputs.measure_rows, inputs.fetch_runs
    one = indicators.ranked_facts(facts.latest_facts(rows.coalesce(1), runs))
    many = indicators.ranked_facts(facts.latest_facts(rows.repartition(5), runs))
    a = clustering.cluster_places(one).select("state_id", "population_year", "cluster")
    b = clustering.cluster_places(many).select("state_id", "population_year", "cluster")
    assert _same(a, b)


def test_one_large_run_is_shared_between_tasks(spark):
    rows = fx.measure_rows(spark, [(i, 1, "population", i, str(i), "Place", "5") for i in range(1, 401)])
    parts = facts.place_values(rows).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 1 and max(r["count"] for r in parts) < 400


def test_one_large_place_list_is_shared_between_tasks(spark):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023)])
    feed = fx.place_feed(spark, [(i, 1, i, str(i), "PL", "Place", None) for i in range(1, 401)])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        listed = dimensions.in_run_order(cleaning.clean_places(feed, runs), runs, ["state_id"])
        parts = listed.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(r["count"] for r in parts) == 400 and max(r["count"] for r in parts) < 400


def test_dealing_by_run_and_place_changes_no_figure(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    rows, runs = inputs.measure_rows, inputs.fetch_runs
    cleaned = cleaning.clean_measure_tagged(rows, runs)
    names = facts.RUN_MEASURES.names
    dealt, direct = (sorted(map(str, df.select(*names).collect()))
                     for df in (facts.run_figures(rows, runs), facts.run_place_measures(cleaned)))
    assert dealt == direct
