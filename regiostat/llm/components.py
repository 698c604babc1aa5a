"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that ``links`` (a, b) connect it to.

    Every node in turn hands its neighbours to the smallest of them: first the
    larger neighbours, then the smaller ones, until nothing changes. Groups
    thereby become stars around their smallest node in a number of rounds that
    grows with the logarithm of their size. Each round works on aggregates
    and joins, keeps at most as many links as before, and is written to the
    shared folder. Links to oneself and repeated links do no harm; nodes
    without a link are not listed.
    """

    def both_ways(df):
        return df.union(df.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def hand_over(df):
        """Link each neighbour b of a to the smallest of a and its neighbours."""
        least = df.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return df.join(least, "a")

    def ordered(df):
        return df.where("a > b").select("a", "b").distinct()

    stars = written(ordered(both_ways(written(links.select("a", "b"), "links"))), "links")
    state = None
    while True:
        large = (hand_over(both_ways(stars)).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        large = written(ordered(large), "links")
        small = hand_over(large)
        small = small.select("b", "least").union(small.select("a", "least")).toDF("a", "b")
        stars = written(ordered(small), "links")
        # Links only ever move to smaller nodes, so equal counts and sums mean equal tables.
        now = stars.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")),
                        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
