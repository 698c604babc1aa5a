"""Ranking and numbering within very large groups.

A window partitioned by vintage alone would put a whole vintage into one
task. Both helpers here split a group into buckets that follow its order,
count each bucket, turn the counts into offsets over the small table of
buckets, and finish the numbering inside each bucket. Equal values always
share a bucket, so the result equals the single-window answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.sinks.scratch import written

# Buckets per doubling of |value| for the dense rank: a relative bucket width
# of about 0.017 %, so a bucket holds only values that are nearly equal.
_LOG_BUCKETS_PER_OCTAVE = 4096
_POSITIVE_BASE = 1 << 23


def monotone_bucket(x: Column) -> Column:
    """A long that never decreases as ``x`` grows: sign, then log2 of |x| in fine steps."""
    mag = F.floor(F.log2(F.abs(x)) * F.lit(float(_LOG_BUCKETS_PER_OCTAVE)))
    return (F.when(x > 0, F.lit(_POSITIVE_BASE) + mag)
            .when(x < 0, -(F.lit(_POSITIVE_BASE) + mag))
            .otherwise(F.lit(0)).cast("long"))


def _offsets(counts: DataFrame, group_cols: Sequence[str], bucket_col: str,
             descending: bool) -> DataFrame:
    order = F.col(bucket_col).desc() if descending else F.col(bucket_col).asc()
    w = (Window.partitionBy(*group_cols).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(*group_cols, bucket_col,
                         F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))


def dense_rank_desc(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    rank_col: str) -> DataFrame:
    """Add the dense rank of ``value_col`` within ``group_cols``, highest first.

    NULL values get a NULL rank and take no rank. Ranking runs over the
    distinct values only, so a value shared by very many rows costs one row.
    """
    g = list(group_cols)
    values = (df.where(F.col(value_col).isNotNull())
              .select(*g, value_col).distinct()
              .withColumn("_bucket", monotone_bucket(F.col(value_col))))
    counts = values.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, g, "_bucket", descending=True)
    inner = Window.partitionBy(*g, "_bucket").orderBy(F.col(value_col).desc())
    ranked = (values.join(offsets, [*g, "_bucket"])
              .select(*g, value_col,
                      (F.col("_offset") + F.row_number().over(inner)).cast("int").alias(rank_col)))
    return df.join(ranked, [*g, value_col], "left")


def line_numbers_by_rank(df: DataFrame, group_cols: Sequence[str], rank_col: str,
                         tie_order: Sequence[Column], line_col: str) -> DataFrame:
    """Number rows 1.. within each group, ordered by an integer rank (NULLs last), then ``tie_order``.

    Rows are split into ranges of the whole order, so neither many unranked
    rows nor a rank shared by many end up in one task. The ranges are written
    once, as each row must keep its range while they are counted and numbered.
    """
    g = list(group_cols)
    order = [F.col(rank_col).asc_nulls_last(), *tie_order]
    ranges = written(df.repartitionByRange(*g, *order).withColumn("_bucket", F.spark_partition_id()), "line-ranges")
    counts = ranges.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, g, "_bucket", descending=False)
    inner = Window.partitionBy(*g, "_bucket").orderBy(*order)
    return (ranges.join(offsets, [*g, "_bucket"])
            .withColumn(line_col, (F.col("_offset") + F.row_number().over(inner)).cast("int"))
            .drop("_bucket", "_offset"))
