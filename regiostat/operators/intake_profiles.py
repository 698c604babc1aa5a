"""Monthly profiles of what the source delivered, small enough to merge over any span of months.

A profile holds a count, a sketch of the places and a sketch of the values of
one measure and month. Sketches merge without the rows that they stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES_BITS = 14        # 2^14 registers: estimates within about 1 %
VALUES_K = 1024         # ranks within about 0.5 %


def monthly_profiles(measures: DataFrame) -> DataFrame:
    """One profile for each measure and calendar month of ``fetched_at``."""
    month = F.make_date(F.year("fetched_at"), F.month("fetched_at"), F.lit(1))
    return measures.groupBy("dataset", month.alias("month")).agg(
        F.count(F.lit(1)).alias("figures"), F.hll_sketch_agg("state_id", F.lit(PLACES_BITS)).alias("places"),
        F.kll_sketch_agg_double("value", F.lit(VALUES_K)).alias("amounts"))


def spans_ending_each_month(profiles: DataFrame, months: int) -> DataFrame:
    """Figures, places and median of the ``months`` months up to each month that has a profile.

    Months without a profile count towards the span but have no row.
    """
    ends = profiles.select("dataset", F.col("month").alias("end"))
    reached = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH")))
    merged = (profiles.withColumn("end", reached).join(ends, ["dataset", "end"]).groupBy("dataset", "end")
              .agg(F.sum("figures").alias("figures"), F.hll_union_agg("places").alias("places"),
                   F.kll_merge_agg_double("amounts", F.lit(VALUES_K)).alias("amounts")))
    return merged.select("dataset", F.col("end").alias("month"), "figures",
                         F.hll_sketch_estimate("places").alias("places_approx"),
                         F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("median_approx"))
