"""Suspect figures and monthly profiles against plain computations."""

from __future__ import annotations

import random
import statistics
from datetime import date

from pyspark.sql import functions as F

from regiostat.operators import cleaning, intake_profiles
from regiostat.plans import queries
from regiostat.sources.tables import Inputs


def test_spans_from_monthly_profiles(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    rows = cleaning.clean_measure_tagged(inputs.measure_rows, inputs.fetch_runs, further=("fetched_at",)).select(
        "dataset", "state_id", "value", F.year("fetched_at").alias("y"), F.month("fetched_at").alias("m")).collect()
    for months in (1, 12):
        found = queries.intake_profile(spark, small_dir, months).collect()
        assert {(r.dataset, r.month) for r in found} == {(r.dataset, date(r.y, r.m, 1)) for r in rows}
        for r in found[::5]:
            end = 12 * r.month.year + r.month.month
            span = [x for x in rows if x.dataset == r.dataset and end - months < 12 * x.y + x.m <= end]
            assert r.figures == len(span)
            places = len({x.state_id for x in span})
            assert abs(r.places_approx - places) <= 0.05 * places
            below = sum(x.value < r.median_approx for x in span)
            above = sum(x.value > r.median_approx for x in span)
            assert max(below, above) <= 0.51 * len(span)
