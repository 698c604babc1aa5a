"""The file-path model of one data folder: cleaned tables, current facts, ranks and profiles.

Each intermediate table is built once per model and reused by every job that
needs it. Tables that several later stages read are written once to the shared
checkpoint folder; each model writes its own, so no answer is older than its
model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from regiostat.operators import cleaning, clustering, dimensions, facts, indicators
from regiostat.schemas import VINTAGE
from regiostat.sinks.scratch import written
from regiostat.sources.tables import Inputs


class FileModel:
    """Lazily built tables of the file path over the inputs under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, k: int = clustering.DEFAULT_K):
        self.spark = spark
        self.inputs = Inputs(spark, base_dir)
        self.k = k

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it from there."""
        return written(df, name)

    # ---------------------------------------------------------------- inputs
    @property
    def fetch_runs(self) -> DataFrame:
        return self.inputs.fetch_runs

    @property
    def measure_rows(self) -> DataFrame:
        return self.inputs.measure_rows

    # ------------------------------------------------------------ dimensions
    @cached_property
    def clean_regions(self) -> DataFrame:
        return cleaning.clean_regions(self.inputs.region_feed, self.fetch_runs)

    @cached_property
    def clean_places(self) -> DataFrame:
        return cleaning.clean_places(self.inputs.place_feed, self.fetch_runs)

    @cached_property
    def current_regions(self) -> DataFrame:
        return dimensions.current_regions(self.clean_regions, self.fetch_runs)

    @cached_property
    def current_places(self) -> DataFrame:
        return dimensions.current_places(self.clean_places, self.fetch_runs)

    # ----------------------------------------------------------------- facts
    @cached_property
    def latest_facts(self) -> DataFrame:
        """Current facts, from the rows that have landed so far."""
        return facts.latest_facts(self.measure_rows, self.fetch_runs)

    @cached_property
    def ranked(self) -> DataFrame:
        """latest_facts with the per-vintage dense rank; read by every later stage."""
        return self.keep(indicators.ranked_facts(self.keep(self.latest_facts, "facts")), "ranked")

    @cached_property
    def per_capita_rank(self) -> DataFrame:
        return self.ranked.select("state_id", *VINTAGE, "gdp_per_capita", "gdp_per_capita_rank")

    @cached_property
    def clustered(self) -> DataFrame:
        """Ranked facts with cluster and profile per vintage."""
        return self.keep(clustering.assign_profiles(self.ranked, VINTAGE, "state_id", self.k), "clustered")

    @cached_property
    def cluster_places(self) -> DataFrame:
        return self.clustered.select("state_id", *VINTAGE, "gdp_per_capita_rank", "cluster",
                                     "cluster_profile")

    @cached_property
    def indicators(self) -> DataFrame:
        return indicators.indicators_left(self.ranked, self.current_places, self.current_regions)

    @cached_property
    def indicators_clustered(self) -> DataFrame:
        """Indicator table with cluster and profile, as the ranking report shows it."""
        cl = self.clustered.select("state_id", *VINTAGE, "cluster", "cluster_profile")
        return self.indicators.join(cl, ["state_id", *VINTAGE], "left")

    def keep_labelled(self) -> None:
        """Write the current regions, places and indicators once, for jobs with several outputs made from them."""
        for name in ("current_regions", "current_places", "indicators"):
            setattr(self, name, self.keep(getattr(self, name), name.replace("_", "-")))

