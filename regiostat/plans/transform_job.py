"""Per-run transform of archived raw responses: JSON records to cleaned, ranked, clustered facts.

The records of each run are cleaned with the same rules as the landed feeds
(records ordered by page, then position in the body); facts pair every
population record with every GDP record of a place within the run, and are
ranked and clustered per run. Records and facts are written once to the shared
checkpoint folder, so that no later step reads the responses again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.operators import cleaning, clustering, facts
from regiostat.operators.ranking import dense_rank_desc
from regiostat.schemas import VINTAGE
from regiostat.sinks.files import write_csv
from regiostat.sinks.scratch import written
from regiostat.sources import payloads
from regiostat.sources.tables import Inputs

FACT_COLUMNS = ("run_id", "pop_payload_id", "pop_idx", "gdp_payload_id", "gdp_idx", "state_id",
                "state_name", "population_year", "gdp_year", "population", "gdp_thousands",
                "gdp_per_capita", "gdp_per_capita_rank", "cluster", "cluster_profile")


def transform_records(records: DataFrame, api_payloads: DataFrame, fetch_runs: DataFrame
                      ) -> dict[str, DataFrame]:
    """Cleaned regions, places and ranked, clustered fact pairs of each successful archived run."""
    feeds = payloads.record_feeds(records, api_payloads)
    regions = cleaning.clean_regions(feeds["regions"], fetch_runs)
    places = cleaning.clean_places(feeds["places"], fetch_runs)
    pairs = facts.build_facts(feeds["measures"], fetch_runs)
    pop_pid, pop_idx = payloads.split_record_id(F.col("pop_row_id"))
    gdp_pid, gdp_idx = payloads.split_record_id(F.col("gdp_row_id"))
    pairs = pairs.select("*", pop_pid.alias("pop_payload_id"), pop_idx.alias("pop_idx"),
                         gdp_pid.alias("gdp_payload_id"), gdp_idx.alias("gdp_idx"))
    ranked = written(dense_rank_desc(written(pairs, "fact-pairs"), ["run_id"], "gdp_per_capita", "gdp_per_capita_rank"),
                     "ranked-pairs")
    clustered = clustering.assign_profiles(
        ranked.withColumn("_pair", F.xxhash64("pop_row_id", "gdp_row_id")), ["run_id"], "_pair")
    return {"regions": regions, "places": places, "facts": clustered.select(*FACT_COLUMNS)}


def transform_archived_runs(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Transform every archived run and write its processed regions, places and facts."""
    inputs = Inputs(spark, base_dir)
    api = inputs.api_payloads
    records = written(payloads.payload_records(payloads.json_records(api)), "records")
    out = transform_records(records, api, inputs.fetch_runs)
    out["facts"] = written(out["facts"], "facts")
    for name, df in out.items():
        write_csv(df, f"{out_dir}/{name}")
    return out["facts"]
