"""From raw documents to token ids: filter, de-duplicate, decontaminate, mask and tokenise a corpus.

Every stage reads what the stage before it kept. Stages are written as Parquet
to the shared folder, so a lost executor repeats at most one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiostat.llm import byte_bpe, decontamination, personal_data, quality_rules, simhash_duplicates
from regiostat.llm.common import written
from regiostat.llm.queries import tokenizer_file
from regiostat.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: four-word shingles, four differing bits at most."""
    return simhash_duplicates.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table, exact or edited."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    return personal_data.mask_personal_data(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and byte-level BPE ``ids`` of each document; decoding them gives back its text."""
    ranks = byte_bpe.read_ranks(spark, "file://" + tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_texts(docs, ranks, decoded=True).selectExpr(
        "doc_id", "ids", "CAST(octet_length(ids) / 4 AS BIGINT) AS n_tokens", "sha2(decoded, 256) AS text_sha256")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the result of the last one."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
