"""Named jobs over the tables of a data folder, each with the settings meant for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm import (byte_bpe, chunk_recipes, class_language_model, decontamination, importance_resampling,
                           personal_data, quality_rules, simhash_duplicates, span_dedup, table_clustering,
                           token_store, url_filter)
from regiostat.session import scratch_path
from regiostat.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by the quality rules, with the figures that the base rules use."""
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judge_quality(read(spark, base_dir, "documents"), features=figures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *figures, failed.alias("base_failed"), "kept", "rejected_by")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in four bits or fewer."""
    groups = simhash_duplicates.duplicate_groups(read(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def byte_token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode the ids again, with digests of both."""
    ranks = byte_bpe.read_ranks(spark, "file://" + tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_texts(read(spark, base_dir, "documents"), ranks, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents to binary shards and read every document back through the index."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = read(spark, base_dir, "documents")
    store = token_store.write_tokens(docs, definition, end_id=2, path=scratch_path(spark, "token-ids"))
    stored = token_store.checksums(token_store.read_ids(token_store.locate(docs, store), store))
    return stored.join(token_store.corpus_starts(store), "shard").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find every document that holds a benchmark item, exact or edited."""
    return decontamination.find_benchmark_items(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove sentences that belong to a passage which an earlier document holds."""
    return span_dedup.remove_repeated_spans(read(spark, base_dir, "documents"))


URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by the rules for its address, else by the classifier."""
    return url_filter.judge_urls(read(spark, base_dir, "pages"), URL_RULES, url_filter.labelled_urls(spark))


def class_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document under a class-based language model of the corpus."""
    return class_language_model.score_texts(read(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the personal data in every document."""
    return personal_data.find_personal_data(read(spark, base_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a quarter of the documents, in proportion to how much their words look like the benchmark's."""
    drawn = importance_resampling.resample(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that are equal but for white space, with a digest of what they share."""
    return chunk_recipes.copy_groups(read(spark, base_dir, "documents"),
                                     digests=[lambda text: F.sha2(text, 256).alias("text_sha256")])


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put every embedding into one of eight clusters, with a digest of the cluster's centroid."""
    found = table_clustering.cluster_vectors(read(spark, base_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
