from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from regiostat.llm import class_language_model as M
from tests.llm.conftest import prose


def likelihood(bigrams: np.ndarray, of: np.ndarray, classes: int) -> float:
    member = np.eye(classes)[of]
    table = member.T @ bigrams @ member
    f = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
    return f(table) - f(table.sum(0)) - f(table.sum(1))


def test_no_single_move_improves_the_classes():
    rng = np.random.default_rng(4)
    truth = rng.integers(0, 3, 30)
    bigrams = rng.poisson(np.array([[1, 9, 1], [1, 1, 9], [9, 1, 1]])[truth][:, truth]).astype(float)
    found = M.exchange(bigrams, classes=3, sweeps=50)
    best = likelihood(bigrams, found, 3)
    for word in range(30):
        for k in range(3):
            moved = found.copy()
            moved[word] = k
            assert likelihood(bigrams, moved, 3) <= best + 1e-6


def test_scores(table):
    texts = {i: prose(i % 40, 200) for i in range(120)} | {200: None, 201: "", 202: "Never seen Words", 203: prose(1, 20_000)}
    rows = {r.doc_id: r for r in M.score_texts(table(list(texts.items()))).collect()}
    words = {i: (t or "").lower().split() + ["</end>"] for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if M.in_training(i) for w in ws)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for i, ws in words.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (not M.in_training(i), len(ws), sum(w in counts for w in ws), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
    held_out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_probabilities_sum_to_one(table):
    """One word after any other: all known words and the new word share the whole probability."""
    docs = table([(i, prose(i % 9, 60)) for i in range(40)])
    blocks = M.written(M.text_blocks(docs), "blocks")
    vocabulary = M.word_classes(blocks)
    sizes = {r["class"]: r["n"] for r in vocabulary.groupBy("class").sum("n").toDF("class", "n").collect()}
    table_ = M.transition_scores(M.coded_texts(blocks, vocabulary, sizes))
    assert np.allclose((10 ** table_).sum(1), 1)


def test_empty_table(table):
    assert M.score_texts(table([])).count() == 0


def test_blocks_are_written_one_at_a_time(spark):
    """Each block of over sixteen megabytes is a row group of its own, so no task holds two of them."""
    words = F.transform(F.sequence(F.lit(1), F.lit(300_000)),
                        lambda i: F.sha2((F.col("id") * 1_000_000 + i).cast("string"), 256))
    blocks = spark.range(3, numPartitions=1).select(F.encode(F.array_join(words, ""), "UTF-8").alias("codes"))
    files = M.written(blocks, "blocks", large_rows=True).inputFiles()
    assert [pq.ParquetFile(f.removeprefix("file://")).metadata.num_row_groups for f in files] == [3]
