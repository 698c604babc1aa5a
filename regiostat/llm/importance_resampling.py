"""Importance resampling: draw the documents whose words look most like a target collection.

Features are words and pairs of neighbouring words, each hashed by CRC-32 into one of a fixed number of buckets.
A bucket's gain is the log of how much more often the target holds its features than the corpus does. A document's
weight is the mean gain over its features. Random noise of the Gumbel kind, fixed by the document's id, turns
"take the highest scores" into a draw without replacement in proportion to the weights.

Hashing is vectorised: the distinct features of a block are grouped by length into matrices of bytes, and the
checksums of a whole group advance by one column at a time.

Two passes read the texts: one counts buckets, one weighs documents. Only bucket counts reach the driver, two
numbers for each bucket. Ranks come from counts per score and an order within each score, never from one sorted
task. Scores are whole numbers of a narrow range (thousandths of logarithms), so the counts per score stay small.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.llm.common import bytes_and_offsets, pieces, text_bytes, written

BUCKETS = 10_000
# Words whose features are formed together inside a task.
BLOCK_WORDS = 1 << 19
# Longer features are rare, so a matrix of them has hardly any rows; zlib takes them one by one.
MATRIX_BYTES = 96
# Letters A to Z become small; every other ASCII character but digits and letters parts words.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def _crc_table() -> np.ndarray:
    """CRC-32 of every single byte, by the reflected polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


CRC_TABLE = _crc_table()


def crc32_of(values: pa.BinaryArray) -> np.ndarray:
    """CRC-32 of every value: a matrix for each length, all its checksums updated column by column."""
    data, offsets = bytes_and_offsets(values)
    lengths = np.diff(offsets)
    found = np.zeros(len(values), np.uint32)
    by_length = np.argsort(lengths, kind="stable")
    for rows in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
        if not rows.size:
            continue
        length, begins = int(lengths[rows[0]]), offsets[rows]
        if length > MATRIX_BYTES:
            found[rows] = [zlib.crc32(data[b:b + length]) for b in begins]
            continue
        matrix = data[begins[:, None] + np.arange(length)]
        crc = np.full(rows.size, 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[rows] = ~crc
    return found


def split_words(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """All words of all texts, and the number of the text that each word is from."""
    data, offsets = bytes_and_offsets(texts)
    if not data.size:
        return pa.array([], pa.binary()), np.empty(0, np.int64)
    folded = np.frombuffer(data.tobytes().translate(WORD_BYTES), np.uint8)
    inside = folded != 0x20
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]          # words end where their text ends
    begins[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    word_offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    words = pa.BinaryArray.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(word_offsets), pa.py_buffer(folded[inside])])
    return words, np.searchsorted(offsets, starts, "right") - 1


def features(texts: pa.BinaryArray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every feature, a block of words at a time."""
    words, row = split_words(texts)
    for begin in range(0, len(words), BLOCK_WORDS):
        size = min(BLOCK_WORDS, len(words) - begin)
        block = words.slice(begin, size + 1).dictionary_encode()   # with the next word, for the last pair
        ids, vocabulary = block.indices.to_numpy().astype(np.int64), block.dictionary
        yield row[begin:begin + size], (crc32_of(vocabulary) % buckets)[ids[:size]]
        owner = row[begin:begin + len(ids)]
        first = np.flatnonzero(owner[:-1] == owner[1:])
        pairs = pa.array(ids[first] * len(vocabulary) + ids[first + 1]).dictionary_encode()
        codes = pairs.dictionary.to_numpy()
        joined = pc.binary_join_element_wise(
            vocabulary.take(pa.array(codes // len(vocabulary))), vocabulary.take(pa.array(codes % len(vocabulary))),
            b" ")
        yield owner[first], (crc32_of(joined) % buckets)[pairs.indices.to_numpy()]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        held = np.zeros(buckets, np.int64)
        for piece in pieces(batches, column):
            for _, found in features(piece.column(column).cast(pa.binary()), buckets):
                held += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in (texts.select(text_bytes(column)).mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    in_corpus, in_target, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([
        math.floor(1000 * math.log(float(t + 1) * (in_corpus + buckets) / (float(s + 1) * (in_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id",
                     column: str = "text") -> DataFrame:
    """Id, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0 without features) of each text."""
    def weigh(batches):
        for piece in pieces(batches, column):
            totals = np.zeros((3, piece.num_rows), np.int64)        # words, features, gains
            for i, (row, found) in enumerate(features(piece.column(column).cast(pa.binary()), len(gains))):
                held = np.bincount(row, minlength=piece.num_rows)
                totals[0] += held if i % 2 == 0 else 0
                totals[1] += held
                totals[2] += np.bincount(row, gains[found], piece.num_rows).astype(np.int64)
            mean = totals[2] // np.maximum(totals[1], 1)
            yield pa.RecordBatch.from_arrays(
                [piece.column("_id"), *map(pa.array, (totals[0], totals[1], mean))],
                ["_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("_id"), text_bytes(column))
    longs = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    schema = T.StructType([T.StructField("_id", rows.schema["_id"].dataType), *longs])
    return rows.mapInArrow(weigh, schema).withColumnRenamed("_id", id_column)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel draw, rounded down, fixed by ``key`` and ``seed``."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0 ** 32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to ``target``.

    Returns one row per row of ``docs``: its id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``
    (1 for the highest score, ties to the smaller id; NULL where not drawn). A NULL text counts as empty: no
    features, weight 0, never drawn. Repeated rows are drawn each by itself, and a NULL id comes before others in
    ties. An empty target gives every bucket a gain by corpus counts alone; an empty ``docs`` an empty result.
    Other columns are left out, so their names can't clash.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, column), bucket_counts(target, buckets, column))
    scored = written(document_weights(docs, gains, id_column, column)
                     .withColumn("score", F.col("weight") + gumbel_noise(F.col(id_column), seed)), "resample-scores")
    fit = F.col("n_words") >= min_words
    wanted = scored.where(fit).count() * percent // 100
    above = (scored.where(fit).groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_above", F.sum("_n").over(Window.orderBy(F.desc("score"))) - F.col("_n"))
             .where(F.col("_above") < wanted).select(F.col("score").alias("_score"), "_above"))
    placed = scored.join(F.broadcast(above), fit & (F.col("score") == F.col("_score")), "left")
    order = F.row_number().over(Window.partitionBy("score").orderBy(id_column))
    place = F.col("_above") + order
    drawn = placed.where(F.col("_above").isNotNull()).withColumn("rank", F.when(place <= wanted, place))
    rest = placed.where(F.col("_above").isNull()).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select(*scored.columns, "rank")
