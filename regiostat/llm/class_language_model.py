"""A class-based bigram language model of a corpus, and the probability of texts under it.

Every word belongs to a class. A word's probability is that of its class after
the class of the word before, times that of the word within its class. Classes
come from exchange clustering: a word moves to the class under which the
corpus is most probable, again and again.

The most frequent words, a fixed number, are clustered with each other from
their bigram counts over the whole corpus. Then every other word, however many
there are, takes the class that suits its neighbours best; that runs as a Spark
job and no task holds the vocabulary.

Texts are first written as blocks: the distinct words of some twenty megabytes of
text, and the texts as numbers of these words. Later steps look a word up once
for each block instead of once for each time it stands in a text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.common import lower_words, pieces, text_bytes, written

CORE_WORDS = 1000
CLASSES = 24
SWEEPS = 20
BLOCK_BYTES = 18 << 20
END = b""  # the end of a text counts as a word; no other word is empty
END_CLASS, UNKNOWN = 0, CLASSES + 1
STATES = CLASSES + 2
ONCE = 64  # marks words that training texts hold once


def in_training(doc_id) -> bool:
    """Hold out one document in seven, by the CRC-32 of its id as text."""
    return zlib.crc32(str(doc_id).encode()) % 7 != 2


def text_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: distinct ``words``, how often training texts hold them, and texts as word numbers."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def number(batches):
        task, n = TaskContext.get().partitionId(), 0
        for big in batches:
            for batch in pieces([big], "text", BLOCK_BYTES):
                ids = batch.column("doc_id").to_pylist()
                number_of = {END: 0}
                codes = []
                for text in batch.column("text").to_pylist():
                    codes.append(np.array([number_of.setdefault(w, len(number_of)) for w in [*lower_words(text), END]],
                                          np.int32))
                training = np.array([in_training(i) for i in ids])
                counts = np.zeros(len(number_of), np.int64)
                for text, trains in zip(codes, training):
                    if trains:
                        np.add.at(counts, text, 1)
                yield pa.record_batch({
                    "block": pa.array([task << 32 | n], pa.int64()),
                    "words": pa.array([list(number_of)], pa.list_(pa.binary())),
                    "counts": pa.array([counts], pa.list_(pa.int64())),
                    "doc_ids": pa.array([ids], pa.list_(batch.schema.field("doc_id").type)),
                    "training": pa.array([training], pa.list_(pa.bool_())),
                    "sizes": pa.array([list(map(len, codes))], pa.list_(pa.int32())),
                    "codes": pa.array([np.concatenate(codes).tobytes()], pa.binary())})
                n += 1

    return docs.select("doc_id", text_bytes()).mapInArrow(
        number, f"block long, words array<binary>, counts array<long>, doc_ids array<{kind}>, "
                "training array<boolean>, sizes array<int>, codes binary")


def training_mask(batch: pa.RecordBatch, row: int) -> np.ndarray:
    """For each word of a block's texts, whether its text is for training."""
    return np.repeat(np.array(batch["training"][row].as_py(), bool), batch["sizes"][row].as_py())


def core_bigrams(blocks: DataFrame, core: list[bytes]) -> np.ndarray:
    """How often training texts hold each pair of core words in a row, with any other word as number 0."""
    size = len(core) + 1
    shared = blocks.sparkSession.sparkContext.broadcast({w: i + 1 for i, w in enumerate(core)})

    def count(batches):
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                core_of = np.array([shared.value.get(w, 0) for w in batch["words"][row].as_py()], np.int64)
                text = core_of[np.frombuffer(batch["codes"][row].as_py(), np.int32)]
                keep = training_mask(batch, row)[1:]
                total += np.bincount((text[:-1] * size + text[1:])[keep], minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.record_batch({"pair": pa.array(pair), "n": pa.array(total[pair])})

    counted = (blocks.select("words", "codes", "training", "sizes").mapInArrow(count, "pair long, n long")
               .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())  # (CORE_WORDS + 1)^2 rows at most
    matrix = np.zeros(size * size, np.int64)
    matrix[counted["pair"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return matrix.reshape(size, size)


def exchange(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class (0 to ``classes`` - 1) for each word, by exchange clustering of their bigram counts.

    Words are visited by frequency; each moves to the class that raises the
    likelihood most, until a whole sweep moves none. Ties keep the smallest class.
    """
    n = len(bigrams)
    of = np.arange(n) % classes
    x_log = lambda x: x * np.log(np.maximum(x, 1))
    member = np.eye(classes)[of]
    table = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = False
        for word in range(n):
            right = np.bincount(of, bigrams[word], classes)
            left = np.bincount(of, bigrams[:, word], classes)
            own, twice = of[word], bigrams[word, word]
            right[own] -= twice
            left[own] -= twice
            table[own] -= right
            table[:, own] -= left
            table[own, own] -= twice
            after = table + np.outer(np.ones(classes), right)  # row k: the table's row if the word joins class k
            before = table.T + np.outer(np.ones(classes), left)
            gain = (x_log(after) - x_log(table)).sum(1) + (x_log(before) - x_log(table.T)).sum(1)
            cell, diagonal = np.diag(table), np.diag(table) + right + left + twice
            gain += x_log(diagonal) - x_log(np.diag(after)) - x_log(np.diag(before)) + x_log(cell)
            for totals, more in ((table.sum(1), right.sum() + twice), (table.sum(0), left.sum() + twice)):
                gain -= x_log(totals + more) - x_log(totals)
            best = int(np.argmax(gain > gain.max() - 1e-9))
            if gain[best] <= gain[own] + 1e-9:
                best = own
            moved |= best != own
            of[word] = best
            table[best] += right
            table[:, best] += left
            table[best, best] += twice
        if not moved:
            break
    return of


def word_classes(blocks: DataFrame) -> DataFrame:
    """``word``, ``n`` (times in training texts) and ``class`` (1 to CLASSES; 0 for the end) of the vocabulary."""
    spark = blocks.sparkSession
    counted = (blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).where("w.counts > 0")
               .groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n")))
    core = [bytes(r.word) for r in counted.where(F.length("word") > 0)
            .orderBy(F.desc("n"), "word").limit(CORE_WORDS).collect()]
    bigrams = core_bigrams(blocks, core)
    core_class = exchange(bigrams[1:, 1:]) + 1 if core else np.zeros(0, np.int64)
    # How well each class follows and precedes each other one; index 0 stands for a word outside the core.
    member = np.eye(CLASSES + 1)[np.concatenate([[0], core_class]).astype(int)]
    joint = (member.T @ bigrams @ member)[1:, 1:] + 0.5
    follows, precedes = np.zeros((2, CLASSES + 1, CLASSES))
    follows[1:] = np.log(joint / joint.sum(1, keepdims=True)) - np.log(joint.sum(0) / joint.sum())
    precedes[1:] = follows[1:].T
    shared = spark.sparkContext.broadcast((dict(zip(core, core_class.tolist())), follows, precedes))

    def choose(batches):
        class_of, follows, precedes = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                words = batch["words"][row].as_py()
                counts = batch["counts"][row].values.to_numpy()
                fixed = np.array([class_of.get(w, 0) for w in words], np.int64)
                codes = np.frombuffer(batch["codes"][row].as_py(), np.int32)
                near = fixed[codes]
                at = np.flatnonzero(training_mask(batch, row) & (near == 0))
                before = np.where(at > 0, near[at - 1], 0)
                after = near[np.minimum(at + 1, len(near) - 1)]
                # Words outside the core: the gain of each class, summed over the word's places in this block.
                best, most = np.zeros(len(words), np.int64), np.full(len(words), -np.inf)
                for k in range(CLASSES):
                    gain = np.bincount(codes[at], follows[before, k] + precedes[after, k], len(words))
                    best[gain > most] = k + 1
                    np.maximum(most, gain, out=most)
                chosen = np.where(fixed > 0, fixed, best)
                chosen[0] = END_CLASS
                held = np.flatnonzero(counts)
                yield pa.record_batch({"word": batch["words"][row].values.take(pa.array(held)),
                                       "class": pa.array(chosen[held].astype(np.int32)), "n": pa.array(counts[held])})

    votes = blocks.select("words", "counts", "codes", "training", "sizes").mapInArrow(
        choose, "word binary, class int, n long")
    # Blocks may disagree on a word; the class of most of its places wins, then the smaller one.
    return (votes.groupBy("word", "class").agg(F.sum("n").alias("n")).groupBy("word")
            .agg(F.sum("n").alias("n"), F.max_by("class", F.struct("n", -F.col("class"))).alias("class")))


def coded_texts(blocks: DataFrame, vocabulary: DataFrame, class_sizes: dict[int, int]) -> DataFrame:
    """Each document as the classes of its words, with the sums that need single words."""
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = np.ones(STATES)
    for k, n in class_sizes.items():
        sizes[k] = n
    places = blocks.select("block", F.posexplode("words").alias("number", "word"))
    found = places.join(vocabulary, "word").select(F.col("block").alias("of_block"), "number", "n", "class")

    def code(texts: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        number = found["number"].to_numpy()
        for row in range(texts.num_rows):
            codes = np.frombuffer(texts["codes"][row].as_py(), np.int32)
            n, state = np.zeros(codes.max() + 1, np.int64), np.full(codes.max() + 1, UNKNOWN, np.uint8)
            n[number], state[number] = found["n"].to_numpy(), found["class"].to_numpy()
            states = np.where(n == 1, state + ONCE, state).astype(np.uint8)[codes]
            lengths = np.array(texts["sizes"][row].as_py())
            starts = np.cumsum(lengths) - lengths

            def sums(of_word: np.ndarray) -> pa.Array:
                return pa.array(np.add.reduceat(of_word[codes], starts))

            out.append(pa.table({
                "doc_id": texts["doc_ids"][row].values, "held_out": pa.array(~np.array(texts["training"][row].as_py(), bool)),
                "n_tokens": pa.array(lengths), "n_known": sums((n > 0).astype(np.int64)),
                "base": sums(np.log10(n + 1)),
                "emission": sums(np.where(n > 0, np.log10(np.maximum(n, 1) / sizes[state]), 0)),
                "states": pa.array([states[a:a + b].tobytes() for a, b in zip(starts, lengths)], pa.binary())}))
        return pa.concat_tables(out)

    return (blocks.select("block", "codes", "doc_ids", "training", "sizes").groupBy("block")
            .cogroup(found.groupBy("of_block")).applyInArrow(
                code, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, "
                      "emission double, states binary"))


def transition_scores(coded: DataFrame) -> np.ndarray:
    """log10 P(state | state before), smoothed, from the training texts.

    Words that training texts hold once show how likely a new word is after
    each class, and what follows one; a new word is one single event.
    """

    def count(batches):
        total = np.zeros((3, STATES * STATES), np.int64)
        for batch in batches:
            for states in batch.column("states").to_pylist():
                now = np.frombuffer(b"\0" + states, np.uint8).astype(np.int64)
                once, now = now >= ONCE, now % ONCE
                pair = now[:-1] * STATES + now[1:]
                total[0] += np.bincount(pair, minlength=STATES * STATES)
                total[1] += np.bincount(pair[once[1:]], minlength=STATES * STATES)
                total[2] += np.bincount(pair[once[:-1]], minlength=STATES * STATES)
        pair = np.arange(total.size)
        yield pa.record_batch({"pair": pa.array(pair), "n": pa.array(total.ravel())})

    rows = (coded.where("NOT held_out").select("states").mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).collect())  # 3 x STATES^2 rows
    total = np.zeros(3 * STATES * STATES)
    for r in rows:
        total[r.pair] = r.n
    pairs, new_next, new_before = total.reshape(3, STATES, STATES)
    pairs[UNKNOWN] = new_before.sum(0)
    new = new_next.sum(1)
    new[UNKNOWN] = pairs[UNKNOWN].sum() * new.sum() / max(1, pairs.sum())
    after = pairs.sum(1)
    share_new = (new + 0.5) / (after + 1)
    known = np.ones(STATES, bool)
    known[UNKNOWN] = False
    overall = (pairs[known].sum(0) + 0.5) * known
    smooth = (pairs * known + overall / overall.sum()) / (pairs[:, known].sum(1, keepdims=True) + 1)
    table = smooth * (1 - share_new)[:, None]
    table[:, UNKNOWN] = share_new
    return np.log10(np.maximum(table, 1e-300))


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the training documents and score every whole text.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end of the
    text), ``n_known``, ``train_tokens``, ``base_score`` (unigrams with one
    added to each count), ``score`` (log10 probability under the model) and
    ``perplexity``. NULL and empty texts hold only their end. Repeated rows
    are learnt from and scored each. Without training documents every word is
    new. An empty table gives no rows; further columns are not read.
    """
    blocks = written(text_blocks(docs), "text-blocks", large_rows=True)
    vocabulary = written(word_classes(blocks), "word-classes")
    by_class = vocabulary.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    total, distinct = sum(r.n for r in by_class), sum(r.words for r in by_class)
    coded = written(coded_texts(blocks, vocabulary, {r["class"]: r.n for r in by_class}), "coded-texts")
    table = docs.sparkSession.sparkContext.broadcast(transition_scores(coded))
    each = float(np.log10(total + distinct + 1))

    def score(batches):
        for batch in batches:
            found = []
            for states in batch.column("states").to_pylist():
                now = np.frombuffer(b"\0" + states, np.uint8) % ONCE
                found.append(float(table.value[now[:-1], now[1:]].sum()))
            score = np.array(found) + batch.column("emission").to_numpy()
            n = batch.column("n_tokens").to_numpy()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": batch.column("n_tokens"),
                "n_known": batch.column("n_known"), "train_tokens": pa.array(np.full(len(n), total)),
                "base_score": pa.array(batch.column("base").to_numpy() - n * each), "score": pa.array(score),
                "perplexity": pa.array(10 ** (-score / n))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return coded.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                   "base_score double, score double, perplexity double")
