"""Find benchmark items in training texts, edited copies included.

Rare word n-grams of the items are seeds. A text that holds a seed of an item
is aligned with that item word by word (Smith-Waterman), so a copy is found
although words were changed, dropped or added.

How rare an n-gram is comes from counts over the whole corpus. Of every few
consecutive n-grams of an item the rarest is a seed, so an item has seeds all
along, even where its text was copied so often that none of it is rare any more.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.common import ASCII_LOWER, map_texts, text_bytes

PUNCTUATION = b".,;:!?\"'()[]{}*#%&$|"
# Items handled in one pass over the corpus; a larger benchmark takes several passes.
PASS_BYTES = 4 << 20
SEED_WORDS = 3
SEED_EVERY = 4
# Chance alignments with seeds stay below a third; half-rewritten copies score higher than this.
SIMILARITY = 0.4
# Ordinary texts share phrases of a few words with an item: a shorter score counts only as a copy of the whole item.
LEAST_SCORE = 8
# No two texts share so much by chance, however small a part of the item it is.
EXCERPT_SCORE = 20
MIXER = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: bytes) -> list[bytes]:
    """Words without punctuation, A to Z in lower case."""
    return text.translate(ASCII_LOWER, PUNCTUATION).split()


def ngram_keys(codes: np.ndarray, n: int = SEED_WORDS) -> np.ndarray:
    """A key for each run of n words; 0 where a word is in no item."""
    size = len(codes) - n + 1
    if size < 1:
        return np.zeros(0, np.uint64)
    keys, known = np.zeros(size, np.uint64), np.ones(size, bool)
    for i in range(n):
        part = codes[i:i + size]
        keys = (keys + part.astype(np.uint64)) * MIXER
        keys ^= keys >> np.uint64(29)
        known &= part > 0
    return np.where(known, keys | np.uint64(1), np.uint64(0))


@dataclass
class ItemIndex:
    """The items of one pass: their words as codes and, per n-gram, where it stands."""

    items: list[int | None]
    codes: list[np.ndarray]
    code_of: dict[bytes, int]
    keys: np.ndarray
    item_of: np.ndarray
    offset_of: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int | None, bytes]]) -> "ItemIndex":
        code_of: dict[bytes, int] = {}
        codes = [np.array([code_of.setdefault(w, len(code_of) + 1) for w in plain_words(text)], np.int32)
                 for _, text in items]
        grams = [ngram_keys(c) for c in codes]
        keys = np.concatenate([np.zeros(0, np.uint64), *grams])
        item_of = np.repeat(np.arange(len(items)), list(map(len, grams)))
        offset_of = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
        return cls([i for i, _ in items], codes, code_of, keys, item_of, offset_of.astype(np.int64))

    def text_codes(self, text: bytes) -> np.ndarray:
        get = self.code_of.get
        words = plain_words(text)
        return np.fromiter((get(w, 0) for w in words), np.int32, len(words))

    def seeds(self, counts: dict[int, int]) -> "ItemIndex":
        """Keep the rarest n-gram of every SEED_EVERY consecutive ones of an item."""
        rare = np.array([counts.get(k, 0) for k in self.keys.tolist()], np.int64)
        chosen = np.zeros(len(self.keys), bool)
        ends = np.cumsum(np.bincount(self.item_of, minlength=len(self.items)))
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            for at in range(start, max(start + 1, end - SEED_EVERY + 1)):
                if at < end:
                    chosen[at + int(np.argmin(rare[at:min(at + SEED_EVERY, end)]))] = True
        order = np.flatnonzero(chosen)[np.argsort(self.keys[chosen], kind="stable")]
        return ItemIndex(self.items, self.codes, self.code_of, self.keys[order], self.item_of[order], self.offset_of[order])


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: its score and the first and last matched word of ``text``.

    A match scores 1; a changed, missing or additional word costs 1. Of equal
    scores the first one counts.
    """
    steps = np.arange(len(text))

    def best_end(a, b):
        row, best, end = np.zeros(len(b) + 1, np.int64), 0, 0
        for code in a:
            open_row = np.maximum(np.maximum(row[:-1] + np.where(b == code, 1, -1), row[1:] - 1), 0)
            row[1:] = np.maximum.accumulate(open_row + steps[:len(b)]) - steps[:len(b)]
            if row.max() > best:
                best, end = int(row.max()), int(row.argmax()) - 1
        return best, end

    score, last = best_end(item, text)
    _, back = best_end(item[::-1], text[last::-1])
    return score, last - back, last


def is_copy(size: int, score: int, span: int, similarity: float) -> bool:
    """Whether an alignment over ``span`` words of a text shows a copy of an item of ``size`` words, or of a part of it.

    A part counts when it is long and at least a third of the span is left after its edits.
    """
    excerpt = score >= EXCERPT_SCORE and 3 * score >= span
    return score >= min(size, LEAST_SCORE) and (excerpt or score >= similarity * size)


def find_in_text(index: ItemIndex, text: bytes, similarity: float) -> list[tuple[int, int, float, int, int]]:
    """(item id, score, similarity, first word, last word) of every item that the text holds."""
    codes = index.text_codes(text)
    keys = ngram_keys(codes)
    at = np.flatnonzero(keys)
    low, high = (np.searchsorted(index.keys, keys[at], side) for side in ("left", "right"))
    held = high > low
    windows: dict[int, list[list[int]]] = {}
    for place, first, last in zip(at[held].tolist(), low[held].tolist(), high[held].tolist()):
        for row in range(first, last):
            item = int(index.item_of[row])
            size = len(index.codes[item])
            slack = 5 + size // 4
            start = max(0, place - int(index.offset_of[row]) - slack)
            end = start + size + 2 * slack
            spans = windows.setdefault(item, [])
            if spans and start <= spans[-1][1]:
                spans[-1][0], spans[-1][1] = min(start, spans[-1][0]), max(end, spans[-1][1])
            else:
                spans.append([start, end])
    found = []
    for item, spans in windows.items():
        size = len(index.codes[item])
        best = max((align(index.codes[item], codes[a:b]) + (a,) for a, b in spans), key=lambda x: (x[0], -x[3]))
        if is_copy(size, best[0], best[2] - best[1] + 1, similarity):
            found.append((index.items[item], best[0], best[0] / size, best[1] + best[3], best[2] + best[3]))
    return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``similarity``, ``first_word`` and ``last_word`` of every copied item.

    ``similarity`` is the alignment's score over the item's number of words: 1
    for an exact copy. Items of up to LEAST_SCORE words must be held whole; of
    long ones, an excerpt with a score of EXCERPT_SCORE is enough, whatever its
    similarity. Whole texts are searched; of several copies in one text
    the best is returned. NULL and empty texts and items match nothing; items
    of fewer than three words can't be told from ordinary language and are not
    searched for. Repeated rows are reported each; an item without an id is
    reported with NULL. The benchmark goes to the tasks in passes of at
    most PASS_BYTES of text, however large it is.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), text_bytes()).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    found = [_one_pass(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i), similarity)
             for i in range(passes)]
    return reduce(DataFrame.unionByName, found)


def _one_pass(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", text_bytes())
    rows = sorted(items.collect(), key=lambda r: (r.item_id is not None, r.item_id or 0, bytes(r.text)))
    index = ItemIndex.build([(r.item_id, bytes(r.text)) for r in rows])
    shared = context.broadcast(index)

    def count_keys(batches):
        wanted = np.unique(shared.value.keys)
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                keys = np.unique(ngram_keys(shared.value.text_codes(text)))
                at = np.minimum(np.searchsorted(wanted, keys), max(0, len(wanted) - 1))
                if len(wanted):
                    counts[at[wanted[at] == keys]] += 1
        yield pa.record_batch({"key": pa.array(wanted.view(np.int64)), "n": pa.array(counts)})

    counted = texts.select("text").mapInArrow(count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts = {r.key % 2**64: r.n for r in counted.collect()}  # one row for each n-gram of these items at most
    seeds = context.broadcast(index.seeds(counts))

    def search():
        def apply(batch):
            found = [(doc, *f) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                     for f in find_in_text(seeds.value, text, similarity)]
            columns = list(zip(*found)) or [[]] * 6
            kinds = (batch.schema.field("doc_id").type, pa.int64(), pa.int32(), pa.float64(), pa.int32(), pa.int32())
            names = ("doc_id", "item_id", "score", "similarity", "first_word", "last_word")
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, search, f"doc_id {kind}, item_id long, score int, similarity double, "
                                    "first_word int, last_word int")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    held = find_benchmark_items(docs, benchmark, similarity).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)
