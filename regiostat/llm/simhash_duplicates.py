"""Near duplicates by SimHash fingerprints, found by meeting in the middle.

Two fingerprints that differ in at most 2r bits have a value between them that
differs from either in at most r bits. So every distinct fingerprint emits all
values within r bits, and fingerprints that emit the same value are linked.

For r = 2 and 64 bits these are 2,081 values each. They are shuffled by their
leading bits: a fingerprint travels once to every prefix that one of its values
has, and the values are formed where they meet. That moves some 40 to 170 rows
for a fingerprint instead of 2,081.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.common import lower_words, map_texts, text_bytes, written
from regiostat.llm.components import connected_components

BITS = 64
# Values formed at once in a task; larger sets are cut by further leading bits.
VALUES_AT_ONCE = 4_000_000
HASHES_AT_ONCE = 255 * 256


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """A bit is set when more than half of the shingles' XXH64 values have it; no words give 0.

    Shingles are runs of words in lower case, joined by one space; a text with
    fewer words is one shingle. Repeated shingles count each time.
    """
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    digest, counts = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = b"".join([digest(joined[a:b], seed)
                           for a, b in zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])])
        bits = np.unpackbits(np.frombuffer(hashes, "u1")).reshape(-1, BITS)
        whole = len(bits) // 255 * 255  # 255 rows of ones still fit a byte
        counts += bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += bits[whole:].sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a long) of every whole text; NULL counts as empty."""

    def make():
        def apply(batch):
            values = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            return pa.record_batch({key: batch.column(key),
                                    "fingerprint": pa.array(np.array(values, np.uint64).view(np.int64))})
        return apply

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs.select(key, text_bytes()), make, f"`{key}` {kind}, fingerprint long")


def flips(bits: int, most: int) -> np.ndarray:
    """All masks of at most ``most`` (0 to 2) of the lowest ``bits`` bits."""
    one = np.uint64(1) << np.arange(bits, dtype=np.uint64)
    masks = [np.zeros(1, np.uint64)]
    if most > 0:
        masks.append(one)
    if most > 1:
        i, j = np.triu_indices(bits, 1)
        masks.append(one[i] | one[j])
    return np.concatenate(masks)


def ball_size(bits: int, most) -> np.ndarray:
    return np.where(most == 0, 1, np.where(most == 1, 1 + bits, 1 + bits + bits * (bits - 1) // 2))


def meetings(values: np.ndarray, owners: np.ndarray, left: np.ndarray, free: int) -> list[np.ndarray]:
    """Links (larger owner, smaller owner) between rows that can reach an equal value.

    A row may flip ``left`` of the lowest ``free`` bits; the bits above are
    equal for all rows here. Sets with many reachable values are cut by the
    next leading bits, so that memory stays bounded however alike rows are.
    """
    if len(values) < 2:
        return []
    if free and ball_size(free, left).sum() > VALUES_AT_ONCE:
        step = min(3, free)
        ahead = (values >> np.uint64(free - step)) & np.uint64((1 << step) - 1)
        found = []
        for prefix in range(1 << step):
            rest = left - np.bitwise_count(ahead ^ np.uint64(prefix)).astype(np.int64)
            into = rest >= 0
            found += meetings(values[into], owners[into], rest[into], free - step)
        return found
    low = values & np.uint64((1 << free) - 1)
    reached, by = [], []
    for most in range(int(left.max()) + 1):
        rows = np.flatnonzero(left == most)
        masks = flips(free, most)
        reached.append((low[rows, None] ^ masks).ravel())
        by.append(np.repeat(owners[rows], len(masks)))
    reached, by = np.concatenate(reached), np.concatenate(by)
    order = np.argsort(reached)
    reached, by = reached[order], by[order]
    first = np.flatnonzero(np.concatenate([[True], reached[1:] != reached[:-1]]))
    sizes = np.diff(np.append(first, len(reached)))
    shared = np.repeat(sizes > 1, sizes)
    if not shared.any():
        return []
    least = np.repeat(np.minimum.reduceat(by, first), sizes)[shared]
    by = by[shared]
    links = np.stack([by, least], axis=1)[by != least]
    return [np.unique(links, axis=0)] if len(links) else []


def near_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between the ids of fingerprints that differ in ``max_bits`` bits or fewer.

    ``distinct`` has one row (fingerprint, id) for each fingerprint. Links join
    every linked fingerprint to one partner or more; they connect exactly what
    all links would connect. ``max_bits`` is an even number up to 4.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    radius = max_bits // 2
    n = max(1, distinct.count())
    # So many leading bits that a prefix gets about VALUES_AT_ONCE values at most.
    lead = max(8, math.ceil(math.log2(n * int(ball_size(BITS, np.int64(radius))) / VALUES_AT_ONCE)))

    def send(batches):
        masks = flips(lead, radius)
        spent = np.bitwise_count(masks).astype(np.int8)
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            prefix = (values >> np.uint64(BITS - lead))[:, None] ^ masks
            yield pa.record_batch({
                "prefix": pa.array(prefix.ravel().astype(np.int32)),
                "fingerprint": pa.array(np.repeat(values.view(np.int64), len(masks))),
                "id": pa.array(np.repeat(batch.column("id").to_numpy(), len(masks))),
                "left": pa.array(np.tile(radius - spent, len(values)).astype(np.int8))})

    def meet(table: pa.Table) -> pa.Table:
        found = meetings(table["fingerprint"].to_numpy().view(np.uint64), table["id"].to_numpy(),
                         table["left"].to_numpy().astype(np.int64), BITS - lead)
        links = np.unique(np.concatenate([np.empty((0, 2), np.int64), *found]), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    sent = distinct.select("fingerprint", "id").mapInArrow(
        send, "prefix int, fingerprint long, id long, left byte")
    return sent.groupBy("prefix").applyInArrow(meet, "a long, b long").distinct()


def duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id of its group.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked, and links chain. Equal fingerprints are reduced to one before the
    search, so many exact copies cost no more than one text. Texts without
    words, NULL included, have fingerprint 0 and are linked like any other. A
    document alone is its own group; an empty table gives no rows; repeated
    rows are returned each; further columns are not read.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")
    groups = connected_components(near_links(distinct, max_bits))
    of = (distinct.join(groups, distinct["id"] == groups["node"], "left")
          .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return marked.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns.

    Of repeated rows with that doc_id one stays; rows without a doc_id cannot
    be told apart by it and stay.
    """
    groups = duplicate_groups(docs.where("doc_id IS NOT NULL"), shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
