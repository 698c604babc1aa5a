from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from regiostat.llm import simhash_duplicates as S
from tests.llm.conftest import prose


def plain_fingerprint(text: str) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: dict, links) -> dict:
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprint_equals_a_plain_count():
    for text in ["", " \n", "One", "One two Three", "one two three four", "É É é É é", prose(1), prose(2, 70_000),
                 "a b c d " * 300]:
        assert S.fingerprint(text.encode()) == plain_fingerprint(text), text[:40]


def test_links_connect_exactly_the_close_fingerprints(spark, monkeypatch):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {0, (1 << 64) - 1, *centres}
    for centre in centres:
        for _ in range(25):
            value = centre
            for bit in rng.sample(range(64), rng.randint(1, 7)):
                value ^= 1 << bit
            values.add(value)
    ids = dict(enumerate(sorted(values)))
    pairs = [(a, b) for a in ids for b in ids if a < b and (ids[a] ^ ids[b]).bit_count() <= 4]
    frame = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)), i) for i, v in ids.items()], "fingerprint long, id long")
    found = [(r.a, r.b) for r in S.near_links(frame).collect()]
    assert {tuple(sorted(p)) for p in found} <= set(pairs)
    assert plain_components(ids, found) == plain_components(ids, pairs)
    # The same links must come out when a set is cut into smaller ones.
    v, o = np.array(list(ids.values()), np.uint64), np.array(list(ids), np.int64)
    monkeypatch.setattr(S, "VALUES_AT_ONCE", 5000)
    cut = np.concatenate(S.meetings(v, o, np.full(len(v), 2), 64)).tolist()
    assert {tuple(sorted(p)) for p in cut} <= set(pairs) and plain_components(ids, cut) == plain_components(ids, pairs)


def test_groups_of_documents(table):
    base = prose(7, 400)
    edited = base.replace(" ka", " lo", 1)
    rows = [(5, base), (3, base), (9, edited), (4, prose(8, 400)), (1, None), (2, "  "), (6, ""), (5, base), (7, "Word"), (8, "word")]
    docs = table(rows)
    got = sorted((r.doc_id, r.component_id) for r in S.duplicate_groups(docs).collect())
    values = {i: plain_fingerprint(t or "") for i, t in rows}
    links = [(a, b) for a in values for b in values if a < b and (values[a] ^ values[b]).bit_count() <= 4]
    group = plain_components(values, links)
    assert got == sorted((i, group[i]) for i, _ in rows)
    kept = S.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_long_chains_and_empty_tables(spark, table):
    from regiostat.llm.components import connected_components
    chain = spark.createDataFrame([(i + 1, i) for i in range(70)] + [(100, 101), (101, 100), (200, 200)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(71)}, 100: 100, 101: 100}
    assert S.duplicate_groups(table([])).count() == 0
