"""Importance resampling against a plain computation, feature by feature."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from regiostat.llm import importance_resampling as resampling
from tests.llm.conftest import prose

BUCKETS = 500


def plain_features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(g.encode()) % BUCKETS for g in grams]


def plain_draw(docs, target, percent, min_words):
    s, t = (Counter(b for _, text in rows for b in plain_features(text)[1]) for rows in (docs, target))
    S, T = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (S + BUCKETS) / ((s[b] + 1) * (T + BUCKETS))))
            for b in range(BUCKETS)}
    rows, fit = {}, []
    for doc_id, text in docs:
        n_words, found = plain_features(text)
        weight = sum(gain[b] for b in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if n_words >= min_words:
            fit.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(fit)[:len(fit) * percent // 100], 1):
        rows[doc_id][3] = rank
    return rows


def test_checksums_equal_zlib():
    rng = random.Random(1)
    values = [b"", b"a", b"\xff" * 97, *[rng.randbytes(rng.randint(0, 120)) for _ in range(300)]]
    found = resampling.crc32_of(pa.array(values, pa.binary()).slice(1))
    assert found.tolist() == [zlib.crc32(v) for v in values[1:]]


def test_draw_equals_plain_computation(table, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_WORDS", 50)      # several blocks for most texts
    docs = [(i, prose(i, 5 + 7 * (i % 9))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, " ;; \t"), (203, "Ärger ÄRGER straße 12x 12x Zed"),
             (204, "w" * 5000 + " end"), (205, prose(3)), (206, prose(3)), (-4, "日本語 テキスト " * 30)]
    target = [(1, prose(3)), (2, prose(11)), (3, None)]
    found = resampling.resample(table(docs), table(target), percent=40, buckets=BUCKETS)
    rows = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found.collect()}
    assert rows == plain_draw(docs, target, 40, 20)


def test_target_like_texts_are_drawn_more_often(table):
    docs = [(i, "harbour ship sail wind " * 10 if i % 2 else "market price trade coin " * 10) for i in range(400)]
    drawn = resampling.resample(table(docs), table([(i, "ship sail wind harbour " * 10) for i in range(200)]))
    ids = [r["doc_id"] for r in drawn.where("rank IS NOT NULL").collect()]
    assert len(ids) == 100 and sum(i % 2 for i in ids) > 90


def test_empty_tables_repeated_rows_and_clashing_names(spark, table):
    assert resampling.resample(table([]), table([])).count() == 0
    text = prose(5)
    rows = spark.createDataFrame([(1, text, 5), (1, text, 6), (None, text, 7)], "doc_id long, text string, rank int")
    found = resampling.resample(rows, table([]), percent=100)
    assert sorted(r["rank"] for r in found.collect()) == [1, 2, 3]
