from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from regiostat.llm import token_store as T
from regiostat.llm.perfect_hash import PerfectHash
from regiostat.session import scratch_path
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_perfect_hash_gives_each_key_its_own_slot():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.random.default_rng(n).permutation(np.arange(-n, n, 2, dtype=np.int64))
        hashed = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
        assert sorted(hashed.slots(keys).tolist()) == list(range(n))
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([3, 3]))


def test_every_document_reads_back(spark, table, definition):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    texts = {-4: None, 0: "", 3: " \n", 5: "It's Été, İ ΑΣ don't!! x　y 漢字 é", 9: "<|endoftext|>", 12: prose(1, 30_000),
             **{100 + i: prose(i) for i in range(60)}}
    store = T.write_tokens(table([*reversed(texts.items())]), definition, 2, scratch_path(spark, "ids"))
    asked = spark.createDataFrame([(i,) for i in [*texts, 1, 77, None]], "doc_id long")
    read = T.read_ids(T.locate(asked, store), store).join(T.corpus_starts(store), "shard").collect()
    rows = {r.doc_id: (r.before + r.offset, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in read}
    assert sorted(rows) == sorted(texts) and len(read) == len(texts)
    start = 0
    for i in sorted(texts):
        ids = plain.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert rows[i] == (start, len(ids), ids), i
        start += len(ids)


def test_words_encode_as_the_whole_tokenizer_does(definition):
    import random
    from tokenizers import Tokenizer
    from regiostat.llm import word_encoder
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    rng = random.Random(6)
    signs = [*"aAbZ019'!-_.,{ \n\t\x00\x1f\x7f", "'s", "'LL", "é", "É", "ß", "œ", "İ", "Σ", "e\u0301", "漢", "٣", "😀", "\u00a0", "\x85"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    encoder = word_encoder.WordEncoder(definition, "<u2")
    for begin in range(0, 3000, 500):       # what was remembered is used again
        part = texts[begin:begin + 500]
        found = encoder.encode(pa.array([t.encode() for t in part]).slice(1))
        assert [np.frombuffer(f, "<u2").tolist() for f in found] == [
            plain.encode(t, add_special_tokens=False).ids for t in part[1:]]


def test_few_documents_are_fetched_from_their_buckets(spark, table, definition, monkeypatch):
    monkeypatch.setattr(T, "KEYS_PER_BUCKET", 5)
    store = T.write_tokens(table([(i, f"text {i}") for i in range(100)]), definition, 2, scratch_path(spark, "ids"))
    assert store.index().count() > 10
    rows = {r.doc_id: len(r.ids) // 4 for r in T.fetch(store, [7, 42, 1000]).collect()}
    assert rows == {7: 3, 42: 4}
    plan = store.index().where("bucket = 3")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan


def test_checksum_repeated_keys_and_empty_table(spark, table, definition):
    store = T.write_tokens(table([(1, "a"), (1, "a"), (2, "b c")]), definition, 2, scratch_path(spark, "ids"))
    assert store.places().count() == 3 and T.locate(spark.range(3).toDF("doc_id"), store).count() == 2
    ids = spark.createDataFrame([(bytearray(b"abc"),)], "ids binary")
    assert T.checksums(ids).first().ids_crc32 == zlib.crc32(b"abc")
    empty = T.write_tokens(table([]), definition, 2, scratch_path(spark, "ids"))
    assert T.locate(spark.range(3).toDF("doc_id"), empty).count() == 0
