from __future__ import annotations

import os
import random

import numpy as np
import pytest

from regiostat.llm import byte_bpe
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def odd_texts() -> list[str]:
    rng = random.Random(5)
    signs = [chr(i) for i in range(1, 700)] + list("aeinst   \n\n\t\r　  \u0085\x1c😀漢字한'sre'll") * 25
    return ["", " ", "a  b   c\n  d", "it's 12 o'clock!!", "<|endoftext|> here", prose(3, 30_000)] + [
        "".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(3000)]


def test_ids_equal_the_rank_based_encoder_and_decode_back(table, ranks):
    import tiktoken
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    docs = table([*enumerate(texts), (-1, None)])
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).join(
        byte_bpe.encode_texts(docs, ranks, decoded=True).selectExpr("doc_id", "decoded AS at_once"), "doc_id").collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] if row.doc_id >= 0 else ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text), repr(text)
        assert bytes(row.decoded) == bytes(row.at_once) == text.encode()


def test_offsets_name_the_character_of_each_token(table, ranks):
    text = "ein 漢😀字 tokens"
    row = byte_bpe.encode_texts(table([(1, text), (2, None)]), ranks, offsets=True).orderBy("doc_id").collect()
    ids = np.frombuffer(row[0].ids, "<u4").tolist()
    token_of = {r: t for t, r in ranks.items()}
    at, expected = 0, []
    for i in ids:
        expected.append(len((text.encode()[:at + 1]).decode(errors="ignore") +
                            ("x" if text.encode()[:at + 1].decode(errors="replace").endswith("�") else "")) - 1)
        at += len(token_of[i])
    assert row[0].offsets == expected and row[1].offsets == []


def test_part_of_a_character_shows_as_replacement(spark, ranks):
    split = next(r for t, r in ranks.items() if t == b"\xf0\x9f")
    encoded = spark.createDataFrame([(1, bytearray(np.array([split], "<u4").tobytes())), (2, None)], "doc_id long, ids binary")
    rows = byte_bpe.decode_ids(encoded, ranks).select("doc_id", byte_bpe.decoded_text().alias("t")).orderBy("doc_id").collect()
    assert rows[0].t.startswith("�") and rows[1].t == ""
