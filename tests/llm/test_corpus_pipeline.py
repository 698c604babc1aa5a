"""The whole pipeline over a small made-up corpus, stage by stage."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from regiostat.llm.common import written
from tests.llm.conftest import prose


def test_each_stage_works_on_what_the_last_one_kept(spark, table, tmp_path):
    item = prose(900, 40)
    clean = {i: prose(i, 150) for i in range(1, 9)}
    words = clean[3].split()
    texts = clean | {
        20: "Too short.", 21: None, 22: "spam spam spam " * 60,                    # rejected by quality rules
        23: clean[2], 24: clean[2], 25: " ".join([*words[:-1], "changed."]),       # copies and a near copy
        26: f"{prose(26, 100)} {item} {prose(27, 60)}",                            # holds a benchmark item
        27: f"{prose(28, 80)} Write to ann.example@mail.example.org today. {prose(29, 60)}"}
    table(texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = written(stage(spark, docs, str(tmp_path)), "stage")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name == "personal data":
            masked = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == before or name == "token ids"
    quality, near, leaks, personal, tokens = left
    assert quality == set(texts) - {20, 21, 22}
    assert near <= quality and len(near & {2, 23, 24}) == 1 and near >= {1, 4, 5, 6, 7, 8, 26, 27}
    assert leaks == near - {26} == personal == tokens
    assert "ann.example" not in masked[27] and masked[27].startswith(prose(28, 80)) and masked[1] == texts[1]

    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: r.text_sha256 for i, r in result.items()} == {
        i: hashlib.sha256(masked[i].encode()).hexdigest() for i in tokens}
    assert all(r.n_tokens == len(r.ids) // 4 > 0 for r in result.values())
