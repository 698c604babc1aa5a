from __future__ import annotations

from regiostat.llm import decontamination as D
from tests.llm.conftest import prose


def plain_alignment(a: list, b: list) -> int:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = max(0, table[i][j] + (1 if x == y else -1), table[i][j + 1] - 1, table[i + 1][j] - 1)
    return max(map(max, table))


def test_alignment_equals_the_full_table():
    import numpy as np
    rng = np.random.default_rng(6)
    for _ in range(300):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 25))
        score, first, last = D.align(a, b)
        assert score == plain_alignment(a.tolist(), b.tolist())
        if score:
            assert plain_alignment(a.tolist(), b[first:last + 1].tolist()) == score


def test_exact_and_edited_copies_are_found(spark, table, monkeypatch):
    items = {i: prose(500 + i, 40) for i in range(6)}
    edited = items[1].split()
    edited[7::9] = ["changed"] * len(edited[7::9])
    del edited[20]
    rows = [(1, prose(1) + " " + items[0].upper() + " " + prose(2)), (2, prose(3) + " " + " ".join(edited)), (3, prose(4, 20_000)),
            (4, None), (5, ""), (6, items[2]), (6, items[2]), *((100 + i, prose(i) + " " + items[3]) for i in range(50))]
    benchmark = spark.createDataFrame([*items.items(), (None, ""), (9, None), (0, items[0])], "item_id long, text string")
    docs = table(rows)
    expected = sorted([(1, 0), (2, 1), (6, 2), (6, 2), *((100 + i, 3) for i in range(50))])
    found = D.find_benchmark_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == expected
    assert all(r.similarity == 1 for r in found if r.item_id != 1)
    kept = D.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]
    monkeypatch.setattr(D, "PASS_BYTES", 600)
    assert sorted((r.doc_id, r.item_id) for r in D.find_benchmark_items(docs, benchmark).collect()) == expected
    assert D.find_benchmark_items(table([]), benchmark).count() == 0
    assert D.find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_short_items_whole_and_excerpts_of_long_ones(spark, table):
    passage = prose(700, 500).split()
    items = {1: "Which river crosses Vienna today?", 2: "What is the capital of France", 3: " ".join(passage)}
    texts = {
        1: "It is not known which river crosses the plain", 2: "Paris has been the capital of France for long",
        3: "Quiz: which river crosses Vienna today? What is the capital of France?",
        4: " ".join(passage[200:390]), 5: " ".join([*passage[100:120], *passage[300:304]]), 6: " ".join(passage[40:52])}
    docs = table([(i, f"{prose(i)} {text} {prose(50 + i)}") for i, text in texts.items()])
    found = D.find_benchmark_items(docs, spark.createDataFrame([*items.items()], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(3, 1), (3, 2), (4, 3), (5, 3)]


def test_item_without_an_id_is_reported_with_null(spark, table):
    item = prose(70, 30)
    benchmark = spark.createDataFrame([(None, item), (4, prose(71, 30))], "item_id long, text string")
    found = D.find_benchmark_items(table([(1, f"{prose(72)} {item} {prose(73)}")]), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(1, None, 1.0)]
