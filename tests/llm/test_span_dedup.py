from __future__ import annotations

import random

from regiostat.llm import span_dedup as S
from tests.llm.conftest import prose


def test_sentences_join_to_the_text():
    for text in ["", " ", "a. b", "...a", "x" * 5000, prose(1, 500), "a, " * 60 + "\n\n b!! c", "w " * 100]:
        assert b"".join(S.split_sentences(text.encode())) == text.encode()


def free_text(rng, n_words):
    """Words with sentence and clause ends at any distance, now and then very far apart."""
    every = rng.choice([3, 10, 16, 30, 200])
    return [f"{rng.randrange(10 ** 6):x}" + (rng.choice(".!,;") if rng.randrange(every) == 0 else "")
            for _ in range(n_words)]


def test_every_passage_of_over_fifty_words_is_found(table):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        passage = free_text(rng, rng.randint(51, 80))
        for copy in range(2):
            words = free_text(rng, rng.randint(0, 30)) + passage + free_text(rng, rng.randint(0, 30))
            rows.append((2 * i + copy, " ".join(words)))
    # 13, 15, 15 and 13 words, with one other word before and after them in their sentences.
    middle = " ".join(f"w{i}" + "." * (i in (12, 27, 42)) for i in range(56))
    rows += [(1000, f"Aa {middle} bb."), (1001, f"Cc {middle} dd.")]
    rows += [(2000 + i, " ".join(free_text(rng, 100))) for i in range(200)]
    changed = {r.doc_id for r in S.remove_repeated_spans(table(rows)).where("n_removed > 0").collect()}
    assert changed == {2 * i + 1 for i in range(400)} | {1001}


def test_first_place_keeps_a_repeated_passage(table):
    passage = prose(900, 80)
    rows = [(i, prose(i, 60) + ". " + passage + " " + prose(1000 + i, 60)) for i in range(1, 40)]
    rows += [(50, None), (51, ""), (52, prose(52, 20_000)), (53, "Yes. No. Yes."), (54, "Yes. No. Yes."), (0, prose(77))]
    got = {r.doc_id: r for r in S.remove_repeated_spans(table(rows)).collect()}
    assert len(got) == len(rows)
    middle = " ".join(passage.split()[20:60])
    assert middle in got[1].text and got[1].n_removed == 0
    for i in range(2, 40):
        assert middle not in got[i].text and got[i].n_removed > 0
        assert got[i].text.startswith(rows[i - 1][1][:200]) and got[i].text.endswith(rows[i - 1][1][-200:])
    for i in (0, 52, 53, 54):
        assert got[i].text == dict(rows)[i]
    assert got[50].text == got[51].text == ""
    assert S.remove_repeated_spans(table([])).count() == 0


def test_passage_repeated_within_a_text(table):
    passage = prose(5, 60)
    row = S.remove_repeated_spans(table([(1, passage + "\n" + passage + "\n")])).first()
    assert row.text.split() == passage.split()
