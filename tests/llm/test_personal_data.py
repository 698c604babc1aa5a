from __future__ import annotations

import random
import re

import numpy as np
import pytest

from regiostat.llm import personal_data as P
from regiostat.llm.bilstm_crf import Tagger
from tests.llm.conftest import prose


def plain_spans(text: str) -> list:
    """The patterns as plain regular expressions."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 16 <= len(digits(m)) <= 19 and P.passes_luhn(digits(m))]
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def test_pattern_spans_equal_plain_expressions():
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("ab1234567890123.@-+ (é\n%_", k=rng.randint(0, 60)))
        assert P.pattern_spans(text) == plain_spans(text), repr(text)
    assert P.passes_luhn("4111111111111111") and not P.passes_luhn("4111111111111112")
    assert P.pattern_spans("9" * 200_000 + "@" * 1000 + "a" * 200_000) == []


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    tagger = Tagger(3, hidden=3)
    codes, gold = rng.integers(30, 60, (6, 4)), rng.integers(0, 3, (6, 4))
    _, grads = tagger.loss(codes, gold)
    for name, grad in grads.items():
        for at in [np.unravel_index(np.abs(grad).argmax(), grad.shape), tuple(0 for _ in grad.shape)]:
            losses = []
            for step in (1e-5, -2e-5):
                tagger.p[name][at] += step
                losses.append(tagger.loss(codes, gold)[0])
            tagger.p[name][at] += 1e-5
            assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(grad[at], abs=1e-5), name


def test_tagger_finds_held_out_cases_that_patterns_miss():
    held_out = P.labelled_examples(300, seed=99)
    found = P.tagged_spans(P.default_tagger(), [text for text, _ in held_out])
    wanted = [{s for s in spans if s[2] < len(text)} for text, spans in held_out]
    seen = [{s for s in spans if s[2] < P.WINDOW} for spans in found]
    right = sum(len(a & b) for a, b in zip(wanted, seen))
    assert right > 0.85 * sum(map(len, wanted)) and right > 0.9 * sum(map(len, seen))


def test_words_before_tell_phone_numbers_without_gaps():
    # All numbers are made up for the test.
    rng = random.Random(8)
    number = lambda: "0" + "".join(rng.choices("0123456789", k=9))

    def share(contexts):
        texts = [f"{prose(i, 12)} {context} {number()} {prose(100 + i, 12)}" for i in range(40) for context in contexts]
        return np.mean([any(kind == 3 for kind, _, _ in spans) for spans in P.tagged_spans(P.default_tagger(), texts)])

    assert share(["call", "phone:", "please call me at", "Telefon"]) > 0.8
    assert share(["order", "invoice", "account", "Bestellung"]) < 0.2


def test_spans_of_documents_and_masks(table):
    # All addresses and numbers are made up for the test.
    mixed = prose(1, 50) + " mail jo.li@site.example.org or call (017) 555-7713 now. " + prose(2, 50)
    rows = [(1, mixed), (2, None), (3, ""), (4, prose(3, 20_000)), (5, "x 10.1.2.3\n+1 (017) 555-7713!! 4111 1111 1111 1111"), (1, mixed)]
    docs = table(rows)
    got = {r.doc_id: r for r in P.find_personal_data(docs).collect()}
    assert (got[1].n_email, got[5].n_ip, got[5].n_card, got[5].n_phone) == (1, 1, 1, 1)
    assert got[5].spans == "ip:2:10,card:31:50,phone:11:28"
    assert "phone:" in got[1].spans and got[1].n_phone == 0
    assert got[2].spans == got[3].spans == got[4].spans == ""
    hidden = {r.doc_id: r.text for r in P.mask_personal_data(docs).collect()}
    assert "<email>" in hidden[1] and "<phone>" in hidden[1] and hidden[4] == rows[3][1] and hidden[2] is None
    assert P.find_personal_data(table([])).count() == 0
