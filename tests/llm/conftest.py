"""Small document tables for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ("ka", "lo", "mi", "ren", "tas", "vo", "shi", "ul", "bra", "de", "fen", "gor")


def prose(seed: int, n_words: int = 120) -> str:
    """Invented sentences that differ between seeds."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)]
    for i in range(rng.randint(6, 10), n_words, 9):
        words[i] += "."
    return " ".join(words)


@pytest.fixture
def table(spark):
    """Make a documents table of (doc_id, text) pairs."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], DOCUMENTS)
    return make
