"""Quality rules as a short-circuit cascade.

Each rule rejects a text. A document is kept when no rule rejects it, so the
order of the rules never changes a verdict, only its cost. Cost and
selectivity of every rule are measured on a sample, and the cascade runs the
rules by rejections per second: a document leaves at its first rejection and
the expensive rules see only what the cheap ones let through.
"""

from __future__ import annotations

import re
import time
import unicodedata
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.common import map_texts, pieces, text_bytes

WHITE_SPACE = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
# Scripts that set no space between words, by the first word of their letters' Unicode names.
UNSPACED = frozenset("CJK HIRAGANA KATAKANA HALFWIDTH BOPOMOFO THAI LAO KHMER MYANMAR TIBETAN TAI NEW YI JAVANESE "
                     "BALINESE".split())


class TextFeatures:
    """Figures of one text, each computed when a rule first asks for it."""

    def __init__(self, text: bytes):
        self.text = text

    def count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, WHITE_SPACE + CONTINUATION))

    @cached_property
    def scripts(self) -> Counter:
        """Letters by script, named by the first word of their Unicode names."""
        found = Counter()
        for character, n in Counter(self.text.decode(errors="ignore")).items():
            if character.isalpha():
                found[re.split("[ -]", unicodedata.name(character, ""))[0]] += n
        return found

    @cached_property
    def mostly_latin(self) -> bool:
        return self.text.isascii() or 2 * self.scripts["LATIN"] > self.scripts.total()

    @cached_property
    def parts_words(self) -> bool:
        """Whether spaces part the words: letters of scripts without spaces do not outnumber what spaces part."""
        return self.text.isascii() or sum(self.scripts[s] for s in UNSPACED) <= self.n_words

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that the text holds twice or more."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        found = Counter(windows)
        covered, end = 0, 0
        for start, window in enumerate(windows):
            if found[window] > 1:
                covered += start + 3 - max(start, end)
                end = start + 3
        return covered


@dataclass(frozen=True)
class Rule:
    """A named test that is true for texts to reject."""

    name: str
    rejects: Callable[[TextFeatures], bool]


BASE_RULES = (
    Rule("too_few_words", lambda t: t.n_words < 50),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
DEFAULT_RULES = BASE_RULES + (
    # Word-length limits of ordinary prose in scripts that set spaces between words.
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words and t.parts_words),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    # A text in another script may hold a few Latin capitals, such as an acronym, and no small letter.
    Rule("shouting", lambda t: t.count(UPPER) > t.count(LOWER) and t.mostly_latin),
    Rule("exclamations", lambda t: 5 * t.count(b"!") > t.n_words),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 3 * len(t.lines)),
)
SAMPLE_ROWS = 256


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, best first, measured on up to ``sample_rows`` documents.

    Each rule is timed on texts whose figures nobody has computed yet. The
    sample decides only the order; equal rates keep the given order. An empty
    table gives the given order.
    """

    def measure():
        def apply(batch):
            texts = batch.column("text").to_pylist()
            spent, rejected = [], []
            for rule in rules:
                began = time.perf_counter()
                rejected.append(sum(map(rule.rejects, map(TextFeatures, texts))))
                spent.append(time.perf_counter() - began)
            return pa.record_batch({"rule": [r.name for r in rules], "seconds": spent,
                                    "rejected": pa.array(rejected, pa.int64())})
        return apply

    sample = docs.select(text_bytes()).limit(sample_rows)
    rows = (map_texts(sample, measure, "rule string, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    rate = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in rows}
    return sorted((r.name for r in rules), key=lambda name: -rate.get(name, 0))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
                  features: tuple[str, ...] = (), key: str = "doc_id") -> DataFrame:
    """The verdict of the cascade for every document: ``key``, ``kept``, ``rejected_by`` and ``features``.

    ``features`` names figures of TextFeatures to return for every document,
    rejected ones included. NULL and empty texts have no words; whole texts
    are read. Repeated rows are judged each, an empty table gives no rows, and
    further columns of ``docs`` are neither read nor returned.
    """
    order = order_rules(docs, rules)
    cascade = sorted(rules, key=lambda r: order.index(r.name))

    def judge():
        def apply(batch):
            seen = [TextFeatures(t) for t in batch.column("text").to_pylist()]
            by = [next((r.name for r in cascade if r.rejects(t)), None) for t in seen]
            columns = {key: batch.column(key), "kept": pa.array([b is None for b in by], pa.bool_()),
                       "rejected_by": pa.array(by, pa.string())}
            columns |= {f: pa.array([getattr(t, f) for t in seen], pa.int64()) for f in features}
            return pa.record_batch(columns)
        return apply

    kind = docs.schema[key].dataType.simpleString()
    schema = ", ".join([f"`{key}` {kind}", "kept boolean", "rejected_by string", *(f"{f} long" for f in features)])
    return map_texts(docs.select(key, text_bytes()), judge, schema)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    order = order_rules(docs, rules)
    cascade = sorted(rules, key=lambda r: order.index(r.name))

    def keep(batches):
        for batch in pieces(batches, "text"):
            good = [not any(r.rejects(t) for r in cascade)
                    for t in (TextFeatures((text or "").encode()) for text in batch.column("text").to_pylist())]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
