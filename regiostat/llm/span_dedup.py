"""Remove passages that the corpus repeats, at the grain of sentences.

Every run of several consecutive sentences is hashed. Where a run stands in
more than one place, its first place keeps it and the sentences of all other
places go. Overlapping runs cover a long passage as a whole.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.common import lower_words, map_texts, text_bytes, written

# A sentence ends with a full stop, exclamation or question mark, or a line break, and the white space after it.
SENTENCE = re.compile(rb"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+")
CLAUSE = re.compile(rb"[^,;:|]*[,;:|]+\s*|[^,;:|]+")
WORD = re.compile(rb"\s*\S+\s*")
# Longer sentences are cut. Then a passage of more than 50 words, wherever it begins and ends, shares at least two
# whole sentences or parts, and these hold at least RUN_WORDS words: at most 15 words are lost at either end.
SENTENCE_WORDS = 15
RUN_SENTENCES = 2
RUN_WORDS = 20


def split_at_chosen_words(clause: bytes) -> list[bytes]:
    """Cut a long clause after words that its content chooses, alike in every copy.

    In every window of SENTENCE_WORDS words, the cut falls after the word with the
    lowest hash. So a part has no more words than that, and cuts depend on no
    word farther away.
    """
    words = WORD.findall(clause)
    hashes = np.array([zlib.crc32(w.strip().lower()) for w in words])
    lowest = np.lib.stride_tricks.sliding_window_view(hashes[::-1], SENTENCE_WORDS).argmin(axis=1)
    ends = np.unique(len(words) - np.arange(len(lowest)) - lowest).tolist()
    return [b"".join(words[a:b]) for a, b in zip([0, *ends], [*ends, len(words)]) if a < b]


def split_sentences(text: bytes) -> list[bytes]:
    """Cut a text into sentences; together they are the text.

    A passage often begins and ends inside long sentences. So a sentence of
    more than SENTENCE_WORDS words is cut at commas and similar signs, and what
    is still longer after chosen words.
    """
    found = []
    for sentence in SENTENCE.findall(text):
        if len(sentence.split()) <= SENTENCE_WORDS:
            found.append(sentence)
            continue
        for clause in CLAUSE.findall(sentence):
            if len(clause.split()) <= SENTENCE_WORDS:
                found.append(clause)
            else:
                found += split_at_chosen_words(clause)
    return found


def sentence_runs(sentences: list[bytes], run_sentences: int, run_words: int) -> list[tuple[int, int, bytes]]:
    """(first sentence, sentences, hash) of the run that begins at each sentence.

    A run has ``run_sentences`` sentences, or as many more as it takes to hold
    ``run_words`` words: a few very short sentences repeat by chance.
    """
    words = [b" ".join(lower_words(s)) for s in sentences]
    sizes = [w.count(b" ") + 1 if w else 0 for w in words]
    ends, end, held = [], 0, 0
    for start in range(len(words)):
        while end < len(words) and (end - start < run_sentences or held < run_words):
            held += sizes[end]
            end += 1
        if end - start < run_sentences or held < run_words:
            break
        ends.append(end)
        held -= sizes[start]
    return [(start, end - start, xxhash.xxh128_digest(b"\n".join(words[start:end])))
            for start, end in enumerate(ends)]


def repeated_runs(docs: DataFrame, run_sentences: int = RUN_SENTENCES, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id``, ``first`` and ``n`` (sentences) of every run that stands earlier in the corpus.

    Earlier means a smaller doc_id, then an earlier sentence. Rows with equal
    doc_id count as one document.
    """

    def make():
        def apply(batch):
            rows = [(doc, *run) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for run in sentence_runs(split_sentences(text), run_sentences, run_words)]
            ids, first, n, digests = zip(*rows) if rows else ([], [], [], [])
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            return pa.record_batch({"h1": pa.array(halves[:, 0]), "h2": pa.array(halves[:, 1]),
                                    "doc_id": pa.array(ids, batch.schema.field("doc_id").type),
                                    "first": pa.array(first, pa.int32()), "n": pa.array(n, pa.int32())})
        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = written(map_texts(docs.where("doc_id IS NOT NULL").select("doc_id", text_bytes()), make,
                             f"h1 long, h2 long, doc_id {kind}, first int, n int"), "sentence-runs")
    # One row for each repeated run; the join may then split the places of a run that very many documents hold.
    place = F.struct("doc_id", "first")
    repeated = written(runs.groupBy("h1", "h2").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
                       .where("kept != last").select("h1", "h2", "kept"), "repeated-runs")
    return runs.join(repeated, ["h1", "h2"]).where(place != F.col("kept")).select("doc_id", "first", "n")


def remove_repeated_spans(docs: DataFrame, run_sentences: int = RUN_SENTENCES, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without repeated sentences, ``n_sentences``, ``n_removed`` and ``removed``.

    ``removed`` lists [first, end) sentence numbers in order. Sentences are
    compared by their words with A to Z in lower case, so white space does not
    matter. NULL and empty texts come back as empty texts without sentences;
    whole texts are read; an empty table gives no rows; repeated rows come
    back each; further columns are not read.
    """
    marks = (repeated_runs(docs, run_sentences, run_words)
             .groupBy("doc_id").agg(F.collect_set(F.struct("first", "n")).alias("runs")))  # at most one a sentence

    def make():
        def apply(batch):
            texts, total, gone, removed = [], [], [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                sentences = split_sentences(text)
                spans: list[list[int]] = []
                for first, end in sorted((r["first"], r["first"] + r["n"]) for r in runs or ()):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([first, end])
                edges = [0, *(x for span in spans for x in span), len(sentences)]
                texts.append(b"".join(s for a, b in zip(edges[::2], edges[1::2]) for s in sentences[a:b]).decode())
                total.append(len(sentences))
                gone.append(sum(b - a for a, b in spans))
                removed.append(spans)
            return pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                                    "n_sentences": pa.array(total, pa.int32()), "n_removed": pa.array(gone, pa.int32()),
                                    "removed": pa.array(removed, pa.list_(pa.list_(pa.int32())))})
        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", text_bytes()).join(marks, "doc_id", "left"), make,
                     f"doc_id {kind}, text string, n_sentences int, n_removed int, removed array<array<int>>")
