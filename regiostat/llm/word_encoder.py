"""Fast encoding with tokenizers files that lower-case text and drop white space.

A text is first cut into units, all at once by the kinds of its bytes. An
ASCII word gives the pieces that the file's split pattern would find in it:
runs of letters, single digits, runs of other signs. A word with any other
character, or with an apostrophe, which the pattern treats in its own way, is
one unit. Units recur often, so each is encoded once and remembered; the ids of
a text are then gathered from the ids of its units.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

from regiostat.llm.common import Memory, bytes_and_offsets

CACHED = 250_000
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)
# Words that normalisation only puts into lower case, letter by letter.
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
NORMALISER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


def piece_pattern(definition: dict) -> regex.Pattern | None:
    """The split pattern of a file that lower-cases text and keeps what the pattern matches; None for other files."""
    steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if ((definition.get("normalizer") or {}).get("normalizers") != NORMALISER
            or [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[1]["use_regex"]
            or (steps[0]["behavior"], steps[0]["invert"]) != ("Removed", True)):
        return None
    return regex.compile(steps[0]["pattern"]["Regex"])


def _byte_kinds() -> np.ndarray:
    """Kind of every byte; white space as bytes.split() has it."""
    kinds = np.full(256, OTHER, np.uint8)
    for c in map(chr, range(128)):
        kinds[ord(c)] = (SPACE if c in " \t\n\r\x0b\x0c" else LETTER if c.isalpha() else DIGIT if c.isdigit()
                         else OTHER if c == "'" or c < " " else SIGN)
    return kinds


KINDS = _byte_kinds()


def split_units(texts: pa.BinaryArray, whole_words: bool) -> tuple[pa.BinaryArray, np.ndarray]:
    """The units of all texts, and for each text the number of units before it, plus that of all.

    Units are in lower case but for words kept whole; ``whole_words`` keeps all of them so.
    """
    data, offsets = bytes_and_offsets(texts)
    if not data.size:
        return pa.array([], pa.binary()), np.zeros(len(texts) + 1, np.int64)
    kinds = KINDS[data]
    if whole_words:
        kinds[kinds != SPACE] = OTHER
    inside = kinds != SPACE
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[text_starts] = inside[text_starts]
    words = np.flatnonzero(begins)
    if not words.size:
        return pa.array([], pa.binary()), np.zeros(len(texts) + 1, np.int64)
    # A word reaches to the next one here; the white space between them is of no other kind.
    odd = np.logical_or.reduceat(kinds == OTHER, words)
    kept_whole = np.zeros(len(data), bool)
    kept_whole[words[0]:] = np.repeat(odd, np.diff(words, append=len(data)))
    parted = np.zeros(len(data), bool)
    parted[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    begins |= parted & inside & ~kept_whole
    lowered = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts = np.flatnonzero(begins)
    letters = np.where(kept_whole, data, lowered)[inside]
    sizes = np.add.reduceat(inside, starts, dtype=np.int64)
    unit_offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    units = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(unit_offsets), pa.py_buffer(letters)])
    return units, np.searchsorted(starts, offsets)


class WordEncoder:
    """Ids of texts under the tokenizers file ``definition``, as arrays of ``dtype`` in bytes."""

    def __init__(self, definition: str, dtype: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        content = json.loads(definition)
        self.dtype = np.dtype(dtype)
        self.units, self.pieces = Memory(CACHED), Memory(CACHED)
        self.whole = Tokenizer.from_str(definition)
        self.pattern = piece_pattern(content)
        if self.pattern:
            bytes_only = content["pre_tokenizer"]["pretokenizers"][1]
            self.bare = Tokenizer.from_str(json.dumps(content | {"normalizer": None, "pre_tokenizer": bytes_only}))
        for tokenizer in (self.whole, self.bare) if self.pattern else (self.whole,):
            tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        units, before = split_units(texts, whole_words=not self.pattern)
        coded = units.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn_units(set(distinct))
        found = [*map(self.units.recent.__getitem__, distinct)]
        ids = np.frombuffer(b"".join(found), self.dtype)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        # The ids of unit after unit, taken from where the unit's ids begin.
        at = coded.indices.to_numpy()
        lengths = sizes[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
        joined = ids[np.arange(ends[-1]) + np.repeat(shift, lengths)].tobytes()
        cuts = (ends[before] * self.dtype.itemsize).tolist()
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn_units(self, wanted: set[bytes]) -> None:
        """Remember the ids of every wanted unit."""
        simple, words, others = [], {}, []
        for unit in self.units.missing(wanted):
            text = unit.decode()
            if not self.pattern or not PLAIN_WORD.fullmatch(text):
                others.append(unit)
            elif text.isascii() and "'" not in text:
                simple.append(text)
            else:
                words[unit] = self.pattern.findall(text.lower())
        known = self.units.recent
        known.update((text.encode(), ids) for text, ids in self._encode_pieces(simple))
        if words:
            new = self.pieces.missing(set().union(*words.values()))
            self.pieces.recent.update(self._encode_pieces(new))
            piece = self.pieces.recent.__getitem__
            for word, parts in words.items():
                known[word] = b"".join(map(piece, parts))
        for start in range(0, len(others), 20_000):
            part = others[start:start + 20_000]
            found = self.whole.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            known.update((w, np.array(e.ids, self.dtype).tobytes()) for w, e in zip(part, found))

    def _encode_pieces(self, new: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its ids; pieces are encoded many at a time."""
        for start in range(0, len(new), 50_000):
            part = new[start:start + 50_000]
            found = self.bare.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, self.dtype).tobytes()
            counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(part))
            ends = (np.cumsum(counts) * self.dtype.itemsize).tolist()
            yield from ((text, ids[a:b]) for text, a, b in zip(part, [0, *ends], ends))
