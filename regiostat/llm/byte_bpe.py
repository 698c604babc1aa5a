"""Byte-level BPE encoding and decoding from a table of token ranks.

The ranks (one base64 token and its rank per line) become a model of the
tokenizers library. Texts are encoded in Arrow batches; ids are stored as
little-endian unsigned 32-bit integers. Tokens are bytes, so one character may
be split over several tokens: offsets name the character in which a token
begins, and decoding joins bytes before it reads characters.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.common import Memory, map_texts, text_bytes

# How a text is split before merging: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_CHUNKS = 150_000
# Characters that regular-expression libraries disagree on whether they are white space.
DOUBTFUL_SPACES = tuple(c.encode() for c in "\x1c\x1d\x1e\x1f\x85")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The token table of a rank file, opened by the driver alone, so executors need not reach it.

    A vocabulary is a fixed, small file (under a megabyte here).
    """
    files, at = pafs.FileSystem.from_uri(path)
    with files.open_input_file(at) as file:
        lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def _printable_bytes() -> list[str]:
    """The character that stands for each byte in the library's byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    return [chr(hidden.get(b, b)) for b in range(256)]


def build_tokenizer(ranks: dict[bytes, int]):
    """A tokenizers model that merges the pair with the lowest rank first.

    Every way to compose a token of two others becomes a merge, in rank order.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    shown = _printable_bytes()
    name = {token: "".join(map(shown.__getitem__, token)) for token in ranks}
    merges = sorted((rank, ranks[token[:i]], ranks[token[i:]], token[:i], token[i:])
                    for token, rank in ranks.items() for i in range(1, len(token))
                    if token[:i] in ranks and token[i:] in ranks)
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()},
                                     merges=[(name[a], name[b]) for *_, a, b in merges], ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers chunks.

    A chunk is white space with the signs behind it. The split pattern never
    joins a sign with white space after it, so chunks encode alone exactly as
    in their text, and a repeated word is encoded once.
    """

    def __init__(self, tokenizer):
        import re
        self.tokenizer, self.known = tokenizer, Memory(CACHED_CHUNKS)
        self.chunks = re.compile(r"\s*\S+|\s+").findall

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [[t.decode()] if any(map(t.__contains__, DOUBTFUL_SPACES)) else self.chunks(t.decode())
                 for t in texts]
        new = self.known.missing(set().union(*split))
        known = self.known.recent
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            known.update(zip(part, self._ids(part)))
        return [b"".join(map(known.__getitem__, chunks)) for chunks in split]


@functools.lru_cache(maxsize=2)
def _encoder(table: tuple) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(build_tokenizer(dict(table)))


@functools.lru_cache(maxsize=2)
def _decoder(table: tuple) -> dict[int, bytes]:
    return {rank: token for token, rank in table}


def decode(ids: bytes | None, token_of: dict[int, bytes]) -> bytes:
    """The bytes that little-endian unsigned 32-bit ids stand for."""
    return b"".join(map(token_of.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def character_starts(ids: bytes, text: bytes, token_of: dict[int, bytes]) -> list[int]:
    """For each token, the position (in characters) of the character that its first byte belongs to."""
    lengths = [len(token_of[i]) for i in np.frombuffer(ids, "<u4").tolist()]
    starts = np.cumsum([0, *lengths])[:-1]
    begins = (np.frombuffer(text, "u1") & 0xC0) != 0x80
    return (np.cumsum(begins)[starts] - 1).tolist() if len(lengths) else []


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], offsets: bool = False, decoded: bool = False,
                 key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` (binary, little-endian unsigned 32-bit) and, on demand, ``offsets`` of every text.

    ``decoded`` adds the bytes that the ids decode to, in the same pass.

    Strings that look like special tokens are ordinary text. NULL and empty
    texts give no ids; repeated rows are encoded each; an empty table gives no
    rows; other columns of ``docs`` are not read.
    """
    table = docs.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def make():
        encoder, token_of = _encoder(table.value), _decoder(table.value)

        def apply(batch):
            texts = batch.column("text").to_pylist()
            ids = encoder.encode(texts)
            columns = {key: batch.column(key), "ids": pa.array(ids, pa.binary())}
            if offsets:
                starts = [character_starts(i, t, token_of) for i, t in zip(ids, texts)]
                columns["offsets"] = pa.array(starts, pa.list_(pa.int32()))
            if decoded:
                columns["decoded"] = pa.array([decode(i, token_of) for i in ids], pa.binary())
            return pa.record_batch(columns)
        return apply

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs.select(key, text_bytes()), make,
                     f"`{key}` {kind}, ids binary" + ", offsets array<int>" * offsets + ", decoded binary" * decoded)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], key: str = "doc_id") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for.

    NULL ids decode to no bytes. Ids without a token are an error. Only a part
    of a text's ids may end inside a character; ``decoded_text`` shows such an
    end as U+FFFD.
    """
    table = encoded.sparkSession.sparkContext.broadcast(tuple(ranks.items()))

    def make():
        token_of = _decoder(table.value)

        def apply(batch):
            decoded = [decode(i, token_of) for i in batch.column("ids").to_pylist()]
            return pa.record_batch({key: batch.column(key), "ids": batch.column("ids"),
                                    "decoded": pa.array(decoded, pa.binary())})
        return apply

    kind = encoded.schema[key].dataType.simpleString()
    return map_texts(encoded.select(key, "ids"), make, f"`{key}` {kind}, ids binary, decoded binary", column="ids")


def decoded_text(column: str = "decoded"):
    """Decoded bytes as text; bytes that are no whole character show as U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))
