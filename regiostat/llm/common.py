"""Shared pieces of the text operators: word splitting, whole texts as bytes, written intermediate tables."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.session import scratch_path

# Lower-cases A to Z and leaves every other byte alone.
ASCII_LOWER = bytes(range(256)).translate(
    bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
# Rows handled together inside a task; keeps memory bounded when texts are long.
PIECE_BYTES = 4 << 20


def lower_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, split at ASCII white space, with A to Z in lower case."""
    return text.translate(ASCII_LOWER).split()


def text_bytes(column: str = "text"):
    """The whole text as UTF-8 bytes; NULL counts as an empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary").alias(column)


def pieces(batches: Iterable[pa.RecordBatch], column: str,
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that one piece holds about ``most`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        start, held = 0, 0
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        for row, size in enumerate(sizes):
            if held and held + (size or 0) > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and where each value begins and the last one ends."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset:values.offset + len(values) + 1]
    if not len(values) or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    data = np.frombuffer(values.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


class Memory:
    """What a worker has worked out for each text; keeps at least the ``size`` last used texts, and about twice as many."""

    def __init__(self, size: int):
        self.size = size
        self.recent: dict = {}
        self.older: dict = {}

    def missing(self, wanted: set) -> list:
        """Make room and return those of ``wanted`` that are not remembered; afterwards ``recent`` has the others."""
        if len(self.recent) > self.size:
            self.recent, self.older = {}, self.recent
        new = []
        for text in wanted.difference(self.recent):
            known = self.older.get(text)
            if known is None:
                new.append(text)
            else:
                self.recent[text] = known
        return new


def map_texts(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
              schema: str, column: str = "text") -> DataFrame:
    """Apply a function of Arrow batches to ``df``; ``make`` prepares it once per task."""

    def run(batches):
        apply = make()
        for piece in pieces(batches, column):
            yield apply(piece)
        pa.default_memory_pool().release_unused()  # workers outlive their tasks

    return df.mapInArrow(run, schema)


# Parquet looks at the size of a row group only after a hundred rows; with rows of megabytes a task would
# hold its whole output in memory, and each reader a whole file.
LARGE_ROWS = {"parquet.block.size": str(16 << 20), "parquet.block.size.row.check.min": "1",
              "parquet.block.size.row.check.max": "1", "parquet.page.size.row.check.min": "1"}


def written(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the plan, so later steps neither recompute it nor depend on the
    executors that made it. Set ``large_rows`` for rows of megabytes: they are
    then written and read a few at a time.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**LARGE_ROWS if large_rows else {}).option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    """The schema of ``df`` with one more column at its end."""
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or that name with a number when ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    if wanted.lower() not in taken:
        return wanted
    return next(n for i in itertools.count(1) if (n := f"{wanted}_{i}").lower() not in taken)
