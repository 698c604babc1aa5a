"""Tables kept as snapshots: each load rewrites only the parts that it changes, and earlier states stay readable.

A snapshot is a small file that lists, for every table, the folders that make
it up. A load writes new folders, lists them in the place of those they
replace and commits all its tables at once by writing the next snapshot file.
Nothing is overwritten or deleted: a failed load leaves the last snapshot as
it was, and a plan may read a table while its next state is written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regiostat.sinks import fs


class Snapshot:
    """The tables of one snapshot: folders by table, plus what the load that made it noted."""

    def __init__(self, spark: SparkSession, root: str, number: int, tables: dict[str, list[str]], notes: dict):
        self.spark, self.root, self.number, self.tables, self.notes = spark, root, number, tables, notes

    def folders(self, table: str) -> list[str]:
        return self.tables.get(table, [])

    def read(self, table: str, schema: T.StructType, only: Collection[str] | None = None) -> DataFrame:
        """A table, or ``only`` its parts with the given names (such as ``population_year=2024/gdp_year=2023``)."""
        folders = [f for f in self.folders(table) if only is None or part_name(f) in only]
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{table}"
        return (self.spark.read.schema(T.StructType([*schema.fields, T.StructField("write", T.StringType())]))
                .option("basePath", base).parquet(*[f"{base}/{f}" for f in folders]).select(*schema.names))


def part_name(folder: str) -> str:
    """The part that a folder holds: its path below the folder of the write that made it."""
    return folder.partition("/")[2]


def part_of(row: Sequence, columns: Sequence[str]) -> str:
    """Name of the part with the given values of the partition columns."""
    return "/".join(f"{c}={v}" for c, v in zip(columns, row))


class SnapshotStore:
    """Snapshots under ``root``; one load writes at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _file(self, number: int) -> str:
        return f"{self.root}/_snapshots/{number:08d}.json"

    def snapshot(self, number: int | None = None) -> Snapshot:
        """The snapshot with that number, the newest by default; number 0 is the empty store."""
        if number is None:
            number = int(fs.read_text(self.spark, f"{self.root}/_current") or 0)
        if number == 0:
            return Snapshot(self.spark, self.root, 0, {}, {})
        content = json.loads(fs.read_text(self.spark, self._file(number)))
        return Snapshot(self.spark, self.root, number, content["tables"], content["notes"])

    def begin(self) -> PendingSnapshot:
        last = self.snapshot()
        return PendingSnapshot(self.spark, self.root, last.number + 1, dict(last.tables), dict(last.notes))

    def commit(self, pending: PendingSnapshot, **notes) -> Snapshot:
        """Make ``pending`` the newest snapshot."""
        if self.snapshot().number != pending.number - 1:
            raise RuntimeError(f"another load has written snapshot {pending.number} meanwhile")
        content = {"tables": pending.tables, "notes": pending.notes | notes}
        fs.write_text(self.spark, self._file(pending.number), json.dumps(content, sort_keys=True))
        fs.write_text(self.spark, f"{self.root}/_current", str(pending.number))
        return self.snapshot()


class PendingSnapshot(Snapshot):
    """The next snapshot while a load writes its tables; others see it only once it is committed."""

    def _write(self, table: str, df: DataFrame, by: Sequence[str]) -> list[str]:
        """Write ``df`` and return its folders, one for each part."""
        folder = f"write={self.number:08d}-{uuid.uuid4().hex[:8]}"
        # Rebalancing gathers a part's rows into few files, yet splits a part too large for one task.
        rows = df.hint("rebalance", *by) if by else df
        rows.write.partitionBy(*by).parquet(f"{self.root}/{table}/{folder}")
        folders = [folder]
        for _ in by:
            folders = [f"{f}/{name}" for f in folders for name in fs.list_dirs(self.spark, f"{self.root}/{table}/{f}")]
        return folders

    def replace(self, table: str, df: DataFrame, by: Sequence[str] = ()) -> None:
        """Replace the parts of ``table`` that ``df`` has rows of; without ``by``, the whole table."""
        new = self._write(table, df, by)
        parts = {part_name(f) for f in new}
        self.tables[table] = [f for f in self.folders(table) if part_name(f) not in parts] + new

    def append(self, table: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to an unpartitioned table."""
        self.tables[table] = self.folders(table) + self._write(table, df, ())


def changed_parts(before: Snapshot, after: Snapshot, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``after`` in those parts of ``table`` that were written since ``before``."""
    new = set(after.folders(table)) - set(before.folders(table))
    return after.read(table, schema, only={part_name(f) for f in new}) if new else after.spark.createDataFrame([], schema)
