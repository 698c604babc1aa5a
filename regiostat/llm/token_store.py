"""Token ids in raw binary shards, with a minimal perfect hash index for access by document key.

Layout under one folder of shared storage:

* ``shards/*.ids``: ids of whole documents, one after the other, in ascending
  order of their keys. An id takes two bytes (little-endian) when the
  vocabulary allows it, else four. Nothing else is in a shard, so a training
  job can map it into memory.
* ``places``: for each document its shard, offset and number of ids.
* ``index``: for each bucket of keys one perfect hash, and for each slot a
  fingerprint of the key, the shard, the offset and the number of ids. A lookup
  reads one slot; a fingerprint that differs means that the key is not stored.

A task writes shards under names of its own and reports them; only reported
shards count, so a task that is repeated after the loss of an executor does no
harm.
"""

from __future__ import annotations

import functools
import math
import os
import uuid
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.llm.common import pieces, schema_with, text_bytes
from regiostat.llm.perfect_hash import PerfectHash, mixed
from regiostat.llm.word_encoder import WordEncoder

# Text encoded together; larger pieces repeat fewer words.
ENCODED_BYTES = 6 << 20
KEYS_PER_BUCKET = 200_000
BUCKET_SEED, FINGERPRINT_SEED = 1001, 1002
PLACES = "doc_id long, part int, shard string, offset long, n_tokens long"
INDEX = ("bucket int, n_buckets int, hash binary, fingerprints array<int>, shards array<string>, "
         "shard_of array<int>, offsets array<long>, sizes array<long>")


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, dtype: str) -> WordEncoder:
    """The encoder of this worker, which keeps what it remembers from task to task."""
    return WordEncoder(definition, dtype)


@dataclass(frozen=True)
class TokenStore:
    """A folder of shards with its index; ``width`` is the number of bytes of an id."""

    spark: SparkSession
    path: str
    width: int

    def places(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/places")

    def index(self) -> DataFrame:
        """The index; a filter on ``bucket`` reads only these buckets' folders."""
        return self.spark.read.schema(INDEX).parquet(f"{self.path}/index")


def write_tokens(docs: DataFrame, definition: str, end_id: int, path: str) -> TokenStore:
    """Encode every whole text, append ``end_id``, and write shards and index under the new folder ``path``.

    ``definition`` is the JSON text of a tokenizers file whose pre-tokenizer
    drops white space. NULL and empty texts hold only the end id. Rows with
    equal doc_id are stored each in the shards; the index leads to the first
    of them. Rows without a doc_id have no key and are refused. An empty table
    gives an empty store. Further columns are not read.
    """
    from tokenizers import Tokenizer
    spark = docs.sparkSession
    size = Tokenizer.from_str(definition).get_vocab_size()
    width = 2 if max(size, end_id + 1) <= 1 << 16 else 4
    dtype = f"<u{width}"
    end = np.array([end_id], dtype).tobytes()
    shared = spark.sparkContext.broadcast(definition)
    keyed = docs.select(F.when(F.col("doc_id").isNull(), F.raise_error(F.lit("doc_id is missing")).cast("long"))
                        .otherwise(F.col("doc_id").cast("long")).alias("doc_id"), text_bytes())
    ordered = (keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("part", F.spark_partition_id()))

    def write(batches):
        name = f"{path}/shards/{uuid.uuid4().hex}.ids"
        store, at = pafs.FileSystem.from_uri(name)
        store.create_dir(os.path.dirname(at))
        offset = 0
        encoder = _encoder(shared.value, dtype)
        with store.open_output_stream(at) as out:
            for batch in pieces(batches, "text", ENCODED_BYTES):
                encoded = [ids + end for ids in encoder.encode(batch.column("text"))]
                out.write(b"".join(encoded))
                sizes = np.array([len(e) // width for e in encoded], np.int64)
                starts = offset + np.cumsum(sizes) - sizes
                offset += int(sizes.sum())
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "part": batch.column("part"),
                                       "shard": pa.array([name] * len(encoded)), "offset": pa.array(starts),
                                       "n_tokens": pa.array(sizes)})

    ordered.mapInArrow(write, PLACES).write.parquet(f"{path}/places")
    store = TokenStore(spark, path, width)
    build_index(store.places()).write.partitionBy("bucket").parquet(f"{path}/index")
    return store


def build_index(places: DataFrame) -> DataFrame:
    """One row for each bucket of keys: its perfect hash and the arrays that its slots point into."""
    first = places.groupBy("doc_id").agg(F.min_by(F.struct("shard", "offset", "n_tokens"),
                                                  F.struct("part", "offset")).alias("at"))
    buckets = max(1, math.ceil(places.count() / KEYS_PER_BUCKET))

    def build(table: pa.Table) -> pa.Table:
        keys = table["doc_id"].to_numpy()
        hashed = PerfectHash.build(keys)
        order = np.argsort(hashed.slots(keys))
        rows = table.take(pa.array(order))
        whole = lambda values, kind: pa.array([values], pa.list_(kind))
        shards = rows["shard"].combine_chunks().dictionary_encode()
        return pa.table({
            "bucket": rows["bucket"].slice(0, 1), "n_buckets": pa.array([buckets], pa.int32()),
            "hash": pa.array([hashed.to_bytes()], pa.binary()),
            "fingerprints": whole(mixed(keys[order], FINGERPRINT_SEED).astype(np.uint32).view(np.int32), pa.int32()),
            "shards": whole(shards.dictionary.to_pylist(), pa.string()),
            "shard_of": whole(shards.indices.to_numpy(), pa.int32()),
            "offsets": whole(rows["offset"].to_numpy(), pa.int64()),
            "sizes": whole(rows["n_tokens"].to_numpy(), pa.int64())})

    return with_bucket(first.select("doc_id", "at.*"), buckets).groupBy("bucket").applyInArrow(
        build, INDEX)


def with_bucket(keys: DataFrame, buckets: int) -> DataFrame:
    """Add the bucket of each ``doc_id``."""

    def spread(batches):
        for batch in batches:
            at = mixed(batch.column("doc_id").to_numpy(), BUCKET_SEED) % np.uint64(buckets)
            yield batch.append_column("bucket", pa.array(at.astype(np.int32)))

    return keys.mapInArrow(spread, schema_with(keys, "bucket", T.IntegerType()))


def locate(keys: DataFrame, store: TokenStore, index: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``shard``, ``offset`` and ``n_tokens`` of the keys that the index holds, one slot read for each.

    This serves many keys at once and reads the whole index, or ``index`` in its place; see :func:`fetch` for few.
    Keys that are not stored give no row; of those, one in four billion would
    pass for a stored one by its fingerprint.
    """
    index = store.index() if index is None else index
    row = index.select("n_buckets").first()
    if row is None:
        return store.places().select("doc_id", "shard", "offset", "n_tokens").limit(0)

    def look_up(keys: pa.Table, index: pa.Table) -> pa.Table:
        if not index.num_rows or not keys.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "shard": pa.array([], pa.string()),
                             "offset": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64())})
        values = lambda name: index[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        ids = keys["doc_id"].to_numpy()
        slots = PerfectHash.from_bytes(index["hash"][0].as_py()).slots(ids)
        wanted = mixed(ids, FINGERPRINT_SEED).astype(np.uint32).view(np.int32)
        held = (slots >= 0) & (values("fingerprints")[slots] == wanted)
        slots = slots[held]
        shards = pa.DictionaryArray.from_arrays(pa.array(values("shard_of")[slots]), pa.array(index["shards"][0].as_py()))
        return pa.table({"doc_id": ids[held], "shard": shards.cast(pa.string()),
                         "offset": values("offsets")[slots], "n_tokens": values("sizes")[slots]})

    asked = with_bucket(keys.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL"), row.n_buckets)
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(
        look_up, "doc_id long, shard string, offset long, n_tokens long")


def fetch(store: TokenStore, doc_ids: Collection[int]) -> DataFrame:
    """The stored ``ids`` of a few documents; reads only their buckets of the index and their places in the shards."""
    row = store.index().select("n_buckets").first()
    keys = np.array(sorted(set(doc_ids)), np.int64)
    buckets = mixed(keys, BUCKET_SEED) % np.uint64(row.n_buckets if row else 1)
    index = store.index().where(F.col("bucket").isin(*np.unique(buckets).tolist()))
    asked = store.spark.createDataFrame([(key,) for key in keys.tolist()], "doc_id long")
    return read_ids(locate(asked, store, index), store)


def read_ids(located: DataFrame, store: TokenStore) -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit) read from the shards at the located places.

    Rows are brought together by shard and read in order of offset, each shard by one task.
    """
    width = store.width

    def read(batches):
        name, source = None, None
        for batch in batches:
            found = []
            for shard, offset, n in zip(*(batch.column(c).to_pylist() for c in ("shard", "offset", "n_tokens"))):
                if shard != name:
                    files, at = pafs.FileSystem.from_uri(shard)
                    name, source = shard, files.open_input_file(at)
                source.seek(offset * width)
                found.append(np.frombuffer(source.read(n * width), f"<u{width}").astype("<u4").tobytes())
            yield batch.append_column("ids", pa.array(found, pa.binary()))

    together = located.repartition("shard").sortWithinPartitions("shard", "offset")
    return together.mapInArrow(read, schema_with(located, "ids", T.BinaryType()))


def corpus_starts(store: TokenStore) -> DataFrame:
    """For each shard, how many ids all shards before it hold; one row a shard."""
    totals = store.places().groupBy("shard").agg(F.min("part").alias("part"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))


def checksums(stored: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of its bytes."""
    return stored.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
