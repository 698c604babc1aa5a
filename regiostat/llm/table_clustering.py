"""k-means on whole numbers, with distances read from lookup tables.

Vector components are scaled to whole numbers, so all sums, means and distances are exact and don't depend on how
rows are spread over tasks. Vectors are packed into blocks once. For each dimension a block lists the values that
occur in it, and a vector is a list of positions in these lists. A round tabulates the squared difference of every
occurring value to every centroid. The distance of a vector is then the sum of one table entry per dimension.

Blocks are written once and read in every round; a round sends back one sum per cluster and dimension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.llm.common import written

# Vectors in a block; positions in a list of occurring values then fit in 16 bits.
BLOCK_ROWS = 8192


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, held within a bound under which distances fit in 64 bits."""
    bound = 2.0 ** int((62 - np.log2(vectors.shape[1])) / 2 - 1)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors * float(scale)), -bound, bound).astype(np.int64)


def _pack(scale: int, dims: int):
    """Task that turns rows into blocks: ids, occurring values of each dimension, positions of each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                numbers = whole_numbers(part.column("_vector").flatten().to_numpy().reshape(-1, dims), scale)
                found = [np.unique(column, return_inverse=True) for column in numbers.T]
                row = [pa.ListArray.from_arrays([0, part.num_rows], part.column("_id")),
                       pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                       pa.array([np.concatenate([values for values, _ in found])], pa.list_(pa.int64())),
                       pa.array([np.stack([at for _, at in found]).astype("<u2").tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(row, ["ids", "sizes", "occurring", "positions"])
    return run


class Block:
    """One block of packed vectors."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        sizes = batch.column("sizes")[row].values.to_numpy()
        self.ids = batch.column("ids")[row].values
        self.occurring = batch.column("occurring")[row].values.to_numpy()
        self.dimension = np.repeat(np.arange(len(sizes)), sizes)
        local = np.frombuffer(batch.column("positions")[row].as_py(), "<u2").reshape(len(sizes), -1)
        self.positions = local + (np.cumsum(sizes) - sizes)[:, None]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid (the smaller of equals) and its squared distance."""
        table = (self.occurring[:, None] - centroids.T[self.dimension]) ** 2
        distance = np.zeros((self.positions.shape[1], len(centroids)), np.int64)
        for at in self.positions:
            distance += table[at]
        cluster = distance.argmin(axis=1)
        return cluster, distance[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Sum of the vectors of each cluster, k x dimensions."""
        return np.stack([self.occurring[self.positions[:, cluster == c]].sum(axis=1) for c in range(k)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (Block(batch, row) for batch in batches for row in range(batch.num_rows))


def _add_up(centroids: np.ndarray):
    """Task that returns, for each cluster with a vector, its number of vectors and their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dims = centroids.shape
        rows, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for block in _blocks(batches):
            cluster, _ = block.nearest(centroids)
            rows += np.bincount(cluster, minlength=k)
            sums += block.sums(cluster, k)
        some = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(some, dims)), pa.array(np.tile(np.arange(dims), len(some))),
             pa.array(np.repeat(rows[some], dims)), pa.array(sums[some].ravel())], ["cluster", "dim", "n", "total"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            cluster, distance = block.nearest(centroids)
            yield pa.RecordBatch.from_arrays(
                [block.ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, k: int = 8, dims: int = 64, rounds: int = 10, scale: int = 1024,
                    seed: int = 3, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Cluster the vectors that have ``dims`` components, all of them finite numbers; others are left out.

    The first centroids are the ``k`` vectors whose ids hash lowest. Each round moves every centroid with vectors
    to their mean, rounded down; one without stays. Returns, per vector: its id, ``cluster``, ``distance``
    (squared, in scaled units), ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over
    all, NULL beyond 64 bits) and ``centroid``.

    Repeated rows count each by itself; a NULL id hashes as an empty one. Fewer than ``k`` vectors give as many
    clusters as there are vectors, an empty table an empty result. With 64 components, whole numbers beyond 2^27
    count as 2^27. Other columns are left out, so their names can't clash.
    """
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = (vectors.where((F.size(column) == dims) & finite)
            .select(F.col(id_column).alias("_id"), F.col(column).cast("array<double>").alias("_vector")))
    id_type = kept.schema["_id"].dataType
    blocks = written(kept.mapInArrow(_pack(scale, dims), T.StructType([
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("sizes", T.ArrayType(T.IntegerType())),
        T.StructField("occurring", T.ArrayType(T.LongType())), T.StructField("positions", T.BinaryType())])),
        "vector-blocks")

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(hashed, "_vector").select("_vector").limit(k).collect()
    centroids = whole_numbers(np.array([r["_vector"] for r in first]).reshape(-1, dims), scale)
    for _ in range(rounds if first else 0):
        sums = (blocks.mapInArrow(_add_up(centroids), "cluster long, dim long, n long, total long")
                .groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
        for r in sums:
            centroids[r["cluster"], r["dim"]] = r["total"] // r["n"]

    placed = written(blocks.mapInArrow(_assign(centroids), T.StructType([
        T.StructField("_id", id_type), T.StructField("cluster", T.IntegerType()),
        T.StructField("distance", T.LongType())])), "vector-clusters")
    inertia = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(
        F.try_sum("distance").alias("total")).collect()}
    whole = None if None in inertia.values() or sum(inertia.values()) >= 2 ** 63 else sum(inertia.values())
    clusters = vectors.sparkSession.createDataFrame(
        [(c, total, whole, centroids[c].tolist()) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(clusters), "cluster").select(
        F.col("_id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
