"""Socioeconomic profiles: k-means on standardised features, per vintage.

Design for scale:

* Features are z-scores per group (vintage), from one grouped aggregate.
* All groups and all starts advance together: each round is one vectorised
  pass over the kept features. A task sends back only sums per group, start
  and cluster, which a small aggregate adds up.
* The features are kept in boxes of places that lie close together. A box with
  the same nearest centre throughout is added as a whole, so a round compares
  single places only along the borders between clusters. The answer is that of
  comparing every place.
* Only means, centres and counts reach the driver: groups x starts x k rows.
* Seeding is k-means++: each place draws from a hash of its id, weighted by its
  squared distance, so no draw depends on the partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.schemas import VINTAGE

FEATURES = ("population", "gdp_thousands", "gdp_per_capita")
Z_COLUMNS = ("z_population", "z_gdp", "z_per_capita")
DIMS = len(Z_COLUMNS)
DEFAULT_K = 4
DEFAULT_STARTS = 10
DEFAULT_SEED = 42
MAX_ROUNDS = 1000
# Squared distance under which two places count as equal; rounding alone gives less.
SAME_PLACE = 1e-18

SINGLE_PROFILE = "perfil_unico"
NO_CLUSTER = "sem_cluster"


def profile_label(position: Column) -> Column:
    """Label of the profile at ``position`` (1 is the poorest)."""
    return F.format_string("perfil_%d_por_pib_per_capita", position)


def _valid() -> Column:
    return F.col(FEATURES[0]).isNotNull() & F.col(FEATURES[1]).isNotNull() & F.col(FEATURES[2]).isNotNull()


def _moments() -> list[Column]:
    """Mean and population deviation of each feature."""
    return [*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(FEATURES)],
            *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(FEATURES)]]


def _z_score(i: int) -> Column:
    return (F.when(F.col(f"_s{i}") == 0, F.lit(0.0))
            .otherwise((F.col(FEATURES[i]) - F.col(f"_m{i}")) / F.col(f"_s{i}")))


def standardize(facts: DataFrame, group_cols: Sequence[str], keep_cols: Sequence[str]) -> DataFrame:
    """z-scores of the three features over each group's complete rows (population deviation).

    A feature that is constant within a group scores 0. ``keep_cols`` are
    carried through unchanged.
    """
    g = list(group_cols)
    valid = facts.where(_valid())
    stats = valid.groupBy(*g).agg(*_moments())
    return valid.join(stats, g).select(*keep_cols, *g, *[_z_score(i).alias(z) for i, z in enumerate(Z_COLUMNS)])


def standardize_features(latest: DataFrame) -> DataFrame:
    """z-scores of population, GDP and GDP per capita within each vintage."""
    return standardize(latest, VINTAGE, ["state_id"])


# ------------------------------------------------------------------ k-means

# Places that are tested together, and places that a task sorts into such boxes at a time.
BOX = 64
PACKED_ROWS = 1 << 21


def _box_order(z: np.ndarray) -> np.ndarray:
    """Order of the columns of ``z`` in which every ``BOX`` of them lie close together."""
    boxes, left = [], [np.arange(z.shape[1])]
    while left:
        rows = left.pop()
        if rows.size <= BOX:
            boxes.append(rows)
            continue
        near = z[:, rows]
        widest = near[(near.max(axis=1) - near.min(axis=1)).argmax()]
        half = -(-rows.size // BOX) // 2 * BOX
        parted = rows[widest.argpartition(half)]
        left += [parted[half:], parted[:half]]      # the smaller values first, in full boxes
    return np.concatenate(boxes)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that packs the ids and z-scores of each group's rows into few long values, sorted into boxes."""
    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        keys = rows["_key"].to_numpy()
        order = np.argsort(keys, kind="stable")
        found, first = np.unique(keys[order], return_index=True)
        ids, zs = rows["_id"].to_numpy(), np.stack([rows[f"_z{j}"].to_numpy() for j in range(DIMS)])
        for key, mine in zip(found.tolist(), np.split(order, first[1:])):
            mine = mine[_box_order(zs[:, mine])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key], pa.int64()), pa.array([ids[mine].tobytes()], pa.binary()),
                 pa.array([zs[:, mine].tobytes()], pa.binary())], ["_key", "ids", "z"])

    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= PACKED_ROWS:
            yield from packed(held)
            held, count = [], 0
    if count:
        yield from packed(held)


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, _Boxes]]:
    """Group key, ids (if kept) and boxes of z-scores of each packed row."""
    for batch in batches:
        for i, key in enumerate(batch.column("_key").to_pylist()):
            ids = batch.column("ids")[i].as_buffer() if "ids" in batch.schema.names else b""
            z = np.frombuffer(batch.column("z")[i].as_buffer()).reshape(DIMS, -1)
            yield key, np.frombuffer(ids, np.int64), _Boxes(z)


class _Boxes:
    """z-scores (features x rows) with the bounds of every ``BOX`` rows."""

    def __init__(self, z: np.ndarray):
        self.z = z
        edges = np.arange(0, z.shape[1], BOX)
        self.size = np.diff(edges, append=z.shape[1])
        low, high = np.minimum.reduceat(z, edges, axis=1), np.maximum.reduceat(z, edges, axis=1)
        self.middle, self.half = (low + high) / 2, (high - low) / 2
        self.edges = edges

    def sums(self) -> np.ndarray:
        """Per box: rows, squared distances to the box's mean, and sums of the z-scores."""
        total = np.add.reduceat(self.z, self.edges, axis=1)
        apart = (self.z - np.repeat(total / self.size, self.size, axis=1)) ** 2
        return np.stack([self.size, np.add.reduceat(apart.sum(axis=0), self.edges), *total])

    def undivided(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centre to each box's middle, and whether it is the nearest to every point of the box."""
        d = _distances(self.middle, centres)
        near, least = _nearest_of(d)
        mine = centres[near].T
        whole = np.ones(near.size, bool)
        for i, centre in enumerate(centres):
            # How far the comparison of two centres can shift between the middle and a corner.
            shift = 2 * sum(self.half[j] * np.abs(centre[j] - mine[j]) for j in range(DIMS))
            whole &= (d[i] - least - shift > 1e-12 * (d[i] + least)) | (near == i)
        return near, whole

    def rows_of(self, boxes: np.ndarray) -> np.ndarray:
        """The z-scores of the rows in the boxes with these numbers."""
        rows = (boxes[:, None] * BOX + np.arange(BOX)).ravel()
        return self.z[:, rows[rows < self.z.shape[1]]]


def _distances(z: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, centres x rows."""
    return sum((z[j] - centres[:, j, None]) ** 2 for j in range(DIMS))


def _nearest_of(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centre, the lower one on ties, and its squared distance."""
    near, least = np.zeros(distances.shape[1], np.int64), distances[0]
    for i, d in enumerate(distances[1:], 1):
        near[d < least] = i
        least = np.minimum(least, d)
    return near, least


def _uniform(ids: np.ndarray, start: int, step: int, seed: int) -> np.ndarray:
    """Draws in (0, 1), one for each id, that depend only on the arguments (SplitMix64)."""
    x = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x += np.uint64((start + 1) * ((seed * 64 + step) * 2 + 1) % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)) / 2.0 ** 52 + 2.0 ** -54


def _earliest(boxes: _Boxes, uniform: np.ndarray, centres: np.ndarray) -> tuple[float, int]:
    """Earliest arrival -log(u) / squared distance, and its row; infinite where all rows lie on a centre.

    As -log(u) >= 1 - u and no row is farther than its box's farthest corner,
    only the few rows that could come first are worked out.
    """
    def arrival(rows: np.ndarray) -> np.ndarray:
        weight = _distances(boxes.z[:, rows], centres).min(axis=0) if len(centres) else np.ones(rows.size)
        out = np.full(rows.size, np.inf)
        apart = weight > SAME_PLACE
        out[apart] = -np.log(uniform[rows][apart]) / weight[apart]
        return out

    most = np.ones(boxes.size.size)
    if len(centres):
        most = (np.sqrt(_distances(boxes.middle, centres).min(axis=0)) + np.sqrt((boxes.half ** 2).sum(axis=0))) ** 2
    soonest = (1 - uniform) / np.repeat(np.maximum(most, SAME_PLACE), boxes.size)
    limit = arrival(soonest.argmin(keepdims=True))[0]
    rows = np.flatnonzero(soonest <= limit * (1 + 1e-9))
    times = arrival(rows)
    return float(times.min()), int(rows[times.argmin()])


Starts = dict[int, tuple[np.ndarray, np.ndarray]]       # by group: numbers of starts, and their centres


def _known(centres: np.ndarray) -> np.ndarray:
    """Numbers of the centres that are there."""
    return np.flatnonzero(~np.isnan(centres[:, 0]))


def _draw_centres(centres: Starts, step: int, seed: int) -> Callable:
    """Task that draws, per group and start, the row with the earliest weighted arrival."""
    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict = {}
        for key, ids, boxes in _unpacked(batches):
            for start, at in zip(*centres.get(key, ((), ()))):
                time, row = _earliest(boxes, _uniform(ids, int(start), step, seed), at[_known(at)])
                if np.isfinite(time):
                    drawn = [time, *boxes.z[:, row].tolist()]
                    first[key, int(start)] = min(first.get((key, int(start)), drawn), drawn)
        yield _by_start(first, "drawn")
    return draw


def _find_farthest(centres: Starts) -> Callable:
    """Task that finds, per group and start, the row farthest from its nearest centre."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        farthest: dict = {}
        for key, _, boxes in _unpacked(batches):
            for start, at in zip(*centres.get(key, ((), ()))):
                cost = _distances(boxes.z, at[_known(at)]).min(axis=0)
                far = [float(cost.max()), *boxes.z[:, cost.argmax()].tolist()]
                farthest[key, int(start)] = max(farthest.get((key, int(start)), far), far)
        yield _by_start(farthest, "far")
    return find


def _by_start(values: dict[tuple[int, int], list[float]], name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in values], pa.int64()), pa.array([s for _, s in values], pa.int32()),
         pa.array(list(values.values()), pa.list_(pa.float64()))], ["_key", "_start", name])


def _assigned(boxes: _Boxes, sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Rows, squared distances and z-score sums of each centre's nearest rows.

    A box on one side of all borders between centres counts as a whole; only
    the rows of the others are compared one by one.
    """
    near, whole = boxes.undivided(centres)
    n, apart, *total = sums[:, whole]
    near = near[whole]
    to_centre = sum((total[j] / n - centres[near, j]) ** 2 for j in range(DIMS))
    rows = boxes.rows_of(np.flatnonzero(~whole))
    nearest, least = _nearest_of(_distances(rows, centres))
    return np.stack([np.bincount(near, c, len(centres)) + np.bincount(nearest, r, len(centres)) for c, r in
                     zip((n, apart + n * to_centre, *total), (np.ones(nearest.size), least, *rows))], axis=1)


def _sum_clusters(centres: Starts) -> Callable:
    """Task that assigns rows to their nearest centres and sums them per group, start and cluster."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for key, _, boxes in _unpacked(batches):
            if key in centres:
                sums = boxes.sums()
                for start, at in zip(*centres[key]):
                    known = _known(at)
                    for cluster, part in zip(known.tolist(), _assigned(boxes, sums, at[known])):
                        if part[0]:
                            cell = key, int(start), cluster
                            found[cell] = found.get(cell, 0) + part
        names = ["_key", "_start", "_cluster", "n", "cost", *[f"s{j}" for j in range(DIMS)]]
        kinds = [pa.int64(), pa.int32(), pa.int32(), *[pa.float64()] * (2 + DIMS)]
        rows = [(*cell, *part.tolist()) for cell, part in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)
    return add_up


def _seed_centres(packed: DataFrame, sizes: dict[int, np.ndarray], seed: int) -> dict[int, np.ndarray]:
    """k-means++ centres of every group, starts x largest k x features; NaN where a start has no such centre."""
    centres = {key: np.full((len(ks), ks.max(), DIMS), np.nan) for key, ks in sizes.items()}
    for step in range(max(ks.max() for ks in sizes.values())):
        starts = {key: np.flatnonzero(ks > step) for key, ks in sizes.items() if ks.max() > step}
        drawn = (packed.mapInArrow(_draw_centres({key: (left, centres[key][left]) for key, left in starts.items()},
                                                 step, seed), "_key long, _start int, drawn array<double>")
                 .groupBy("_key", "_start").agg(F.min("drawn").alias("drawn")).collect())
        for r in drawn:
            centres[r["_key"]][r["_start"], step] = r["drawn"][1:]
    return centres


def fit_starts(points: DataFrame, sizes: dict[int, np.ndarray], seed: int = DEFAULT_SEED,
               max_rounds: int = MAX_ROUNDS) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """k-means from every start of every group: ``{key: (centres, rows, cost)}``, each by start.

    ``points`` has columns ``_key`` and ``_id`` (long) and the z-scores
    ``_z0``..``_z2``; ``sizes`` gives per key the number of clusters of each
    start. All starts share the passes over the points. A start is done when
    none of its centres moves. An empty cluster moves to the row farthest from
    its centre, so fewer clusters are left only where fewer places differ.
    Raises ``RuntimeError`` if a start still moves after ``max_rounds``.
    """
    packed = points.mapInArrow(_pack, "_key long, ids binary, z binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_packed(packed, sizes, seed, max_rounds)
    finally:
        packed.unpersist()


def _fit_packed(packed: DataFrame, sizes: dict[int, np.ndarray], seed: int, max_rounds: int
                ) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    centres = _seed_centres(packed, sizes, seed)
    scores = packed.select("_key", "z")
    moving = {key: set(range(len(ks))) for key, ks in sizes.items()}
    cost = {key: np.full(len(ks), np.inf) for key, ks in sizes.items()}
    counts = {key: np.zeros((len(ks), ks.max()), np.int64) for key, ks in sizes.items()}
    for _ in range(max_rounds):
        numbers = {key: np.array(sorted(left)) for key, left in moving.items() if left}
        if not numbers:
            return {key: (centres[key], counts[key], cost[key]) for key in sizes}
        sums = (scores.mapInArrow(
                    _sum_clusters({key: (left, centres[key][left]) for key, left in numbers.items()}),
                    "_key long, _start int, _cluster int, n double, cost double, s0 double, s1 double, s2 double")
                .groupBy("_key", "_start", "_cluster")
                .agg(*[F.sum(c).alias(c) for c in ("n", "cost", "s0", "s1", "s2")]).collect())
        by_start: dict = {}
        for r in sums:
            by_start.setdefault((r["_key"], r["_start"]), []).append(r)
        lacking = {key: np.array([i for i in left if len(by_start[key, i]) < sizes[key][i]], int)
                   for key, left in numbers.items()}
        lacking = {key: (left, centres[key][left]) for key, left in lacking.items() if left.size}
        farthest = {}
        if lacking:
            farthest = {(r["_key"], r["_start"]): r["far"] for r in
                        scores.mapInArrow(_find_farthest(lacking), "_key long, _start int, far array<double>")
                        .groupBy("_key", "_start").agg(F.max("far").alias("far")).collect()}
        for (key, start), rows in by_start.items():
            new = centres[key][start].copy()
            counts[key][start] = 0
            for r in rows:
                new[r["_cluster"]] = [r[f"s{j}"] / r["n"] for j in range(DIMS)]
                counts[key][start, r["_cluster"]] = r["n"]
            cost[key][start] = sum(r["cost"] for r in rows)
            far = farthest.get((key, start))
            if far and far[0] > SAME_PLACE:
                new[np.flatnonzero(counts[key][start, :sizes[key][start]] == 0)[0]] = far[1:]
            if np.allclose(new, centres[key][start], rtol=1e-12, atol=1e-12, equal_nan=True):
                moving[key].discard(start)
            centres[key][start] = new
    raise RuntimeError(f"k-means centres still move after {max_rounds} rounds")


def _clusters_of(fitted: tuple[np.ndarray, np.ndarray, np.ndarray], start: int) -> list[tuple[list[float], int]]:
    """Centre and number of rows of each cluster of one start."""
    centres, rows, _ = fitted
    return [(c.tolist(), int(n)) for c, n in zip(centres[start], rows[start]) if n]


def kmeans_best_of_starts(points: DataFrame, ks: dict[int, int], starts: int = DEFAULT_STARTS,
                          seed: int = DEFAULT_SEED, max_rounds: int = MAX_ROUNDS
                          ) -> dict[int, list[tuple[list[float], int]]]:
    """Best-of-``starts`` k-means per group: ``{key: [(centre, rows), ...]}``; ``ks`` gives k per key."""
    fitted = fit_starts(points, {key: np.full(starts, k) for key, k in ks.items()}, seed, max_rounds)
    return {key: _clusters_of(found, int(found[2].argmin())) for key, found in fitted.items()}


def _nearest(k: int) -> Column:
    """Number of the centre in ``_c`` nearest to the row's z-scores; the lower number wins ties."""
    def to_centre(i: int) -> Column:
        return sum((F.col(f"_z{j}") - F.get("_c", F.lit(i * DIMS + j))) ** 2 for j in range(DIMS))
    found = [F.when(to_centre(i).isNotNull(), F.struct(to_centre(i).alias("d"), F.lit(i).alias("i")))
             for i in range(k)]
    return (F.least(*found) if k > 1 else found[0])["i"]


def _positions(clusters: list[tuple[list[float], int]], k: int) -> tuple[list[float], list[int], list[int]]:
    """Flat centres from poorest to richest, the first profile position of each, and its further ones.

    Where fewer than k places differ, a cluster of equal places gives single
    places to further profiles, so that k profiles hold a place.
    """
    ordered = sorted(clusters, key=lambda c: c[0][DIMS - 1])
    missing, position = k - len(ordered), 1
    flat, first, further = [], [], []
    for centre, rows in ordered:
        extra = min(missing, rows - 1)
        missing -= extra
        flat += centre
        first.append(position)
        further.append(extra)
        position += 1 + extra
    return flat, first, further


def _points(facts: DataFrame, g: list[str], id_col: str) -> tuple[list, list[T.StructField], DataFrame]:
    """Count and moments of each group's complete rows, their fields, and the z-scores of these rows by group number."""
    stats = facts.where(_valid()).groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), *_moments()).collect()
    stat_fields = [*[facts.schema[c] for c in g], T.StructField("_n", T.LongType()),
                   *[T.StructField(f"_{m}{i}", T.DoubleType()) for m in "ms" for i in range(DIMS)]]
    numbered = facts.sparkSession.createDataFrame([(*r, key) for key, r in enumerate(stats)],
                                                  T.StructType([*stat_fields, T.StructField("_key", T.LongType())]))
    points = (facts.where(_valid()).join(F.broadcast(numbered), g)
              .select("_key", F.col(id_col).cast("long").alias("_id"), *[_z_score(j).alias(f"_z{j}") for j in range(DIMS)]))
    return stats, stat_fields, points


def assign_profiles(facts: DataFrame, group_cols: Sequence[str], id_col: str = "state_id",
                    k: int = DEFAULT_K, starts: int = DEFAULT_STARTS, seed: int = DEFAULT_SEED
                    ) -> DataFrame:
    """Add ``cluster`` and ``cluster_profile`` to every fact row, clustering each group apart.

    With fewer than two complete rows in a group, every row of the group gets
    cluster 0 and the single profile. Otherwise incomplete rows get -1, and
    complete rows get profile positions 1..k by ascending mean GDP per capita
    (cluster = position - 1).
    """
    g = list(group_cols)
    spark = facts.sparkSession
    stats, stat_fields, points = _points(facts, g, id_col)
    ks = {key: min(k, r["_n"]) for key, r in enumerate(stats) if r["_n"] >= 2}
    zs = [_z_score(j).alias(f"_z{j}") for j in range(DIMS)]
    fitted = {}
    if ks:
        clusters = kmeans_best_of_starts(points, ks, starts, seed)
        fitted = {key: _positions(found, ks[key]) for key, found in clusters.items()}
    profiles = spark.createDataFrame(
        [(*r, *fitted.get(key, (None, None, None))) for key, r in enumerate(stats)],
        T.StructType([*stat_fields, T.StructField("_c", T.ArrayType(T.DoubleType())),
                      T.StructField("_first", T.ArrayType(T.IntegerType())),
                      T.StructField("_further", T.ArrayType(T.IntegerType()))]))
    placed = (facts.join(F.broadcast(profiles), g, "left").select("*", *zs)
              .withColumn("_i", _nearest(k)).withColumn("_pos", F.get("_first", F.col("_i"))))
    if any(any(further) for _, _, further in fitted.values()):
        turn = F.row_number().over(Window.partitionBy(*g, "_i").orderBy(id_col))
        single = (placed.where(F.get("_further", F.col("_i")) > 0)
                  .select(*g, id_col, "_i", F.get("_further", F.col("_i")).alias("_most"))
                  .withColumn("_turn", turn).where(F.col("_turn") < k)
                  .where(F.col("_turn") <= F.col("_most")).select(*g, id_col, "_turn"))
        placed = (placed.join(single, [*g, id_col], "left")
                  .withColumn("_pos", F.col("_pos") + F.coalesce("_turn", F.lit(0))))
    alone = F.coalesce(F.col("_n"), F.lit(0)) < 2
    cluster = (F.when(alone, F.lit(0)).when(F.col("_pos").isNull(), F.lit(-1))
               .otherwise(F.col("_pos") - 1)).cast("int")
    profile = (F.when(alone, F.lit(SINGLE_PROFILE)).when(F.col("_pos").isNull(), F.lit(NO_CLUSTER))
               .otherwise(profile_label(F.col("_pos"))))
    return placed.select(*facts.columns, cluster.alias("cluster"), profile.alias("cluster_profile"))


PROFILE_COUNTS = T.StructType([
    *[T.StructField(c, T.IntegerType()) for c in (*VINTAGE, "k", "cluster")], T.StructField("members", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in (*Z_COLUMNS, "cost")]])


def choose_profile_count(latest: DataFrame, largest: int = 8, starts: int = DEFAULT_STARTS,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """How well 1 to ``largest`` profiles fit each vintage: every group's size and mean z-scores, and the total cost.

    All numbers of profiles and all their starts advance in the same passes
    over the places. Groups are numbered from the poorest. Where fewer places
    differ than there are groups, equal places are spread over several.
    """
    stats, _, points = _points(latest, list(VINTAGE), "state_id")
    sizes = {key: np.repeat(np.arange(1, min(largest, r["_n"]) + 1), starts) for key, r in enumerate(stats)}
    rows = []
    if sizes:
        for key, found in fit_starts(points, sizes, seed).items():
            for k in range(1, sizes[key].max() + 1):
                best = min(np.flatnonzero(sizes[key] == k), key=lambda start: found[2][start])
                groups = sorted(_clusters_of(found, best), key=lambda c: c[0][DIMS - 1])
                while len(groups) < k:      # only equal places are left in each group
                    i = next(i for i, (_, n) in enumerate(groups) if n > 1)
                    centre, n = groups[i]
                    groups[i:i + 1] = [(centre, 1), (centre, n - 1)]
                rows += [(stats[key][VINTAGE[0]], stats[key][VINTAGE[1]], int(k), i, n, *centre, float(found[2][best]))
                         for i, (centre, n) in enumerate(groups)]
    return latest.sparkSession.createDataFrame(rows, PROFILE_COUNTS)


def cluster_places(ranked_latest: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Rank and profile of every current fact, clustered per vintage."""
    out = assign_profiles(ranked_latest, VINTAGE, "state_id", k)
    return out.select("state_id", *VINTAGE, "gdp_per_capita_rank", "cluster", "cluster_profile")


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Per vintage and cluster: member count and unweighted mean GDP per capita (cluster -1 left out)."""
    label = F.when(F.col("cluster_profile") == SINGLE_PROFILE, F.lit(SINGLE_PROFILE)) \
        .otherwise(profile_label(F.col("cluster") + 1))
    return (clustered.where(F.col("cluster") >= 0)
            .groupBy(*VINTAGE, "cluster")
            .agg(F.count(F.lit(1)).alias("state_count"),
                 F.avg("gdp_per_capita").alias("avg_gdp_per_capita"),
                 F.max(label).alias("cluster_profile"))
            .select(*VINTAGE, "cluster", "cluster_profile", "state_count", "avg_gdp_per_capita"))
