"""Exact k-means on integer vectors, with distances that need not be measured left out.

Vectors become integers, so distances, ties and centroids are exact and every
run agrees.  Each vector remembers its nearest and second-nearest centroid, an
upper bound of its distance to the first and a lower bound of that to all
others.  When centroids move, the bounds move with them, and a vector is only
looked at again if they cross.  The search then starts from the closer of the two
remembered centroids and goes through that one's neighbours by distance.  It ends
where the triangle inequality leaves no room, and that ball shrinks with every
better centroid found.

Vectors are packed into blocks, dealt out by block number once and kept on the
executors' disks.  A round moves only the bounds, a tenth of the data, and sends
the driver the sums of vectors that changed cluster: one line per centroid.

Odd input: vectors that are NULL, of another length or with entries that are
NULL, not finite or beyond ``REACH`` (their distances would not fit a long) are
left out.  Repeated rows count each.  With fewer vectors than clusters, each is a
centroid.  Without any, the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshare.session import new_work_dir

SCALE = 1024
REACH = 1 << 17
BLOCK_VECTORS = 4096
MARGIN = 1e-9  # far above the rounding of bounds, far below any difference that matters

BLOCK = "block long, ids array<long>, x binary"
STATE = "block long, near binary, second binary, upper binary, lower binary, moves array<array<long>>"


def squared_distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between the lines of two integer tables."""
    step = x.astype(np.int64) - y
    return np.einsum("ij,ij->i", step, step)


class Centroids:
    """Integer centroids with each one's neighbours by distance and how far all have moved."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points
        k = len(points)
        gaps = np.sqrt([squared_distance(points, p) for p in points])
        gaps[np.arange(k), np.arange(k)] = -1
        self.order = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        self.shift = np.sqrt(squared_distance(points, points if before is None else before))
        largest = np.argsort(self.shift)
        self.others_shift = np.full(k, self.shift[largest[-1]])
        self.others_shift[largest[-1]] = self.shift[largest[-2]] if k > 1 else 0


def search(x: np.ndarray, near: np.ndarray, second: np.ndarray, centroids: Centroids) -> list[np.ndarray]:
    """Nearest and second-nearest centroid of each vector and the squared distances to them.

    Starts from any two different centroids; ties go to the smaller number.
    """
    d_near, d_second = (squared_distance(x, centroids.points[c]) for c in (near, second))
    swap = (d_second < d_near) | (d_second == d_near) & (second < near)
    near, second = np.where(swap, second, near), np.where(swap, near, second)
    d_near, d_second = np.minimum(d_near, d_second), np.maximum(d_near, d_second)
    home, from_home = near.copy(), np.sqrt(d_near)
    left = np.arange(len(x))
    for place in range(len(centroids.points) - 1):
        ball = (from_home[left] + np.sqrt(d_second[left])) * (1 + MARGIN)
        left = left[centroids.gaps[home[left], place] <= ball]
        if not len(left):
            break
        found = centroids.order[home[left], place]
        distance = squared_distance(x[left], centroids.points[found])
        first = (distance < d_near[left]) | (distance == d_near[left]) & (found < near[left])
        next_best = ~first & ((distance < d_second[left]) | (distance == d_second[left]) & (found < second[left]))
        at = left[first]
        second[at], d_second[at] = near[at], d_near[at]
        near[at], d_near[at] = found[first], distance[first]
        second[left[next_best]], d_second[left[next_best]] = found[next_best], distance[next_best]
    return [near, second, d_near, d_second]


def reassign(x: np.ndarray, state: list[np.ndarray] | None, centroids: Centroids) -> list[np.ndarray]:
    """The state of each vector (nearest, second, upper and lower bound) after centroids moved."""
    if len(centroids.points) == 1:
        return [np.zeros(len(x), np.int32), np.zeros(len(x), np.int32), np.zeros(len(x)), np.full(len(x), np.inf)]
    if state is None:
        near = np.zeros(len(x), np.int32)
        near, second, d_near, d_second = search(x, near, near + 1, centroids)
        return [near, second, np.sqrt(d_near), np.sqrt(d_second)]
    near, second, upper, lower = (a.copy() for a in state)
    upper += centroids.shift[near]
    lower -= centroids.others_shift[near]

    def crossing(at: np.ndarray) -> np.ndarray:
        room = np.maximum(lower[at], centroids.gaps[near[at], 0] / 2)
        return at[upper[at] * (1 + MARGIN) + MARGIN >= room]

    at = crossing(np.arange(len(x)))
    upper[at] = np.sqrt(squared_distance(x[at], centroids.points[near[at]]))
    at = crossing(at)
    near[at], second[at], d_near, d_second = search(x[at], near[at], second[at], centroids)
    upper[at], lower[at] = np.sqrt(d_near), np.sqrt(d_second)
    return [near, second, upper, lower]


def _moves(x: np.ndarray, before: np.ndarray | None, after: np.ndarray, k: int) -> list[list[int]]:
    """Number, change in members and change in the sum of vectors, for each cluster that changed."""
    changed = np.arange(len(x)) if before is None else np.flatnonzero(before != after)
    table = np.zeros((k, x.shape[1] + 1), dtype=np.int64)
    lines = np.insert(x[changed].astype(np.int64), 0, 1, axis=1)
    np.add.at(table, after[changed], lines)
    if before is not None:
        np.subtract.at(table, before[changed], lines)
    touched = np.flatnonzero(table.any(axis=1))
    return np.insert(table[touched], 0, touched, axis=1).tolist()


def _read_state(batch: pa.RecordBatch, row: int) -> list[np.ndarray] | None:
    if "near" not in batch.schema.names:
        return None
    kinds = {"near": np.int32, "second": np.int32, "upper": np.float64, "lower": np.float64}
    return [np.frombuffer(batch.column(name)[row].as_py(), kind) for name, kind in kinds.items()]


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch, row, np.frombuffer(batch.column("x")[row].as_py(), np.int32).reshape(-1, dims)


def _assign(centroids: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """New state of each block, with what changed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, x in _blocks(batches, centroids.points.shape[1]):
            old = _read_state(batch, row)
            new = reassign(x, old, centroids)
            near, second, upper, lower = new
            packed = [near.astype(np.int32), second.astype(np.int32), upper, lower]
            moves = _moves(x, old and old[0], near, len(centroids.points))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block")[row: row + 1], *(pa.array([a.tobytes()], pa.binary()) for a in packed),
                 pa.array([moves], pa.list_(pa.list_(pa.int64())))],
                names=["block", "near", "second", "upper", "lower", "moves"])

    return run


def _label(centroids: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Id, cluster and squared distance of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, x in _blocks(batches, centroids.points.shape[1]):
            near = reassign(x, _read_state(batch, row), centroids)[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids")[row].values, pa.array(near, pa.int32()),
                 pa.array(squared_distance(x, centroids.points[near]))], names=["id", "cluster", "distance"])

    return run


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, dims: int) -> DataFrame:
    """``id`` and ``vector`` of the vectors with ``dims`` finite entries below ``REACH``."""
    within = F.forall("vector", lambda entry: F.abs(entry) < REACH)
    return (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
            .where((F.size("vector") == dims) & within))


def vector_blocks(usable: DataFrame, dims: int) -> DataFrame:
    """The vectors as integers, ``floor(SCALE * entry)``, packed into numbered blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column(1).flatten().cast(pa.float64()).to_numpy()
            x = np.floor(SCALE * entries).astype(np.int32).reshape(-1, dims)
            for first in range(0, len(x), BLOCK_VECTORS):
                ids = batch.column(0)[first: first + BLOCK_VECTORS]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pc.fill_null(ids, None)),
                     pa.array([x[first: first + BLOCK_VECTORS].tobytes()], pa.binary())], names=["ids", "x"])

    return usable.mapInArrow(pack, "ids array<long>, x binary").select(
        F.monotonically_increasing_id().alias("block"), "ids", "x")


def _starting_points(usable: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest hash of seed and id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    rows = usable.orderBy(F.sha2(name, 256), "vector").limit(k).collect()
    return np.floor(SCALE * np.array([row.vector for row in rows], dtype=np.float64)).astype(np.int64)


def cluster_vectors(vectors: DataFrame, id_column: str, vector_column: str, dims: int, k: int = 8, rounds: int = 10,
                    seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and squared ``distance`` of each usable vector, and the integer centroids."""
    spark = vectors.sparkSession
    work = new_work_dir(spark, "clusters")
    usable = usable_vectors(vectors, id_column, vector_column, dims)
    points = _starting_points(usable, k, seed)
    if not len(points):
        return spark.createDataFrame([], "id long, cluster int, distance long"), points
    # a fixed number of partitions, so that each round's join finds the blocks in place
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = vector_blocks(usable, dims).repartition(parts, "block").persist(StorageLevel.DISK_ONLY)
    centroids, with_state = Centroids(points), blocks
    members, sums = np.zeros(len(points), dtype=np.int64), np.zeros_like(points)
    for number in range(rounds):
        path = f"{work}/round={number}"
        with_state.mapInArrow(_assign(centroids), STATE).write.parquet(path)
        state = spark.read.parquet(path)
        change = (state.select(F.explode("moves").alias("move"))
                  .select(F.col("move")[0].alias("cluster"), F.posexplode("move").alias("place", "change"))
                  .where("place > 0").groupBy("cluster", "place").agg(F.sum("change")).collect())  # k * (dims + 1) rows
        for cluster, place, value in change:
            if place == 1:
                members[cluster] += value
            else:
                sums[cluster, place - 2] += value
        moved = np.where(members[:, None] > 0, sums // np.maximum(members, 1)[:, None], centroids.points)
        centroids = Centroids(moved, centroids.points)
        with_state = blocks.join(state.drop("moves").hint("shuffle_hash"), "block")
    with_state.mapInArrow(_label(centroids), "id long, cluster int, distance long").write.parquet(f"{work}/labels")
    blocks.unpersist()
    return spark.read.parquet(f"{work}/labels"), centroids.points


def vector_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings: each vector's cluster and distance, with each cluster's spread."""
    labels, points = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding", 64)
    spread = dict(labels.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    lines = [(number, spread.get(number), sum(spread.values()), sha256(",".join(map(str, point.tolist())).encode()).hexdigest())
             for number, point in enumerate(points)]
    clusters = spark.createDataFrame(lines, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labels.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
