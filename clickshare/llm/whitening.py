"""Whitening of embeddings: uncorrelated components of equal variance.

The entries are rounded down to multiples of ``1 / SCALE`` and every distinct
vector counts once, so copies have no weight and reruns agree.  One pass over the
distinct vectors gives their number and mean, a second the covariance of the
centred vectors, added up across partitions.  The driver then works on a table as
wide as a vector: Householder reflections make it tridiagonal, bisection on Sturm
counts finds the leading eigenvalues, and inverse iteration finds their vectors,
kept at right angles to each other where eigenvalues crowd.  Every vector is
projected on these components in one more pass.

Odd input: vectors that are NULL or empty, have an entry that is NULL, not finite or
beyond ``REACH``, or differ in length from the longest ones left are left out.
Directions without variance have no component, so a table of equal vectors gives
no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshare.llm.array_sums import array_sum
from clickshare.session import new_work_dir

SCALE = 256
REACH = 1 << 22
COMPONENTS = 4
FLAT = 1e-12    # variances below this part of the total are rounding
CROWDED = 1e-3  # eigenvalues closer than this part of the largest share a cluster


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the product ``q`` of reflections with ``q.T @ matrix @ q`` tridiagonal."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for i in range(len(a) - 2):
        mirror = a[i + 1:, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[i + 1:] -= 2 * np.outer(mirror, mirror @ a[i + 1:])
        a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ mirror, mirror)
        q[:, i + 1:] -= 2 * np.outer(q[:, i + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def smaller_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value: the negative pivots."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = np.zeros(len(at), dtype=int), np.ones(len(at))
    for i, entry in enumerate(diagonal):
        pivot = entry - at - (beside[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each halved in until its bounds are neighbouring numbers."""
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    wanted = len(diagonal) - 1 - np.arange(k)
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = smaller_eigenvalues(diagonal, beside, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_tridiagonal(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a symmetric tridiagonal system by elimination with row exchange; pivots are at least ``least``."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # pivot and the two entries after it
    rows[:, 0] = diagonal
    rows[:-1, 1] = beside
    x = right.copy()
    for i in range(n - 1):
        below = np.array([beside[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(rows[i, 0]) < least:
            rows[i, 0] = least
        factor = below[0] / rows[i, 0]
        rows[i + 1, :2] = below[1:] - factor * rows[i, 1:]
        x[i + 1] -= factor * x[i]
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - rows[i, 1: n - i] @ x[i + 1: i + 3]) / rows[i, 0]
    return x


def tridiagonal_vectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, one per line, by inverse iteration; those of crowded eigenvalues are kept orthogonal."""
    size = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    least, start = np.finfo(float).eps * size, np.random.default_rng(5)
    out = np.zeros((len(values), len(diagonal)))
    for i, value in enumerate(values):
        first = i
        while first and values[first - 1] - values[first] < CROWDED * size:
            first -= 1
        x = start.standard_normal(len(diagonal))
        for _ in range(6):
            x = solve_tridiagonal(diagonal - value, beside, x / np.linalg.norm(x), least)
            for _ in range(2):  # once more, for what rounding left
                x -= out[first: i].T @ (out[first: i] @ x)
                x /= np.linalg.norm(x)
        out[i] = x
    return out


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, at most ``k`` and falling, and their unit vectors by line."""
    total = np.trace(matrix)
    if not total > 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, beside, q = tridiagonal(matrix / total)
    values = leading_eigenvalues(diagonal, beside, min(k, len(matrix)))
    values = values[values > FLAT]
    return values * total, tridiagonal_vectors(diagonal, beside, values) @ q.T


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with sums ``sums``; ``directions`` turns a centred vector into whitened components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    total_variance: float
    directions: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        middle = self.sums // self.n  # whole numbers first, so that no digit is lost
        return (x - middle) - (self.sums - middle * self.n) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return np.einsum("ij,kj->ik", self.centred(x), self.directions)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """``sum((n * x - sums) ** 2)`` of each vector, None where it does not fit a long."""
        step = x * self.n - self.sums
        largest = int(np.abs(step).max(initial=0))
        if largest ** 2 * x.shape[1] < 1 << 63:
            return np.einsum("ij,ij->i", step, step).tolist()
        exact = [sum(entry * entry for entry in line) for line in step.tolist()]
        return [value if value < 1 << 63 else None for value in exact]


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``x``, the usable vectors as little-endian 32-bit integers ``floor(SCALE * entry)``."""
    within = F.forall("vector", lambda entry: F.abs(entry) < REACH)
    usable = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
              .where((F.size("vector") > 0) & within))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = np.floor(SCALE * batch.column(1).flatten().cast(pa.float64()).to_numpy()).astype("<i4")
            ends = 4 * np.concatenate([[0], np.cumsum(batch.column(1).value_lengths().to_numpy())])
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(entries)])
            yield pa.RecordBatch.from_arrays([batch.column(0), packed.cast(pa.binary())], names=["id", "x"])

    return usable.mapInArrow(pack, "id long, x binary")


def _lines(batch: pa.RecordBatch) -> np.ndarray:
    """The integer vectors of a batch, all of one length, one per line."""
    column = batch.column("x")
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64).reshape(len(column), -1)


def _summed(distinct: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
    """Add up ``measure``, an array of fixed size, over all distinct vectors."""
    return array_sum(distinct, lambda batch: measure(_lines(batch)), kind)


def fit_whitening(distinct: DataFrame, k: int = COMPONENTS) -> Whitening | None:
    """Fit on ``x`` of :func:`integer_vectors`, distinct and of one length; None without vectors."""
    counted = _summed(distinct, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), np.int64)
    if not len(counted):
        return None
    n, sums = int(counted[0]), counted[1:]
    centre = Whitening(n, sums, np.zeros(0), 0.0, np.zeros((0, len(sums))))
    covariance = _summed(distinct, lambda x: np.einsum("ij,ik->jk", *[centre.centred(x)] * 2).ravel()) / n
    covariance = covariance.reshape(len(sums), -1)
    variances, components = leading_components((covariance + covariance.T) / 2, k)
    return Whitening(n, sums, variances, float(np.trace(covariance)), components / np.sqrt(variances)[:, None])


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened fit vectors and the identity, as measured."""
    k = len(model.variances)
    if not k:
        return 0.0
    mean = _summed(distinct, lambda x: model.project(x).sum(axis=0)) / model.n

    def spread(x: np.ndarray) -> np.ndarray:
        z = model.project(x) - mean
        return np.einsum("ij,ik->jk", z, z).ravel()

    return float(np.abs(_summed(distinct, spread).reshape(k, k) / model.n - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``component`` (from 1), ``deviation`` and ``whitened`` value of vectors from :func:`integer_vectors`."""
    k = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                x = _lines(batch)
                line = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(line)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(model.deviation(x), pa.int64()).take(pa.array(line)), pa.array(model.project(x).ravel())],
                    names=["id", "component", "deviation", "whitened"])

    return vectors.mapInArrow(project, "id long, component int, deviation long, whitened double")


def whiten_vectors(vectors: DataFrame, id_column: str, vector_column: str,
                   k: int = COMPONENTS) -> tuple[DataFrame, DataFrame, Whitening | None]:
    """The whitened vectors, the distinct vectors that the model was fitted on, and the model."""
    spark = vectors.sparkSession
    packed = integer_vectors(vectors, id_column, vector_column)
    path = f"{new_work_dir(spark, 'whitening')}/distinct"
    packed.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    longest = distinct.agg(F.max(F.length("x"))).first()[0] or 0
    of_length = F.length("x") == longest
    distinct = distinct.where(of_length)
    model = fit_whitening(distinct, k)
    if model is None:
        empty = "id long, component int, deviation long, whitened double"
        return spark.createDataFrame([], empty), distinct, None
    return whiten(packed.where(of_length), model), distinct, model


def whitened_embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings on their four leading whitened components, with how well the whitening holds."""
    whitened, distinct, model = whiten_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    explained = [float(v / model.total_variance) for v in model.variances] if model else []
    error = identity_error(distinct, model) if model else 0.0
    share = F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("component") - 1)
    return whitened.select(
        F.col("id").alias("vec_id"), "component", F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
        "whitened", share.alias("explained"), F.lit(error).alias("identity_error"))
