"""Whitens embeddings: centred, uncorrelated components of unit variance.

Mean and covariance are summed per task over blocks of vectors and then over all
tasks; vectors are centred on the exact mean before they are multiplied, so large
offsets cost no precision. Only the covariance, one entry per pair of dimensions,
reaches the driver. There, Householder reflections turn it into a tridiagonal
matrix, bisection on Sturm counts finds its largest eigenvalues, and inverse
iteration their eigenvectors; eigenvectors of close eigenvalues are kept
orthogonal to each other. The components go out to every task, which project
their own vectors.

Entries are whole numbers, floor(scale * x) + offset, so the number of vectors,
their sums and their squared deviations are exact.

Defined results for odd rows: a vector that is null, empty or holds a null or
non-finite entry takes no part, nor does one whose length isn't the commonest one
(of several, the smallest); repeated rows and rows without an id are rows of their
own. Directions in which the vectors don't vary have no unit variance and give no
component, so a single vector, equal vectors and an empty table give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.llm.ball_tree import usable

COMPONENTS = 32
BLOCK_ROWS = 4096
# A direction counts as constant when its share of the variance is below this, times the dimensions.
LEAST_SHARE = 1e-14
# Eigenvalues closer than this share of the largest one have their eigenvectors kept orthogonal.
CLOSE_SHARE = 1e-3


@dataclass(frozen=True)
class Moments:
    """The number of vectors and their exact sums per dimension."""

    n: int
    sums: np.ndarray

    def deviations(self, whole: np.ndarray) -> np.ndarray:
        """n times each entry's distance from the mean, exact."""
        return whole * self.n - self.sums


def whole_entries(vectors: pa.Array, scale: int, offset: int) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(vectors), -1) + offset


def blocks_of(batches: Iterator[pa.RecordBatch], scale: int, offset: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            yield part, whole_entries(part.column("vector"), scale, offset)


def measure(vectors: DataFrame, dims: int, scale: int, offset: int) -> Moments:
    """Count and sums of all vectors; every task sends one row per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(dims, dtype=np.int64)
        for _, whole in blocks_of(batches, scale, offset):
            n, sums = n + len(whole), sums + whole.sum(axis=0)
        yield pa.record_batch({"dim": pa.array(range(dims), pa.int32()), "n": pa.array([n] * dims), "total": pa.array(sums)})

    rows = vectors.mapInArrow(add, "dim int, n long, total long").groupBy("dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = rows.orderBy("dim").collect()
    return Moments(found[0]["n"], np.array([r["total"] for r in found], dtype=np.int64))


def covariance(vectors: DataFrame, size: int, scale: int, offset: int, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Covariance, with divisor n, of what `centred` makes of the vectors; every task sends one row per pair."""
    i, j = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for _, whole in blocks_of(batches, scale, offset):
            block = centred(whole)
            products += block.T @ block
        yield pa.record_batch({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "product": pa.array(products[i, j])})

    summed = vectors.mapInArrow(multiply, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
    rows = summed.toArrow()
    i, j = rows.column("i").to_numpy(), rows.column("j").to_numpy()
    whole = np.zeros((size, size))
    whole[i, j] = whole[j, i] = rows.column("product").to_numpy() / n
    return whole


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a symmetric matrix: diagonal, off-diagonal and the rotation back."""
    a, back = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        back[:, k + 1 :] -= 2 * np.outer(back[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), back


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest `count` eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    reach = np.concatenate([[0], np.abs(beside)]) + np.concatenate([np.abs(beside), [0]])
    low = np.full(count, np.min(diagonal - reach))
    high = np.full(count, np.max(diagonal + reach))
    tiny = np.finfo(float).eps * max(np.max(np.abs(diagonal) + reach), np.finfo(float).tiny)
    squares = np.concatenate([[0], beside**2])
    wanted = np.arange(1, count + 1)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= tiny)):
            return middle
        # The number of positive pivots is the number of eigenvalues above the middle.
        above, pivot = np.zeros(count, dtype=int), np.ones(count)
        for d, square in zip(diagonal, squares):
            pivot = d - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny * np.finfo(float).eps, -tiny * np.finfo(float).eps, pivot)
            above += pivot > 0
        low, high = np.where(above >= wanted, middle, low), np.where(above >= wanted, high, middle)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one column per eigenvalue, by inverse iteration."""
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    largest = np.max(np.abs(values))
    found = np.zeros((len(diagonal), len(values)))
    random = np.random.default_rng(0)
    first_close = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE_SHARE * largest:
            first_close = k
        # A shift a little off the eigenvalue keeps the system solvable; equal eigenvalues get different ones.
        shifted = matrix - (value + (1 + k - first_close) * 4 * np.finfo(float).eps * largest) * np.eye(len(diagonal))
        vector = random.standard_normal(len(diagonal))
        close = found[:, first_close:k]
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= close @ (close.T @ vector)
                vector /= np.linalg.norm(vector)
        found[:, k] = vector
    return found


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    The entry of largest size in each eigenvector is positive. Directions without variance are left out.
    """
    trace = np.trace(matrix)
    if not trace > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside, back = tridiagonal(matrix / trace)
    values = leading_eigenvalues(diagonal, beside, min(count, len(matrix)))
    values = values[values > LEAST_SHARE * len(matrix)]
    vectors = back @ eigenvectors(diagonal, beside, values)
    signs = np.sign(vectors[np.argmax(np.abs(vectors), axis=0), np.arange(len(values))])
    return values * trace, vectors * signs


def whitened_components(spark: SparkSession, embeddings: DataFrame, scale: int, offset: int = 0, count: int = COMPONENTS) -> DataFrame:
    """Per row of `embeddings` (vec_id, embedding) and component: its whitened value.

    n is the number of vectors, deviation the exact sum of squares of n times the vector's
    distance from the mean, explained the component's share of all variance, and
    identity_error how far the covariance of the result is from the identity at most.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = embeddings.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    lengths = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    dims = lengths["dims"]
    vectors = vectors.where(F.size("vector") == dims)
    moments = measure(vectors, dims, scale, offset)
    spread = covariance(vectors, dims, scale, offset, lambda whole: moments.deviations(whole) / moments.n, moments.n)
    values, axes = leading_components(spread, count)
    if len(values) == 0:
        return spark.createDataFrame([], schema)
    explained = values / np.trace(spread)
    projection = spark.sparkContext.broadcast(axes / np.sqrt(values))

    def whiten(whole: np.ndarray) -> np.ndarray:
        return moments.deviations(whole) / moments.n @ projection.value

    result = covariance(vectors, len(values), scale, offset, whiten, moments.n)
    error = float(np.max(np.abs(result - np.eye(len(values)))))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, whole in blocks_of(batches, scale, offset):
            rows = np.repeat(np.arange(len(whole)), len(values))
            numbers = np.tile(np.arange(len(values)), len(whole))
            squares = (moments.deviations(whole) ** 2).sum(axis=1)
            yield pa.record_batch(
                {
                    "vec_id": part.column("vec_id").take(pa.array(rows)),
                    "component": pa.array(numbers + 1, pa.int32()),
                    "n": pa.array(np.full(len(rows), moments.n)),
                    "deviation": pa.array(squares[rows]),
                    "whitened": pa.array(whiten(whole).ravel()),
                    "explained": pa.array(explained[numbers]),
                    "identity_error": pa.array(np.full(len(rows), error)),
                }
            )

    return vectors.mapInArrow(project, schema)
