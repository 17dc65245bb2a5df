"""Whitening of embeddings: rotate and scale vectors so that their leading components are uncorrelated with variance one.

The covariance is summed over the cluster, exactly: vectors are cut to whole
steps of a grid, and whole numbers are centred before they are multiplied.
Its leading eigenvalues are found by slicing the spectrum.  The pivots of the
LDL' factorisation of ``covariance - shift`` tell how many eigenvalues lie
above a shift, so halving an interval isolates the k-th largest; Rayleigh
quotient iteration then converges on it, and two more counts certify that it
is the k-th.  Only matrices as wide as a vector reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscrub.session import work_dir

STEPS_PER_UNIT = 64
ORIGIN = 1_000_000
COMPONENTS = 16
# Whole numbers up to here stay exact in double precision.
LARGEST_STEP = 2.0**53
# Eigenvalues below this share of the largest are rounding errors of a flat direction.
FLAT = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted rotation: ``axes`` holds one unit eigenvector a column, ``variances`` their eigenvalues, largest first."""

    vectors: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _steps(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A list column in whole grid steps, without the origin: all entries, where each row's begin, and the length of each row.

    Rows that cannot be used get length 0: their vector is null or empty, or
    holds null, infinite or NaN entries or entries too large for exact sums.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = np.floor(STEPS_PER_UNIT * column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)) + 0.0
    starts = np.cumsum(sizes) - sizes
    usable = np.concatenate([[0], np.cumsum(np.abs(entries) < LARGEST_STEP)])
    return entries, starts, np.where(usable[starts + sizes] - usable[starts] == sizes, sizes, 0)


def _distinct_steps(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Every distinct vector once, as the bytes of its grid steps, with its length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, starts, sizes = _steps(batch.column(0))
            rows = np.flatnonzero(sizes)
            steps = [entries[s : s + size].tobytes() for s, size in zip(starts[rows], sizes[rows])]
            yield pa.record_batch({"width": pa.array(sizes[rows], pa.int32()), "steps": pa.array(steps, pa.binary())})

    return vectors.select(vector_col).mapInArrow(cut, "width int, steps binary").distinct()


def _sum_arrays(steps: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up ``measure(block of vectors)``, a flat array, over all vectors; each task sends one sum a place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                block = np.frombuffer(b"".join(batch.column("steps").to_pylist()), np.float64).reshape(-1, width)
                total = total + measure(block)
        if not np.isscalar(total):
            yield pa.record_batch({"place": pa.array(np.arange(len(total)), pa.int32()), "value": pa.array(total)})

    rows = steps.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([value for _, value in sorted(rows)])


def _products(block: np.ndarray) -> np.ndarray:
    return (block.T @ block).ravel()


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``matrix`` (Householder)."""
    a = matrix.astype(np.float64).copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        mirror[0] += np.copysign(length, mirror[0])
        if (size := np.linalg.norm(mirror)) == 0.0:
            continue
        mirror /= size
        a[k + 1 :, k:] -= 2.0 * np.outer(mirror, mirror @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2.0 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the LDL' factorisation of ``matrix - shift``."""
    tiny = np.finfo(np.float64).tiny ** 0.5
    above, pivot = 0, 1.0
    for i, entry in enumerate(diagonal.tolist()):
        pivot = entry - shift - (off[i - 1] ** 2 / pivot if i else 0.0)
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0.0
    return above


def _rayleigh(matrix: np.ndarray, shift: float, start: np.ndarray, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept at right angles to the eigenvectors already ``found``."""
    scale = np.abs(matrix).sum(axis=1).max()
    vector, value = start, shift
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        if step:  # the first solve only turns the start towards the wanted vector
            value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) < 4e-16 * len(matrix) * scale:
                break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Fewer come back when the matrix has fewer that are not zero.  Of equal
    eigenvalues, any eigenvectors at right angles to each other are returned.
    The largest entry of each vector is positive.
    """
    diagonal, off = tridiagonal(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * (1 + 1e-12)
    starts = np.random.default_rng(7)
    values: list[float] = []
    vectors = np.zeros((len(matrix), 0))
    floor = bound * FLAT
    for k in range(1, min(count, len(matrix)) + 1):
        if bound == 0.0 or count_above(diagonal, off, floor) < k:
            break
        low, high = floor, bound
        while True:
            alone = count_above(diagonal, off, low) == k and count_above(diagonal, off, high) == k - 1
            narrow = high - low <= 1e-14 * bound
            if alone or narrow:
                value, vector = _rayleigh(matrix, (low + high) / 2, starts.standard_normal(len(matrix)), vectors)
                slack = max(1e-13 * bound, (high - low) * 1e-6)
                certain = count_above(diagonal, off, value - slack) >= k > count_above(diagonal, off, value + slack)
                if narrow or (certain and low - slack <= value <= high + slack):
                    break
            middle = (low + high) / 2
            if count_above(diagonal, off, middle) >= k:
                low = middle
            else:
                high = middle
        values.append(float(value))
        vectors = np.column_stack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return np.array(values), vectors


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit on every distinct vector once; None when no vector is usable.

    Of vectors of several lengths, those of the most frequent length count (of
    equally frequent ones, the longest).  Directions in which the vectors do
    not vary give no component.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "distinct_vectors")
    _distinct_steps(vectors, vector_col).write.parquet(path)
    steps = spark.read.parquet(path)
    sizes = steps.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).head(1)
    if not sizes:
        return None
    width, n = sizes[0]
    steps = steps.where(F.col("width") == width)
    sums = _sum_arrays(steps, width, lambda block: block.sum(axis=0))
    centre = np.round(sums / n)
    rest = sums / n - centre
    products = _sum_arrays(steps, width, lambda block: _products(block - centre)).reshape(width, width)
    covariance = products / n - np.outer(rest, rest)
    variances, axes = leading_eigenpairs(covariance, components)
    error = 0.0
    if len(variances):
        scaled = axes / np.sqrt(variances)
        whitened = _sum_arrays(steps, width, lambda block: _products((block - sums / n) @ scaled)) / n
        error = float(np.abs(whitened - np.eye(len(variances)).ravel()).max())
    return Whitening(n, sums, axes, variances, float(np.trace(covariance)), error)


WHITENED = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector and component: its whitened coordinate, and how far the vector lies from the mean.

    Rows whose vector cannot be used (see :func:`fit`) are left out; repeated
    rows come back repeated.  ``deviation`` is the squared distance from the
    mean in grid steps, times n squared; null when that passes a 64-bit number.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, count = model.vectors, len(model.variances)
        scaled = model.axes / np.sqrt(model.variances)
        totals = model.sums.astype(np.int64)
        for batch in batches:
            entries, starts, sizes = _steps(batch.column(1))
            rows = np.flatnonzero(sizes == len(model.sums))
            steps = entries[starts[rows][:, None] + np.arange(len(model.sums))]
            apart = n * steps.astype(np.int64) - totals
            far = ((n * steps - model.sums) ** 2).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
            yield pa.record_batch(
                {
                    id_col: batch.column(0).take(pa.array(np.repeat(rows, count))),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    "n": pa.array(np.full(len(rows) * count, n, np.int64)),
                    "deviation": pa.array(np.repeat((apart**2).sum(axis=1), count), mask=np.repeat(far, count)),
                    "whitened": pa.array(((steps - model.sums / n) @ scaled).ravel()),
                    "explained": pa.array(np.tile(model.variances / model.total_variance, len(rows))),
                    "identity_error": pa.array(np.full(len(rows) * count, model.identity_error)),
                }
            )

    schema = f"`{id_col}` {id_type}, {WHITENED}"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.select(id_col, vector_col).mapInArrow(project, schema)
