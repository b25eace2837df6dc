"""Whitening of embeddings: directions of the largest variance, each scaled to variance one.

Vectors are first put on a grid of 1/64, which makes sums and distances from the mean exact.  The
covariance is taken over the distinct grid vectors, so repeated rows do not weigh more.  Tasks
centre their vectors before multiplying them, and Spark adds up the products of all tasks: one
number for each pair of dimensions.  That matrix, whose size depends on the vectors' length
alone, is reduced to a tridiagonal one by Householder reflections.  Counting signs of its Sturm
sequence brackets the leading eigenvalues, and inverse iteration gives their vectors, which are
kept at right angles where eigenvalues lie close together.  The components go to the tasks, which
project every vector.

A vector is left out if it is null, holds a null or an entry that is not finite (or too large for
the grid), or is of another length than most.  Directions without variance have no component, so
fewer vectors than dimensions give fewer components, and one distinct vector or an empty table gives no rows.
Columns besides the key and the vector are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.session import materialise, ship_package
from vetrina.sources.tables import read_table

#: Grid steps in one unit, and the number added so that grid entries are positive.
STEPS, OFFSET = 64, 1_000_000

#: Entries of this size and beyond have no exact place on the grid.
LARGEST = 2.0 ** 46

#: Eigenvalues closer than this share of the largest are treated as a cluster.
CLOSE = 1e-3

#: A variance below this share of the largest is rounding, not a direction of the data.
LEAST_VARIANCE = 1e-12


def on_grid(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """The vectors that can be used, as their ``key`` and their grid entries ``x``."""
    rows = vectors.select(F.col(key).alias("key"), F.transform(vector, lambda c: c.cast("double")).alias("entries"))
    rows = rows.where((F.size("entries") > 0) & F.forall("entries", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))))
    length = rows.agg(F.mode(F.size("entries"), deterministic=True)).first()[0]
    return rows.where(F.size("entries") == F.lit(length)).select(
        "key", F.transform("entries", lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long arrays, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(rows: DataFrame, values: str) -> list:
    """The sum of each position of an array column."""
    sums = rows.select(F.posexplode(values).alias("i", "value")).groupBy("i").agg(F.sum("value").alias("total"))
    return [r["total"] for r in sums.orderBy("i").collect()]


def covariance(rows: DataFrame, count: int, centred: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Covariance (divisor ``count``) of the vectors that ``centred`` makes of a batch of ``rows``."""
    def products(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                values = centred(batch)
                total = total + values.T @ values
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total), dtype="int32"), "row": list(total)})

    parts = rows.mapInArrow(products, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "value"))
    sums = parts.groupBy("i", "j").agg(F.sum("value").alias("total")).orderBy("i", "j").collect()
    size = sums[-1]["i"] + 1
    return np.array([r["total"] for r in sums]).reshape(size, size) / count


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis of an equal tridiagonal matrix, by Householder reflections."""
    left, size = symmetric.copy(), len(symmetric)
    basis = np.eye(size)
    for k in range(size - 2):
        mirror = left[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if not length:
            continue
        mirror /= length
        left[k + 1:] -= 2 * np.outer(mirror, mirror @ left[k + 1:])
        left[:, k + 1:] -= 2 * np.outer(left[:, k + 1:] @ mirror, mirror)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return np.diag(left).copy(), np.diag(left, 1).copy(), basis


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, all halved towards at once.

    The Sturm sequence at a number has as many negative signs as there are eigenvalues below it.
    """
    reach = np.abs(diagonal) + np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    scale = max(reach.max(), np.finfo(float).tiny)
    low, high = np.full(count, -scale), np.full(count, scale * (1 + 1e-12))
    wanted = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= np.finfo(float).eps * scale / 4)):
            return middle
        below, sign = np.zeros(count, dtype=int), np.ones(count)
        for k, entry in enumerate(diagonal):
            sign = entry - middle - (beside[k - 1] ** 2 / sign if k else 0)
            sign = np.where(np.abs(sign) < np.finfo(float).tiny / np.finfo(float).eps, -np.finfo(float).eps * scale, sign)
            below += sign < 0
        low, high = np.where(below <= wanted, middle, low), np.where(below > wanted, middle, high)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of a tridiagonal matrix for falling eigenvalues, by inverse iteration."""
    whole = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale, found = np.abs(values).max(), np.zeros((len(diagonal), len(values)))
    for k, value in enumerate(values):
        cluster = found[:, [j for j in range(k) if values[j] - value <= CLOSE * scale]]
        # A shift just beside the eigenvalue keeps the system solvable; equal eigenvalues get different ones.
        shifted = whole - (value - (k + 1) * np.finfo(float).eps * scale) * np.eye(len(diagonal))
        vector = np.random.default_rng(k).standard_normal(len(diagonal))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= cluster @ (cluster.T @ vector)
        found[:, k] = vector / np.linalg.norm(vector)
    return found


def components(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvalues of a covariance matrix and their unit vectors (columns)."""
    diagonal, beside, basis = tridiagonal(symmetric)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    values = values[values > LEAST_VARIANCE * max(values[0], 0)]
    return values, basis @ eigenvectors(diagonal, beside, values) if len(values) else np.zeros((len(basis), 0))


def whiten(vectors: DataFrame, key: str, vector: str, count: int = 16) -> DataFrame:
    """Each usable vector on the ``count`` leading components, scaled to variance one.

    Returns ``key``, ``component`` (from 1), ``n`` (distinct grid vectors), ``deviation`` (n squared
    times the squared distance from the mean, exact; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of the whitened vectors, measured on them, is from the identity).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema[key].dataType.simpleString()
    rows = materialise(on_grid(vectors, key, vector), "grid_vectors")
    distinct = materialise(rows.select("x").distinct(), "distinct_vectors")
    n, values = distinct.count(), np.zeros(0)
    if n:
        sums = np.array(column_sums(distinct, "x"), dtype=np.int64)
        whole, part = sums // n, (sums % n) / n

        def centred(batch: pa.RecordBatch) -> np.ndarray:
            return (matrix(batch.column("x")) - whole) - part

        spread = covariance(distinct, n, centred)
        values, directions = components(spread, count)
    if not len(values):
        return spark.createDataFrame([], f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    projection = directions / np.sqrt(values)

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                apart = n * matrix(batch.column("x")) - sums
                fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.array((apart ** 2).sum(axis=1), mask=~fits), pa.array(list(centred(batch) @ projection))],
                    ["key", "deviation", "scores"])

    fitted = distinct.select(F.lit(None).cast(kind).alias("key"), "x")
    shape = f"key {kind}, deviation bigint, scores array<double>"
    means = np.array(column_sums(fitted.mapInArrow(project, shape), "scores")) / n
    measured = covariance(fitted, n, lambda batch: centred(batch) @ projection - means)
    error = float(np.abs(measured - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(spread)])
    return rows.mapInArrow(project, shape).select("key", "deviation", F.posexplode("scores").alias("place", "whitened")).select(
        F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored embedding on the 16 leading components of all embeddings."""
    return whiten(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
