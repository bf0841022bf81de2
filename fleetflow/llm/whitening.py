"""Whitening of embeddings by shifted Cholesky QR.

The centred rows are factored as ``Q R`` without moving them.  A pass over the
table sums their Gram matrix; its Cholesky factor is one more part of ``R``, and
the next pass solves the rows for the parts so far.  A small shift keeps the
factor defined where dimensions depend on each other, and further passes make
up for it until the columns of ``Q`` are orthonormal.  The singular values and
vectors of ``R`` are those of the whole table, so nothing larger than a matrix
over the dimensions leaves the workers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm.storage import documents, typed
from fleetflow.llm.vectors import matrix, usable

SCALE, OFFSET = 64, 1_000_000  # an entry c counts as the whole number floor(64 c) + 1,000,000
LARGEST = 1 << 40              # and as this at most, so that sums of whole numbers stay exact
SHIFT = 1e-13                  # added to the Gram matrix, as a share of its trace
ORTHONORMAL = 1e-9             # deviation of Q's columns that ends the passes
LEAST_VARIANCE = 1e-13         # of the largest one; below it a component is constant but for rounding
LONG = (1 << 63) - 1


def _numbers(column: pa.Array, length: int) -> np.ndarray:
    return np.clip(np.floor(SCALE * matrix(column, length)) + OFFSET, -LARGEST, LARGEST).astype(np.int64)


class Centre(NamedTuple):
    """Row count and exact sum of each dimension."""
    n: int
    sums: list[int]

    def less_mean(self, numbers: np.ndarray) -> np.ndarray:
        """Rows less the mean; its whole part goes first, so that no digits are lost to its size."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], np.int64).T
        return (numbers - whole) - rest / self.n

    def deviations(self, numbers: np.ndarray) -> np.ndarray:
        """Sum over dimensions of ``(n x - S)**2``, exact up to the largest long, which stands for more."""
        if self.n * int(np.abs(numbers).max(initial=0)) + max(map(abs, self.sums)) < LONG:
            far = self.n * numbers - np.array(self.sums, np.int64)
            if float(np.abs(far).max(initial=0)) ** 2 * len(self.sums) < LONG / 2:
                return (far * far).sum(axis=1)
        far = self.n * numbers.astype(object) - np.array(self.sums, object)
        return np.minimum((far * far).sum(axis=1), LONG).astype(np.int64)


class Whitening(NamedTuple):
    """Unit components as rows, by falling variance, and each one's share of the total variance."""
    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whitened(self, numbers: np.ndarray) -> np.ndarray:
        return self.centre.less_mean(numbers) @ (self.components / np.sqrt(self.variances)[:, None]).T


def _added(rows: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over the table of the arrays that ``part`` makes of its batches, added up in Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = part(_numbers(batch["embedding"], length)).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    total = F.sum(F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value"))
    return [row[1] for row in rows.select("embedding").mapInArrow(partial, f"place long, value {kind}")
            .groupBy("place").agg(total).orderBy("place").collect()]


def fit(rows: DataFrame, length: int, most: int) -> Whitening | None:
    """The first ``most`` components of usable ``rows``; None without rows."""
    sums = [int(s) for s in _added(rows, length, lambda x: np.append(x.sum(axis=0), len(x)), "long")]
    if not sums or not sums[-1]:
        return None
    centre = Centre(sums[-1], sums[:-1])
    factors: list[np.ndarray] = []

    def gram(numbers: np.ndarray) -> np.ndarray:
        q = centre.less_mean(numbers)
        for factor in factors:
            q = np.linalg.solve(factor.T, q.T).T
        return q.T @ q

    while True:
        products = np.array(_added(rows, length, gram, "double")).reshape(length, length)
        strengths, directions = np.linalg.eigh(products)
        # A direction without any variance stays at zero, every other one comes to one.
        if factors and (np.minimum(np.abs(strengths - 1), np.abs(strengths)) < ORTHONORMAL).all() or not products.any():
            break
        factors.append(np.linalg.cholesky(products + SHIFT * np.trace(products) * np.eye(length)).T)
    r = np.sqrt(np.maximum(strengths, 0))[:, None] * directions.T
    for factor in reversed(factors):
        r = r @ factor
    _, spread, components = np.linalg.svd(r)
    variances = spread ** 2 / centre.n
    kept = variances[:most] > LEAST_VARIANCE * variances[0]
    total = variances.sum() or 1.0
    return Whitening(centre, components[:most][kept], variances[:most][kept], variances[:most][kept] / total)


def identity_error(rows: DataFrame, length: int, model: Whitening) -> float:
    """The largest deviation of the whitened rows' covariance from the identity."""
    size = len(model.variances) + 1

    def products(numbers: np.ndarray) -> np.ndarray:
        ahead = np.column_stack([model.whitened(numbers), np.ones(len(numbers))])
        return ahead.T @ ahead

    mean = np.array(_added(rows, length, products, "double")).reshape(size, size) / model.centre.n
    covariance = mean[:-1, :-1] - np.outer(mean[-1, :-1], mean[-1, :-1])
    return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """Project each of ``vectors`` (``vec_id``, ``embedding``) on the first ``most``
    components of all of them, each scaled to variance one.

    An entry ``c`` counts as the whole number ``floor(64 c) + 1000000``.  Returns per
    row ``vec_id``, ``n`` (rows fitted), ``deviation`` (sum over dimensions of
    ``(n x - S)**2``, where ``S`` is the dimension's sum), ``whitened`` and
    ``explained`` (arrays over components; a share of the total variance) and
    ``identity_error``, which tells how far the whitened rows are from
    uncorrelated.

    Vectors that are null or empty, hold a null or non-finite entry or differ
    from the usual length take no part; repeated rows each count.  Components
    without variance are left out, so equal rows or a single one have none.
    """
    rows, length = usable(vectors.select("vec_id", "embedding"))
    kind = f"vec_id {typed(vectors, 'vec_id')}, n long, deviation long, whitened array<double>, explained array<double>, " \
           "identity_error double"
    model = fit(rows, length, most) if length else None
    if model is None:
        return vectors.sparkSession.createDataFrame([], kind)
    error = identity_error(rows, length, model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch["embedding"], length)
            values = model.whitened(numbers)
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(model.centre.deviations(numbers)),
                                              pa.ListArray.from_arrays(ends, pa.array(values.ravel()))],
                                             names=["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(project, f"vec_id {typed(vectors, 'vec_id')}, deviation long, whitened array<double>").select(
        "vec_id", F.lit(model.centre.n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(model.explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored vectors on their first 32 components, a row for each entry."""
    return whiten(documents(spark, tables_dir, "embeddings")).select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "entry")
    ).select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "entry.whitened", "entry.explained",
             "identity_error")
