"""Rows of stored vectors that can be computed with."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The rows whose ``embedding`` is neither null nor empty and holds only
    finite numbers, and the length that most of them have (0 without any; the
    smallest of equally frequent ones).  Rows of another length are left out."""
    rows = vectors.where("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) "
                         "AND abs(x) < double('Infinity'))")
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else 0
    return rows.where(F.size("embedding") == length), length


def matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    """A column of vectors as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)
