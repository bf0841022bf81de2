"""Bounded filters of document ids, to leave texts where they are.

A join with a growing set of ids would shuffle every text.  A bit per hashed id
tells on the spot which documents cannot be in the set; only the others are
joined.  The filter takes 16 MB at most.  A larger set fills it more densely,
which lets more documents through to the join and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 27


def may_hold(docs: DataFrame, ids: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """A test of ``doc_id`` hashes (``xxhash64``) against the ids in the first column of ``ids``."""
    bits = min(MOST_BITS, 1 << max(16, (16 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64(ids.columns[0]), F.lit(bits))
    words = ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")) \
        .agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def test(hashes: pa.Array) -> np.ndarray:
        places = hashes.to_numpy().view(np.uint64) & np.uint64(bits - 1)
        return (shared.value[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) > 0

    return test


def divided(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: those that may have one of ``ids``, and those that have none."""
    test = may_hold(docs, ids)
    hashed = docs.withColumn("__hash", F.xxhash64("doc_id"))

    def part(wanted: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chosen = pa.array(test(batch["__hash"]) == wanted)
                yield batch.select(batch.schema.names[:-1]).filter(chosen)
        return hashed.mapInArrow(run, docs.schema)

    return part(True), part(False)
