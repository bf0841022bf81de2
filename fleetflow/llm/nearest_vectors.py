"""Approximate nearest neighbours with a permutation index.

Each vector is described by the order of its nearest pivots and posted under
them with its ranks.  The footrule distance between two such orders needs only
the pivots they share, so a query adds up postings, and the best part of them
is ranked again by the exact inner product.

Index and queries meet in blocks: every block of vectors becomes one inverted
file, every query visits all of them, and only its best few of each block
leave the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.llm.storage import documents, typed

PIVOTS = 256      # sampled vectors that orders are made of
NEAREST = 32      # pivots a vector is posted under
BLOCK = 4096      # vectors, and queries, in one task
RERANKED = 0.35   # share of a block ranked again exactly: weakly clustered vectors need this much
RERANKED_LEAST = 512


def _orders(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its row, and the ids and inner products of its best ``k``; ``ids`` ascend."""
    nearest = min(NEAREST, len(pivots))
    orders = _orders(vectors, pivots, nearest)
    # The inverted file: vectors and ranks by pivot.
    by_pivot = np.argsort(orders, axis=None, kind="stable")
    begin = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))
    posted, posted_rank = by_pivot // nearest, by_pivot % nearest
    budget = min(len(ids), max(RERANKED_LEAST, k + 1, int(RERANKED * len(ids))))
    found = []
    for row, order in enumerate(_orders(queries, pivots, nearest)):
        # footrule = nearest * (nearest + 1) - 2 * gain, summed over shared pivots
        lists = [slice(begin[p], begin[p + 1]) for p in order]
        gain = np.bincount(np.concatenate([posted[s] for s in lists]), minlength=len(ids), weights=np.concatenate(
            [nearest - np.maximum(posted_rank[s], rank) for rank, s in enumerate(lists)]))
        key = gain * len(ids) - np.arange(len(ids))  # ties to the smaller id
        best = np.sort(np.argpartition(key, -budget)[-budget:])
        best = best[ids[best] != query_ids[row]]
        near = vectors[best]
        if len(best) > k:
            rough = near @ queries[row]
            close = rough >= np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max()
            best, near = best[close], near[close]
        exact = (near * queries[row]).sum(axis=1)
        top = np.argsort(-exact, kind="stable")[:k]
        found.append((row, ids[best[top]], exact[top]))
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) with the largest
    inner product for each row that satisfies ``is_query``, itself left out.

    Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to the smaller
    ``vec_id``.  Scores are exact, in double precision; the search is
    approximate.  Rows without id, and vectors that are null or zero, hold a
    null or non-finite component or differ from the usual length take no part.
    Rows that share a ``vec_id`` count once, with their smallest vector.
    """
    valid = F.expr("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) "
                   "AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)")
    rows = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(valid) \
        .withColumn("asked", F.coalesce(is_query, F.lit(False))) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asked").alias("asked"))
    usual = rows.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"), F.count_if("asked").alias("q")) \
        .orderBy(F.desc("n"), "length").first()
    kind = typed(vectors, "vec_id")
    schema = f"query_id {kind}, vec_id {kind}, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    rows = rows.where(F.size("embedding") == usual["length"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("embedding").collect()
    pivots = np.array([r[0] for r in sample], dtype=np.float64)
    blocks, query_blocks = (F.lit(-(-n // BLOCK) or 1) for n in (usual["n"], usual["q"]))
    place = F.xxhash64("vec_id", F.lit(1))
    index = rows.select(F.pmod(place, blocks).alias("block"),
                        F.explode(F.sequence(F.lit(0), query_blocks - 1).cast("array<long>")).alias("part"),
                        F.lit(False).alias("asked"), "vec_id", "embedding")
    asked = rows.where("asked").select(F.explode(F.sequence(F.lit(0), blocks - 1).cast("array<long>")).alias("block"),
                                       F.pmod(place, query_blocks).alias("part"), "asked", "vec_id", "embedding")

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id").combine_chunks()
        ids = table["vec_id"].to_numpy()
        matrix = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        query = table["asked"].to_numpy()
        if query.all():
            return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)})
        found = search_block(ids[~query], matrix[~query], ids[query], matrix[query], pivots, k)
        return pa.table({"query_id": np.repeat(ids[query], [len(f[1]) for f in found]) if found else ids[:0],
                         "vec_id": np.concatenate([ids[:0], *(f[1] for f in found)]),
                         "score": np.concatenate([np.empty(0), *(f[2] for f in found)])})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return index.unionByName(asked).groupBy("block", "part").applyInArrow(search, schema) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def neighbours_of_sampled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest stored vectors of every twentieth one."""
    return nearest_vectors(documents(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
