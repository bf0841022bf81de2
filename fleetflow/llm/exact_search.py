"""Exact search for the largest inner products, by branch and bound in ball trees.

The table is dealt into shards, and each shard becomes a tree of balls.  No
vector of a ball with centre ``c`` and radius ``r`` has a larger product with a
query ``q`` than ``q.c + |q| r``, so a query visits the leaves of a shard in
the order of that bound and stops where it falls below its current k-th score.

Tasks cannot talk to each other, so that score is shared between rounds: a
query first searches one shard, takes the k-th score found there to the next
few, and so on in growing rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.llm.storage import documents, stored, typed
from fleetflow.llm.vectors import matrix, usable

SCALE = 1024               # components are compared as whole multiples of 1 / SCALE
LEAF = 256                 # vectors of a leaf, about
SHARD_NUMBERS = 1 << 19    # components of all vectors in a shard (8,192 vectors of 64)
BLOCK_NUMBERS = 1 << 21    # components of all queries that meet a shard in one task
GROWTH = 8                 # each round searches so many times more shards than the one before
LONGS = -(1 << 63), (1 << 63) - 1


class BallTree:
    """Balanced binary tree over the rows of ``points``: row ``order[i]`` stands at
    ``i``, and leaf ``j`` holds the places ``edges[j]`` to ``edges[j + 1]``."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        parts = [np.arange(len(points))]
        self.balls = [self._balls(points, parts)]
        while max(map(len, parts)) > leaf:
            parts = [half for part in parts for half in self._halves(points, part)]
            self.balls.append(self._balls(points, parts))
        self.order = np.concatenate(parts)
        self.edges = np.cumsum([0, *map(len, parts)])

    @staticmethod
    def _balls(points: np.ndarray, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        centres = np.stack([points[part].mean(axis=0) for part in parts])
        return centres, np.array([np.sqrt(((points[part] - c) ** 2).sum(axis=1).max())
                                  for part, c in zip(parts, centres, strict=True)])

    @staticmethod
    def _halves(points: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split along the line between two points that lie far apart."""
        mine = points[part]
        one = mine[((mine - mine.mean(axis=0)) ** 2).sum(axis=1).argmax()]
        other = mine[((mine - one) ** 2).sum(axis=1).argmax()]
        along = np.argsort(mine @ (other - one), kind="stable")
        return part[along[:len(part) // 2]], part[along[len(part) // 2:]]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No product of a query with a vector of a leaf exceeds its bound; rounding is allowed for."""
        lengths = np.sqrt((queries ** 2).sum(axis=1))[:, None]
        bound = np.full((len(queries), 1), np.inf)
        for centres, radii in self.balls:
            if len(radii) > bound.shape[1]:
                bound = np.repeat(bound, 2, axis=1)
            reach = np.sqrt((centres ** 2).sum(axis=1)) + radii
            bound = np.minimum(bound, queries @ centres.T + lengths * (radii + 1e-9 * reach))
        return bound


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, ids and scores of the vectors of a shard that may be among the
    best ``k`` of a query, at most ``k`` for each.

    ``ids`` ascend, all vectors hold whole numbers, and ``known`` is a score that
    ``k`` other vectors reach already.
    """
    # A score and its vector's place form one number, so that ties go to the smaller id.  Where it could
    # leave 64 bits, or a product the 53 exact bits of a double, Python's integers take over, without bounds.
    n = len(ids)
    largest = float(np.abs(queries).max(axis=0) @ np.abs(vectors).max(axis=0))
    exact = largest < 2 ** 53 and (largest + 1) * (n + 1) < 2 ** 62
    kind = np.int64 if exact else object
    tree = BallTree(vectors if exact else np.zeros((n, 1)))
    numbers = vectors[tree.order]
    if exact:
        bound = tree.bounds(queries)
        known = np.clip(known, -largest - 1, largest + 1).astype(np.int64)
    else:
        bound = np.full((len(queries), len(tree.edges) - 1), np.inf)
        queries, numbers = (np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (queries, numbers))
        known = np.array([int(x) for x in known], object)
    visits = np.argsort(-bound, axis=1, kind="stable")
    # The query's own row may be among the best, so one more is kept.
    best = np.repeat((known * n - 1)[:, None], k + 1, axis=1).astype(kind)
    active = np.arange(len(queries))
    for step in range(visits.shape[1]):
        leaf = visits[active, step]
        if exact:
            alive = bound[active, leaf] >= best[active].min(axis=1) // n
            active, leaf = active[alive], leaf[alive]
        if not len(active):
            break
        by_leaf = np.argsort(leaf, kind="stable")
        for these in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            asking, place = active[these], slice(*tree.edges[leaf[these[0]]:leaf[these[0]] + 2])
            products = queries[asking] @ numbers[place].T
            if not exact:
                products = np.clip(products, *LONGS)
            scores = products.astype(kind) * n + (n - 1 - tree.order[place]).astype(kind)
            best[asking] = np.sort(np.concatenate([best[asking], scores], axis=1), axis=1)[:, -k - 1:]
    row, at = np.nonzero(best >= (known * n)[:, None])
    found = best[row, at]
    place = (n - 1 - found % n).astype(np.int64)
    other = ids[place] != query_ids[row]
    return row[other], ids[place[other]], (found[other] // n).astype(np.int64)


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) with the largest inner
    product for each row that satisfies ``is_query``, itself left out.

    Each component ``x`` counts as the whole number ``floor(1024 * x)``, so scores
    are exact.  Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to
    the smaller ``vec_id``, and fewer than ``k`` rows where the table has no more.

    Rows without id, and vectors that are null or empty, hold a null or
    non-finite component or differ from the usual length take no part.  Rows that
    share a ``vec_id`` count once, with their smallest vector.  A score beyond
    the range of a long counts as its limit.
    """
    kind = typed(vectors, "vec_id")
    rows, length = usable(vectors.where("vec_id IS NOT NULL").select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asked")))
    rows = stored(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asked").alias("asked")), "vectors")
    count = rows.agg(F.count("*").alias("n"), F.count_if("asked").alias("q")).first()
    shards = -(-count["n"] * length // SHARD_NUMBERS)
    blocks = max(1, -(-count["q"] * length // BLOCK_NUMBERS))
    shard, block = (F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(max(n, 1))) for seed, n in ((1, shards), (2, blocks)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(held) or not len(asking):
            return pa.table({"query_id": asking["query_id"][:0], "vec_id": held["vec_id"][:0], "score": np.empty(0, np.int64)})
        held = held.sort_by("vec_id")
        most = np.finfo(np.float64).max
        scaled = [np.clip(np.floor(SCALE * matrix(column, length)), -most, most)
                  for column in (held["embedding"], asking["query"])]
        ids = asking["query_id"].to_numpy()
        row, found, scores = search_shard(held["vec_id"].to_numpy(), scaled[0], ids, scaled[1], asking["known"].to_numpy(), k)
        return pa.table({"query_id": ids[row], "vec_id": found, "score": scores})

    found = vectors.sparkSession.createDataFrame([], f"query_id {kind}, vec_id {kind}, score long, rank int")
    low, width = 0, 1
    while low < shards:
        high = min(low + width, shards)
        known = found.where(F.col("rank") == k).select("query_id", F.col("score").alias("known"))
        asked = rows.where("asked").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), block.alias("block")) \
            .join(known, "query_id", "left") \
            .withColumn("known", F.coalesce("known", F.lit(LONGS[0]))) \
            .withColumn("shard", F.explode(F.sequence(F.lit(low), F.lit(high - 1)).cast("array<long>")))
        held = rows.select("vec_id", "embedding", shard.alias("shard")).where(F.col("shard").between(low, high - 1)) \
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
        more = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")) \
            .applyInArrow(search, f"query_id {kind}, vec_id {kind}, score long")
        found = stored(found.drop("rank").unionByName(more).withColumn("rank", F.row_number().over(best))
                       .where(F.col("rank") <= k), "products")
        low, width = high, width * GROWTH
    return found.select("query_id", "rank", "vec_id", "score")


def products_of_sampled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 stored vectors with the largest product for every hundredth one."""
    return highest_products(documents(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
