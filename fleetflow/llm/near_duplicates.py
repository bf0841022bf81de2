"""Near-duplicate documents: MinHash candidates, exact links, components.

1. Each text becomes a set of hashed word shingles, sketched by the minima of
   many universal hash functions (one byte of each minimum is kept).
2. Documents with equal sets collapse into one class.  Classes that agree on a
   whole band of the sketch are paired with the first and last class of that
   bucket, never with each other, and a comparison of the sketches drops
   chance collisions.  What stays connected is a family.
3. Families are small, whatever the corpus: their full sets are compared
   exactly, block against block, and each block returns a spanning forest of
   its true links instead of all pairs.
4. Connected components of those links give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm.components import connected_components
from fleetflow.llm.membership import divided, may_hold
from fleetflow.llm.storage import documents, stored, typed
from fleetflow.llm.words import long_lists, mixed, sequence_hashes, split_words, text_blocks, word_hashes

BANDS, ROWS = 42, 6  # a pair of similarity 0.8 shares a band with probability 0.999997
# Share of equal sketch bytes below which a pair sharing a band is a chance
# collision; the sketch of a pair of similarity 0.8 stays above it by eight deviations.
LOOSE = 0.6
# Shingles and sets of a family that one task compares at a time.
BLOCK_SHINGLES, BLOCK_SETS = 4_000_000, 4096
SETS_AT_ONCE = 256  # texts whose sets a worker holds at a time
ROWS_AT_ONCE = 256  # sets compared with all others at a time


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct shingles: runs of ``width``
    words, or all words of a shorter text; none without words."""
    for row, after, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, lower=True)
        first = words.first
        counts = np.diff(first)
        n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        before = np.cumsum(n) - n
        starts = np.repeat(first[:-1] - before, n) + np.arange(n.sum())
        ends = np.minimum(starts + width, np.repeat(first[1:], n))
        shingles = sequence_hashes(word_hashes(words), starts, ends)
        for i in range(after - row):
            yield np.unique(shingles[before[i]:before[i] + n[i]])


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """The low byte of each of ``size`` minima per set (zeros for empty sets).

    The hash functions are multiplications by random odd factors, modulo 2**32.
    """
    factors = np.random.default_rng(20).integers(0, 1 << 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    out = np.zeros((len(sets), size), dtype=np.uint8)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        values = (np.concatenate([sets[i] for i in filled]) >> np.uint64(32)).astype(np.uint32)
        first = np.cumsum([0] + [len(sets[i]) for i in filled[:-1]])
        scratch = np.empty_like(values)
        for k in range(size):
            np.multiply(values, factors[k], out=scratch)
            out[filled, k] = np.minimum.reduceat(scratch, first).astype(np.uint8)
    return out


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            sets, done = shingle_sets(batch["text"], width), 0
            while part := list(islice(sets, SETS_AT_ONCE)):
                yield rows(batch["doc_id"].slice(done, len(part)), part)
                done += len(part)

    def rows(ids, sets):
        weights = [mixed(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) for s in sets]
        return pa.RecordBatch.from_arrays([
            ids, pa.array([len(s) for s in sets], pa.int64()),
            pa.array(np.array(weights, dtype=np.uint64).view(np.int64)),
            pa.array([s.tobytes() for s in sketches(sets, BANDS * ROWS)], pa.binary())],
            names=["doc_id", "n_shingles", "set_hash", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {typed(docs, 'doc_id')}, n_shingles long, set_hash long, sketch binary")


def _families(classes: DataFrame) -> DataFrame:
    """``(node, family)`` of the classes that have a similar class."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda i: F.xxhash64(i, F.substring(F.col("sketch"), i * ROWS + 1, F.lit(ROWS))))
    posted = classes.select("node", F.explode(bands).alias("bucket"))
    pivots = posted.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    pairs = posted.join(pivots, "bucket").select("node", F.explode(F.array("low", "high")).alias("pivot")) \
        .where("node != pivot").distinct()
    near = pairs.join(classes.select("node", F.col("sketch").alias("a")), "node") \
        .join(classes.select(F.col("node").alias("pivot"), F.col("sketch").alias("b")), "pivot")

    def agree(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(len(batch), -1) for c in "ab")
            yield batch.select(["node", "pivot"]).filter(pa.array((a == b).mean(axis=1) >= LOOSE))

    kind = typed(classes, "node")
    links = near.mapInArrow(agree, f"node {kind}, pivot {kind}").toDF("u", "v")
    found = stored(connected_components(links), "families")
    return found.select("node", F.col("component").alias("family")) \
        .unionByName(found.select(F.col("component").alias("node"), F.col("component").alias("family")).distinct())


def linked_forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set of its component, where sets
    whose similarity is at least ``percent`` / 100 are linked."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1  # a shingle of one set adds to no intersection
    owner, column = owner[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = int((counts > 1).sum())
    step = min(max(1, width), max(1, (1 << 23) // len(sets)))
    for low in range(0, width, step):
        a, b = np.searchsorted(column, [low, low + step])
        member = np.zeros((len(sets), step), dtype=np.float32)
        member[owner[a:b], column[a:b] - low] = 1
        for row in range(0, len(sets), ROWS_AT_ONCE):
            common[row:row + ROWS_AT_ONCE] += member[row:row + ROWS_AT_ONCE] @ member.T
    linked = np.empty(common.shape, dtype=bool)
    for row in range(0, len(sets), ROWS_AT_ONCE):
        both = common[row:row + ROWS_AT_ONCE].astype(np.int64)
        linked[row:row + ROWS_AT_ONCE] = 100 * both >= percent * (sizes[row:row + ROWS_AT_ONCE, None] + sizes - both)
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        if root[i] < 0:
            root[i], ahead = i, np.array([i])
            while len(ahead):
                ahead = np.flatnonzero(linked[ahead].any(axis=0) & (root < 0))
                root[ahead] = i
    return root


def _links(docs: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """A spanning forest of the true links within each family."""
    kind = typed(docs, "doc_id")
    test = may_hold(docs, families.select("node"))

    def full_sets(batches):
        for batch in batches:
            batch = batch.filter(pa.array(test(batch["hash"])))
            sets, done = shingle_sets(batch["text"], width), 0
            while part := list(islice(sets, SETS_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(part)), long_lists(part)],
                                                 names=["node", "shingles"])
                done += len(part)

    sets = stored(docs.select("doc_id", "text", F.xxhash64("doc_id").alias("hash"))
                  .mapInArrow(full_sets, f"node {kind}, shingles array<long>").join(families, "node"), "family-sets")
    # A family beyond one block is dealt into parts, and every two parts meet in one task.
    size = sets.groupBy("family").agg(F.ceil(F.greatest(F.count("*") / (BLOCK_SETS // 2), F.sum(
        F.size("shingles")) / (BLOCK_SHINGLES // 2))).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    blocks = F.when(F.col("parts") <= 2, F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                    lambda i: F.struct(F.least(i, part).alias("a"), F.greatest(i, part).alias("b"))))
    dealt = sets.join(size, "family").withColumn("block", F.explode(blocks))

    def forest(table: pa.Table) -> pa.Table:
        table = table.sort_by("node").combine_chunks()
        nodes = table["node"].combine_chunks()
        root = linked_forest([s.values.to_numpy().view(np.uint64) for s in table["shingles"].combine_chunks()], percent)
        table = pa.table({"u": nodes, "v": nodes.take(pa.array(root))})
        return table.filter(pa.array(root != np.arange(len(root))))

    return dealt.select("node", "family", "block", "shingles").groupBy("family", "block") \
        .applyInArrow(forest, f"u {kind}, v {kind}")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a similarity
    (intersection over union) of at least ``percent`` / 100, directly or
    through others.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row:
    ``component_id`` is the smallest ``doc_id`` of the group and ``kept`` marks
    the document that has it.  Words are separated by ASCII white space and
    compared without ASCII case.  A null or blank text has no shingles and
    links with nothing.  Rows that share a ``doc_id`` count as one document.
    A row without ``doc_id`` stays outside all groups: its ``component_id`` is
    null and it is kept.
    """
    rows = stored(_sketch(docs, width), "sketches")
    key = ["set_hash", "n_shingles", "sketch"]
    classes = stored(rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(key)
                     .agg(F.min("doc_id").alias("node")), "classes")
    links = _links(docs, _families(classes), width, percent)
    # Equal sets are linked through the smallest doc_id that has them.
    same = rows.where("n_shingles > 0").join(classes.select("set_hash", "n_shingles", "node"),
                                             ["set_hash", "n_shingles"]).where("doc_id != node")
    groups = connected_components(links.unionByName(same.select(F.col("doc_id").alias("u"), F.col("node").alias("v"))))
    return rows.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                F.col("component").isNull().alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies among the stored documents: 3-word shingles, similarity 0.85."""
    return near_duplicate_groups(documents(spark, tables_dir), width=3, percent=85)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-copies: of each group, the one with the
    smallest ``doc_id`` stays, once."""
    groups = stored(near_duplicate_groups(docs).where("doc_id IS NOT NULL").groupBy("doc_id")
                    .agg(F.min("kept").alias("kept"), F.count("*").alias("rows")), "groups")
    some, others = divided(docs, groups.where("NOT kept OR rows > 1").select("doc_id"))
    some = some.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    return others.unionByName(some.where("doc_id IS NULL")) \
        .unionByName(some.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]))
