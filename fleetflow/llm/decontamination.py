"""Benchmark passages in training documents, found by Wu-Manber search over words.

The patterns are all runs of ``width`` words of every benchmark item (a shorter
item is one pattern).  For each pattern length a shift table tells, from the
last two words under the cursor, how many words can be skipped because no
pattern may end there.  Where nothing can be skipped, the same two words select
a bucket of patterns, and comparing word by word confirms an occurrence.
Cursors of many stretches of text move at once, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm.storage import documents, set_aside, stored
from fleetflow.llm.words import MARKS, split_words, text_blocks, window_starts, word_hashes

TABLE_BITS = 17
STRETCH = 64  # words that one cursor passes over
# Benchmark words searched for in one pass, which bounds what is broadcast (8
# bytes a word and pattern position); a larger benchmark takes several passes.
WORDS_PER_PASS = 500_000


class Patterns(NamedTuple):
    """The patterns of one length, ordered by the bucket of their last words."""
    words: np.ndarray       # (patterns, length)
    shifts: np.ndarray      # by block of two words
    buckets: np.ndarray     # first pattern of each bucket
    item_starts: np.ndarray  # first entry of each pattern in ``items``
    items: np.ndarray


def _block(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    mixed = (before * np.uint64(0x9E3779B97F4A7C15) + last) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _patterns(windows: np.ndarray, owners: np.ndarray) -> Patterns:
    length = windows.shape[1]
    words, which = np.unique(windows, axis=0, return_inverse=True)
    which = which.ravel()
    pairs = np.unique(np.stack([which, owners]), axis=1)
    shifts = np.full(1 << TABLE_BITS, max(1, length - 1), dtype=np.int64)
    zero = np.zeros(len(words), np.uint64)
    for end in range(min(1, length - 1), length):
        block = _block(words[:, end - 1] if length > 1 else zero, words[:, end])
        np.minimum.at(shifts, block, length - 1 - end)
    order = np.argsort(block, kind="stable")
    position = np.empty_like(order)
    position[order] = np.arange(len(order))
    pairs = pairs[:, np.argsort(position[pairs[0]], kind="stable")]
    return Patterns(words[order], shifts, np.searchsorted(block[order], np.arange((1 << TABLE_BITS) + 1)),
                    np.searchsorted(position[pairs[0]], np.arange(len(words) + 1)), pairs[1])


def prepare(texts: pa.Array, width: int) -> list[Patterns]:
    """The search tables of benchmark texts; items are numbered by position."""
    found: dict[int, tuple[list, list]] = {}
    for row, after, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, MARKS, lower=True)
        hashes = word_hashes(words)
        lengths = np.minimum(np.diff(words.first), width)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts, counts = window_starts(words.first, length)
            owners = np.repeat(np.arange(row, after), counts)
            own = np.repeat(lengths == length, counts)
            windows, items = found.setdefault(length, ([], []))
            windows.append(hashes[starts[own, None] + np.arange(length)])
            items.append(owners[own])
    return [_patterns(np.concatenate(w), np.concatenate(i)) for w, i in found.values()]


def occurrences(hashes: np.ndarray, first: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """``(start, pattern)`` of every occurrence in texts of hashed words."""
    length = patterns.words.shape[1]
    spans = np.maximum(np.diff(first) - length + 1, 0)
    stretches = -(-spans // STRETCH)
    text = np.repeat(np.arange(len(spans)), stretches)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    cursor = first[:-1][text] + nth * STRETCH + length - 1
    stop = np.minimum(cursor + STRETCH, first[1:][text])
    ends = []
    while len(cursor):
        last = hashes[cursor]
        block = _block(hashes[cursor - 1] if length > 1 else np.zeros_like(last), last)
        shift = patterns.shifts[block]
        ends.append((cursor[shift == 0], block[shift == 0]))
        cursor = cursor + np.maximum(shift, 1)
        ahead = cursor < stop
        cursor, stop = cursor[ahead], stop[ahead]
    if not ends:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    end, block = (np.concatenate(x) for x in zip(*ends, strict=True))
    sizes = patterns.buckets[block + 1] - patterns.buckets[block]
    start = np.repeat(end - length + 1, sizes)
    pattern = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) \
        + np.repeat(patterns.buckets[block], sizes)
    for k in range(length):
        same = hashes[start + k] == patterns.words[pattern, k]
        start, pattern = start[same], pattern[same]
    return start, pattern


def _search(batch: pa.RecordBatch, tables: list[Patterns], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Add this pass's hits and items to those of earlier passes."""
    kept = [c for c in batch.schema.names if c not in ("n_words", "hits", "items")]
    for row, after, data, offsets in text_blocks(batch["text"]):
        words = split_words(data, offsets, MARKS, lower=True)
        hashes, first = word_hashes(words), words.first
        earlier = batch.slice(row, after - row)
        items = [set(x or ()) for x in earlier["items"].to_pylist()]
        edges = np.zeros(len(hashes) + 1, dtype=np.int64)
        for i, spans in enumerate(earlier["hits"].to_pylist()):
            for span in spans or ():
                edges[first[i] + span["start"]] += 1
                edges[first[i] + span["end"]] -= 1
        for patterns in tables:
            start, pattern = occurrences(hashes, first, patterns)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + patterns.words.shape[1], -1)
            pairs = np.unique(np.stack([np.searchsorted(first, start, "right") - 1, pattern]), axis=1)
            for i, k in pairs.T.tolist():
                items[i].update(names[x] for x in patterns.items[patterns.item_starts[k]:patterns.item_starts[k + 1]])
        covered = np.cumsum(edges[:-1]) > 0
        before, behind = covered.copy(), covered.copy()
        before[1:] &= ~covered[:-1]
        behind[:-1] &= ~covered[1:]
        edge = first[:-1][first[:-1] < first[1:]]
        before[edge] = covered[edge]
        edge = first[1:][first[:-1] < first[1:]] - 1
        behind[edge] = covered[edge]
        starts, ends = np.flatnonzero(before), np.flatnonzero(behind) + 1
        owner = np.searchsorted(first, starts, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(starts - first[owner]), pa.array(ends - first[owner])],
                                           names=["start", "end"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(after - row + 1)).astype(np.int32)),
                                         spans)
        yield pa.RecordBatch.from_arrays(
            [*(earlier[c] for c in kept), pa.array(np.diff(first)), lists,
             pa.array([sorted(x) for x in items], pa.list_(pa.string()))], names=[*kept, "n_words", "hits", "items"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Find benchmark items (``item_id``, ``text``) inside documents.

    An item occurs where ``width`` of its consecutive words do, or all of them
    if it has fewer.  Words are runs of ASCII letters (case ignored), digits
    and non-ASCII characters.

    Returns the columns of ``docs`` with ``n_words``, ``hits`` (``start`` and
    ``end`` of each covered run of words) and ``items`` (the ids found, as
    text, sorted); columns of ``docs`` with these names are replaced.  Null and
    wordless documents have no hits; items without id, text or words are
    ignored, and repeated items count once.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL") \
        .select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0  # a word takes two characters at least
    passes = int(total // WORDS_PER_PASS) + 1
    out = docs.drop("n_words", "hits", "items").withColumns({
        "n_words": F.lit(0).cast("long"), "hits": F.expr("CAST(NULL AS array<struct<start: bigint, end: bigint>>)"),
        "items": F.expr("CAST(NULL AS array<string>)")})
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast((prepare(part["text"], width), part["item_id"].to_pylist()))

        def run(batches, shared=shared):
            for batch in batches:
                yield from _search(batch, *shared.value)

        if k:
            out = stored(out, "hits")  # a worker holds the patterns of one pass at a time
        out = out.mapInArrow(run, out.schema)
    return out


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each stored document repeats benchmark items, and which."""
    found = find_benchmark_passages(documents(spark, tables_dir).select("doc_id", "text"),
                                    documents(spark, tables_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    docs, restored = set_aside(docs, "text")
    return restored(find_benchmark_passages(docs, benchmark).where("size(hits) = 0"))
