"""Removal of passages that an earlier document already holds.

Every window of ``width`` consecutive words has a Rabin-Karp hash.  Sending all
of them through a shuffle would cost many times the corpus, so two steps come
first.  Texts with equal words collapse into one.  Then each window names an
anchor, the least hash among its half-windows: equal windows have equal
anchors, and neighbouring windows mostly share theirs.  Only windows whose
anchor occurs in another document can repeat, and only they are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm.membership import divided
from fleetflow.llm.storage import documents, stored, typed
from fleetflow.llm.words import (Words, joined_words, long_lists, sequence_hashes, split_words, text_blocks,
                                 window_starts, word_hashes)


def _windows(texts: pa.Array, width: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: its words, their hashes, the first word of each
    window, and the bounds of each text's windows."""
    for _, _, data, offsets in text_blocks(texts):
        words = split_words(data, offsets)
        starts, counts = window_starts(words.first, width)
        yield words, word_hashes(words), starts, np.concatenate([[0], np.cumsum(counts)])


def _anchors(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    half = (width + 1) // 2
    if not len(starts):
        return np.empty(0, np.uint64)
    begin = np.arange(len(hashes) - half + 1)
    least, reach = sequence_hashes(hashes, begin, begin + half), 1
    span = width - half + 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    return np.minimum(least[starts], least[starts + span - reach])


def _profile(docs: DataFrame, width: int, render: Callable[[bytes], object], kind: str) -> DataFrame:
    """Per row: its word count, a key of its words, its distinct anchors and its words rendered."""
    def run(batches):
        for batch in batches:
            done = 0
            for words, hashes, starts, bounds in _windows(batch["text"], width):
                anchors = _anchors(hashes, starts, width)
                n = len(words.first) - 1
                texts = joined_words(words, np.ones(len(hashes), bool))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(done, n), pa.array(np.diff(words.first)),
                    pa.array(sequence_hashes(hashes, words.first[:-1], words.first[1:]).view(np.int64)),
                    long_lists([np.unique(anchors[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]),
                    pa.array([render(t) for t in texts])],
                    names=["doc_id", "n_words", "text_key", "anchors", "kept"])
                done += n

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {typed(docs, 'doc_id')}, n_words long, text_key long, anchors array<long>, kept {kind}")


def _in_other_documents(rows: DataFrame, values: str) -> DataFrame:
    """``(doc_id, value, earliest)`` for each value that several documents hold."""
    each = rows.select("doc_id", F.explode(values).alias("value"))
    owners = each.groupBy("value").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")) \
        .where("earliest < latest").select("value", "earliest")
    return each.join(owners, "value")


def _candidate_windows(texts: DataFrame, width: int) -> DataFrame:
    """The distinct window hashes of each text whose anchors are listed in ``anchors``."""
    def run(batches):
        for batch in batches:
            done = 0
            for words, hashes, starts, bounds in _windows(batch["text"], width):
                anchors = _anchors(hashes, starts, width)
                values = sequence_hashes(hashes, starts, starts + width)
                n = len(words.first) - 1
                found = []
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    listed = batch["anchors"][done + i].values.to_numpy().view(np.uint64)
                    found.append(np.unique(values[a:b][np.isin(anchors[a:b], listed)]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, n), long_lists(found)],
                                                 names=["doc_id", "windows"])
                done += n

    return texts.mapInArrow(run, f"doc_id {typed(texts, 'doc_id')}, windows array<long>")


def _cut(texts: DataFrame, width: int, render: Callable[[bytes], object], kind: str) -> DataFrame:
    """Remove the words covered by the windows listed in ``windows``."""
    def run(batches):
        for batch in batches:
            done = 0
            for words, hashes, starts, bounds in _windows(batch["text"], width):
                values = sequence_hashes(hashes, starts, starts + width)
                n = len(words.first) - 1
                edges = np.zeros(len(hashes) + 1, dtype=np.int64)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    listed = batch["windows"][done + i].values.to_numpy().view(np.uint64)
                    hit = starts[a:b][np.isin(values[a:b], listed)]
                    edges[hit] += 1
                    edges[hit + width] -= 1
                removed = np.cumsum(edges[:-1]) > 0
                total = np.concatenate([[0], np.cumsum(removed)])[words.first]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(done, n),
                    pa.array(sequence_hashes(hashes, words.first[:-1], words.first[1:]).view(np.int64)),
                    pa.array(np.diff(total)),
                    pa.array([render(t) for t in joined_words(words, ~removed)])],
                    names=["doc_id", "text_key", "n_removed", "kept"])
                done += n

    return texts.mapInArrow(run, f"doc_id {typed(texts, 'doc_id')}, text_key long, n_removed long, kept {kind}")


def _without_repeats(docs: DataFrame, width: int, render: Callable[[bytes], object], kind: str) -> DataFrame:
    rows = stored(_profile(docs, width, render, kind), "profiles")
    originals = rows.where("doc_id IS NOT NULL").groupBy("text_key", "n_words").agg(F.min("doc_id").alias("original"))
    marked = rows.join(originals, ["text_key", "n_words"], "left") \
        .withColumn("copied", F.coalesce(F.expr(f"n_words >= {width} AND doc_id > original"), F.lit(False)))
    anchors = stored(marked.where("NOT copied AND doc_id IS NOT NULL").select("doc_id", "anchors"), "anchors")
    hits = stored(_in_other_documents(anchors, "anchors").groupBy("doc_id")
                  .agg(F.collect_set("value").alias("anchors")), "hits")
    some, _ = divided(docs.select("doc_id", "text"), hits.select("doc_id"))
    texts = stored(some.join(hits, "doc_id"), "candidates")
    windows = stored(_candidate_windows(texts, width), "windows")
    repeats = _in_other_documents(windows, "windows").where("earliest < doc_id") \
        .groupBy("doc_id").agg(F.collect_set("value").alias("windows"))
    cut = _cut(texts.select("doc_id", "text").join(repeats, "doc_id"), width, render, kind) \
        .dropDuplicates(["doc_id", "text_key"]).withColumnRenamed("kept", "rest")
    return marked.drop("anchors").join(cut, ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words",
        F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), F.lit(render(b""))).otherwise(F.coalesce("rest", "kept")).alias("kept"))


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove each word covered by ``width`` consecutive words that also stand
    in a document with a smaller ``doc_id``.

    Returns ``doc_id, n_words, n_removed, text`` for each row, where ``text``
    holds the remaining words joined by one space.  Words are separated by
    ASCII white space and compared as they are.  Passages are judged on the
    input, not on what is left of it, and repeats inside one document stay.
    A null text has no words and gives an empty text.  Rows that share a
    ``doc_id`` never remove from each other; a row without ``doc_id`` is
    returned whole.
    """
    return _without_repeats(docs, width, bytes.decode, "string").withColumnRenamed("kept", "text")


def _digest(text: bytes) -> str:
    return hashlib.sha256(text).hexdigest()


def passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from each stored document, with a SHA-256 digest of the
    remaining text in place of the text."""
    return _without_repeats(documents(spark, tables_dir), 50, _digest, "string") \
        .withColumnRenamed("kept", "kept_sha256")
