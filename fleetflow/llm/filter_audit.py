"""How quality filters interact: what each removes alone, after the others, and
on average over every order in which they can be applied.

Words are numbered by a dictionary of the whole corpus, and the documents of a
task become one sparse matrix in CSR form, a row for each document and a column
for each word.  Its row sums are the documents' lengths and its stored entries
their different words, which decide two of the filters.  The others are flags of
the same pass.  The flags of a document make a set of failed filters; only the
sizes of those sets meet the orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm.storage import documents, stored, typed
from fleetflow.llm.words import Words, split_words, text_blocks, word_hashes

FILTERS = "ABCDE"             # short, repetitive, capitals, symbols, copy
# What a document fails, by the bits of its first four flags.
LETTERS = np.array(["".join(f for i, f in enumerate(FILTERS[:4]) if bits >> i & 1) for bits in range(16)])
LEAST_WORDS = 200
LEAST_DISTINCT = 50           # percent of the words
MOST_CAPITALS = 2             # percent of the characters
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
COMMON_WORDS = 1_000_000      # words numbered by frequency and sent to every worker, 8 MB at most
HELD = 4_000_000              # hashes a worker collects before it counts them
COPY_PARTS = 32               # the copies of a text are marked in so many tasks


class TermMatrix(NamedTuple):
    """Word counts in CSR form: row ``i`` has the entries ``first[i]`` to ``first[i + 1]``
    of ``columns`` (word numbers, ascending) and ``counts``."""
    first: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    def row_sums(self) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(self.counts)])[self.first])

    def stored_entries(self) -> np.ndarray:
        return np.diff(self.first)


def dictionary(docs: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words of all texts, in order: a word's number is its place."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

        for batch in batches:
            for _, _, data, offsets in text_blocks(batch["text"]):
                held.append(word_hashes(split_words(data, offsets)))
                size += len(held[-1])
                if size >= HELD:
                    yield counted()
                    held, size = [], 0
        if size:
            yield counted()

    words = stored(docs.select("text").mapInArrow(partial, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
                   .withColumn("level", F.floor(F.log2("n"))), "words")
    # Whole levels of frequency, from the top, as long as they fit.
    most, least = 0, 64
    for level, n in words.groupBy("level").count().orderBy(F.desc("level")).collect():
        most += n
        if most > COMMON_WORDS:
            break
        least = level
    found = words.where(F.col("level") >= least).select("word").toArrow()
    return np.sort(found["word"].to_numpy().view(np.uint64))


def term_matrix(words: Words, numbered: np.ndarray) -> TermMatrix:
    """Count the words of each text.  Words beyond the dictionary are numbered by
    their hash, above every place in it."""
    hashes, which = np.unique(word_hashes(words), return_inverse=True)
    place = np.searchsorted(numbered, hashes)
    common = np.append(numbered, 0)[place] == hashes if len(numbered) else np.zeros(len(hashes), bool)
    numbers = np.where(common, place.astype(np.uint64), hashes | np.uint64(1 << 63))
    order = np.argsort(numbers)
    columns = np.empty_like(order)
    columns[order] = np.arange(len(order))
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    entries, counts = np.unique(owner * len(order) + columns[which], return_counts=True)
    return TermMatrix(np.searchsorted(entries, np.arange(len(words.first)) * len(order)),
                      numbers[order][entries % max(len(order), 1)], counts)


def _share(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How many bytes of each text are among ``wanted``."""
    return np.diff(np.searchsorted(np.flatnonzero(wanted[data]), offsets))


def _flags(matrix: TermMatrix, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Per filter but the last, which texts it removes."""
    bytes_ = np.arange(256)
    n_words, n_distinct = matrix.row_sums(), matrix.stored_entries()
    capitals = _share(data, offsets, (bytes_ >= 0x41) & (bytes_ <= 0x5A))
    characters = np.diff(offsets) - _share(data, offsets, (bytes_ & 0xC0) == 0x80)
    return [n_words < LEAST_WORDS, 100 * n_distinct < LEAST_DISTINCT * n_words, 100 * capitals > MOST_CAPITALS * characters,
            _share(data, offsets, SYMBOLS) > 0]


def failed_filters(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``source``) the filters it fails.

    Returns ``doc_id, source, n_words, n_distinct`` and ``failed``, the letters of
    the filters in alphabetical order: A under 200 words, B under half of them
    different, C over 2 % capitals A-Z, D any of ``#$%&*|``, E the same text as a
    document with a smaller ``doc_id``.  A null text counts as empty, which is
    short, and rows without ``doc_id`` are no copies and have none.
    """
    shared: Broadcast = docs.sparkSession.sparkContext.broadcast(dictionary(docs))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, after, data, offsets in text_blocks(batch["text"]):
                matrix = term_matrix(split_words(data, offsets), shared.value)
                fails = _flags(matrix, data, offsets)
                letters = LETTERS[sum(f.astype(int) << i for i, f in enumerate(fails))]
                some = batch.slice(row, after - row)
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], some["source"], some["text_key"], pa.array(matrix.row_sums()),
                     pa.array(matrix.stored_entries()), pa.array(letters.tolist(), pa.string())],
                    names=["doc_id", "source", "text_key", "n_words", "n_distinct", "failed"])

    keyed = docs.select("doc_id", "source", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_key"), "text")
    flags = stored(keyed.mapInArrow(test, f"doc_id {typed(docs, 'doc_id')}, source {typed(docs, 'source')}, text_key binary, "
                                          "n_words long, n_distinct long, failed string"), "flags")
    # A text may have very many copies, so each of its parts meets the least id by itself.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS))
    first = flags.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
        .where("first < last").select("text_key", "first", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))
                                                                    .cast("array<long>")).alias("part"))
    copy = F.when(F.col("doc_id") > F.col("first"), F.lit("E")).otherwise("")
    return flags.withColumn("part", part).join(first, ["text_key", "part"], "left") \
        .select("doc_id", "source", "n_words", "n_distinct", F.concat("failed", copy).alias("failed"))


def interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each place of every order, per source.

    ``failed`` is the result of :func:`failed_filters`; ``labels`` (``doc_id,
    quality, toxic``) may cover some of its documents, and of several labels of one
    document any good or toxic one counts.  Returns ``part`` (the source, empty for
    null), ``filter_order``, ``step`` and, for the filter at that step, the
    documents ``kept`` after it, ``removed`` by it, ``redundant`` (it fails them, but
    an earlier one removed them), ``unique_fails`` (no other filter fails them),
    ``good_lost`` and ``toxic_lost`` (removed here and so labelled), and
    ``shapley`` (removed by the filter, summed over all orders).
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"),
                                         F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    sets = failed.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "failed").join(marks, "doc_id", "left") \
        .groupBy("part", "failed").agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                                       F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets")) \
        .select("part", "sets", F.explode(F.lit(orders)).alias("filter_order")) \
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")) \
        .select("*", F.expr("substring(filter_order, step, 1)").alias("this"),
                F.expr("substring(filter_order, 1, step - 1)").alias("before"))

    def total(what: str, condition: str) -> Column:
        return F.expr(f"aggregate(sets, 0L, (sum, s) -> sum + IF({condition}, {what}, 0L))")

    fails, in_time = "contains(s.failed, this)", "translate(s.failed, before, '') = s.failed"
    return steps.select(
        "part", "filter_order", "step",
        total("s.n", f"{in_time} AND NOT {fails}").alias("kept"),
        total("s.n", f"{in_time} AND {fails}").alias("removed"),
        total("s.n", f"NOT {in_time} AND {fails}").alias("redundant"),
        total("s.n", "s.failed = this").alias("unique_fails"),
        total("s.good", f"{in_time} AND {fails}").alias("good_lost"),
        total("s.toxic", f"{in_time} AND {fails}").alias("toxic_lost"),
        # In one order of n that start with it among the n filters a document fails, the filter removes it.
        total(f"s.n * ({len(orders)} div length(s.failed))", fails).alias("shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all stored documents by source, with their stored labels."""
    return interactions(failed_filters(documents(spark, tables_dir)), documents(spark, tables_dir, "labels"))
