"""Bigram language model in a log-frequency Bloom filter.

Words and word pairs are counted once over the whole training text.  A count is
quantised to a level on a logarithmic scale, and the filter holds one entry for
every level up to it; probing level after level until one is missing recovers
it.  The filter grows with the corpus.  It is broadcast in parts of
``MOST_SEGMENTS``, each a range of hashes, and a worker that scores texts holds
one part at a time.

Exact word counts, for the plain reference score, do not fit a filter: the most
frequent words go to every worker, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm.storage import documents, stored, typed
from fleetflow.llm.words import long_lists, mixed, sequence_hashes, split_words, text_blocks, word_hashes

BEGIN, END = np.uint64(0x9AE16A3B2F90404F), np.uint64(0xC949C7DEC0DEB0B5)
LEVELS = 96                # counts up to 2**48
SEGMENT_BITS = 1 << 19     # 64 KB
MOST_SEGMENTS = 1024       # 64 MB: the most that a worker holds of the filter
BITS_PER_ENTRY, PROBES = 10, 4
COMMON_WORDS = 1_000_000   # exact counts broadcast, 16 MB at most
HELD = 1_000_000           # hashes a worker collects before it sums them up
LOOKED_UP = 1_000_000      # tokens a worker collects before it looks them up part by part
PROBED = 1 << 17           # hashes probed at a time


def _level(counts: np.ndarray) -> np.ndarray:
    return np.floor(2 * np.log2(counts) + 1e-9).astype(np.int64)


def _token_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: token hashes (an end after each text's words), each token's
    predecessor, the first token of each text, and a key of each text."""
    for _, _, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, lower=True)
        hashes = word_hashes(words)
        tokens = np.insert(hashes, words.first[1:], END)
        first = words.first + np.arange(len(words.first))
        before = np.empty_like(tokens)
        before[1:] = tokens[:-1]
        before[first[:-1]] = BEGIN
        yield tokens, before, first, sequence_hashes(hashes, words.first[:-1], words.first[1:])


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, which = np.unique(np.concatenate(keys), return_inverse=True)
    return values, np.bincount(which, weights=np.concatenate(counts)).astype(np.int64)


def _partial_counts(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs, summed up for every ``HELD`` tokens or so."""
    held = {1: [], 2: []}

    def emit():
        for size, arrays in held.items():
            joined = np.concatenate(arrays)
            arrays.clear()
            values, counts = np.unique(joined, return_counts=True)
            part = ((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(parts + 1))
            some = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                pa.array(some.astype(np.int32)), pa.array(np.full(len(some), size, np.int32)),
                long_lists([values[cuts[i]:cuts[i + 1]] for i in some]),
                long_lists([counts[cuts[i]:cuts[i + 1]] for i in some])], names=["part", "size", "keys", "counts"])

    total = 0
    for batch in batches:
        for tokens, before, _, _ in _token_blocks(batch["text"]):
            held[1].append(tokens)
            held[2].append(_pairs(before, tokens))
            total += len(tokens)
            if total >= HELD:
                yield from emit()
                total = 0
    if total:
        yield from emit()


def _count(docs: DataFrame, parts: int) -> DataFrame:
    """Counts of words (``size`` 1) and of pairs (``size`` 2), as arrays: a row
    for each part of the hash range."""
    def partial(batches):
        return _partial_counts(batches, parts)

    def whole(table: pa.Table) -> pa.Table:
        size = table["size"][0].as_py()
        keys, counts = (table[c].combine_chunks().flatten().to_numpy() for c in ("keys", "counts"))
        keys, counts = _summed([keys.view(np.uint64)], [counts])
        return pa.table({"size": pa.array([size], pa.int32()), "keys": long_lists([keys]), "counts": long_lists([counts])})

    lists = "size int, keys array<long>, counts array<long>"
    return docs.select("text").mapInArrow(partial, f"part int, {lists}").groupBy("part", "size") \
        .applyInArrow(whole, lists)


def _by_level(counts: DataFrame) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """How many different words (1) and pairs (2) have a count of each level, and their counts in total."""
    def partial(batches):
        types, tokens = np.zeros((3, LEVELS), np.int64), np.zeros((3, LEVELS), np.int64)
        for batch in batches:
            for size, count in zip(batch["size"].to_pylist(), batch["counts"], strict=True):
                count = count.values.to_numpy()
                types[size] += np.bincount(_level(count), minlength=LEVELS)
                tokens[size] += np.bincount(_level(count), weights=count, minlength=LEVELS).astype(np.int64)
        size, level = np.nonzero(types)
        yield pa.RecordBatch.from_arrays([pa.array(size), pa.array(level), pa.array(types[size, level]),
                                          pa.array(tokens[size, level])], names=["size", "level", "types", "tokens"])

    rows = counts.select("size", "counts").mapInArrow(partial, "size long, level long, types long, tokens long") \
        .groupBy("size", "level").agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens")).collect()
    found = {c: {1: np.zeros(LEVELS, np.int64), 2: np.zeros(LEVELS, np.int64)} for c in ("types", "tokens")}
    for row in rows:
        for c in found:
            found[c][row["size"]][row["level"]] = row[c]
    return found["types"], found["tokens"]


class Filter:
    """The filter's segment count, and its bits as broadcast parts of ``width`` segments."""

    def __init__(self, segments: int, width: int):
        self.segments, self.width = segments, width
        self.parts: list[Broadcast] = []

    def places(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The segment of each key and its bits there, for one level."""
        segment = ((keys >> np.uint64(32)) * np.uint64(self.segments)) >> np.uint64(32)
        seed = mixed(keys + np.uint64((level + 1) * 0x24BAED4963EE407))
        low, high = seed & np.uint64(0xFFFFFFFF), (seed >> np.uint64(32)) | np.uint64(1)
        return segment.astype(np.int64), np.stack([((low + np.uint64(i) * high) % np.uint64(SEGMENT_BITS)).astype(np.int64)
                                                   for i in range(PROBES)])

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, -1 where even the least is missing."""
        found = np.full(len(keys), -1, np.int8)
        order = np.argsort(keys) if len(self.parts) > 1 else np.arange(len(keys))
        # The first hash of each part: parts are ranges of hashes.
        starts = [((i * self.width << 32) + self.segments - 1) // self.segments << 32 for i in range(1, len(self.parts))]
        cuts = [0, *np.searchsorted(keys[order], np.array(starts, np.uint64)).tolist(), len(keys)]
        for i, part in enumerate(self.parts):
            for low in range(cuts[i], cuts[i + 1], PROBED):
                ahead = order[low:min(low + PROBED, cuts[i + 1])]
                for level in range(LEVELS):
                    if not len(ahead):
                        break
                    segment, places = self.places(keys[ahead], level)
                    places += (segment - i * self.width) * SEGMENT_BITS
                    held = np.ones(len(ahead), bool)
                    for place in places:
                        held &= (part.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
                    ahead = ahead[held]
                    found[ahead] = level
            if len(self.parts) > 1 and getattr(part, "_path", None):
                vars(part).pop("_value", None)  # the worker reads the part from its disk again when needed
        return found


def _build(counts: DataFrame, types: dict[int, np.ndarray]) -> Filter:
    """Fill the filter in Spark, one task per range of segments."""
    entries = int(((types[1] + types[2]) * np.arange(1, LEVELS + 1)).sum())
    shape = Filter(entries * BITS_PER_ENTRY // SEGMENT_BITS + 1, MOST_SEGMENTS)

    def fill(batches):
        for batch in batches:
            for keys, count in zip(batch["keys"], batch["counts"], strict=True):
                keys, top = keys.values.to_numpy().view(np.uint64), _level(count.values.to_numpy())
                filled: dict[int, np.ndarray] = {}
                for level in range(int(top.max(initial=-1)) + 1):
                    segment, places = shape.places(keys[top >= level], level)
                    for s in np.unique(segment).tolist():
                        bits = filled.setdefault(s, np.zeros(SEGMENT_BITS, bool))
                        bits[places[:, segment == s].ravel()] = True
                for s, bits in filled.items():
                    yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array(
                        [np.packbits(bits, bitorder="little").tobytes()], pa.binary())], names=["segment", "bits"])

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(SEGMENT_BITS // 8, np.uint8)
        for part in parts:
            for value in part["bits"]:
                bits |= np.frombuffer(value.as_buffer(), np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([bits.tobytes()], pa.binary())],
                                         names=["segment", "bits"])

    # In order within each file, so that a part is read without the others.
    segments = stored(counts.select("keys", "counts").mapInArrow(fill, "segment int, bits binary").groupBy("segment")
                      .applyInArrow(merge, "segment int, bits binary").sortWithinPartitions("segment"), "filter")
    parts = []
    for low in range(0, shape.segments, shape.width):
        bits = np.zeros((min(shape.width, shape.segments - low), SEGMENT_BITS // 8), np.uint8)
        for row in segments.where(F.col("segment").between(low, low + len(bits) - 1)).toLocalIterator():
            bits[row["segment"] - low] = np.frombuffer(row["bits"], np.uint8)
        parts.append(counts.sparkSession.sparkContext.broadcast(bits.ravel()))
    shape.parts = parts
    return shape


def _common(counts: DataFrame, types: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The least level whose words are few enough to broadcast, and those words' counts."""
    above = np.cumsum(types[::-1])[::-1]
    level = int(np.argmax(np.append(above, 0) <= COMMON_WORDS))

    def pick(batches):
        for batch in batches:
            for keys, count in zip(batch["keys"], batch["counts"], strict=True):
                keys, count = keys.values, count.values
                chosen = pa.array(_level(count.to_numpy()) >= level)
                yield pa.RecordBatch.from_arrays([keys.filter(chosen), count.filter(chosen)], names=["key", "n"])

    table = counts.where("size = 1").select("keys", "counts").mapInArrow(pick, "key long, n long").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return level, keys[order], table["n"].to_numpy()[order]


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score each text by a model of the words of the rows where ``training`` holds.

    Words are separated by ASCII white space and compared without ASCII case; an
    end follows the words of each text and counts as a token.  Returns, per row,
    ``doc_id, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``: log10 probabilities of the text, by exact word
    frequencies with 0.1 added to each count, and by the smoothed bigram model.
    In both, all unseen words share one place in the vocabulary.

    Null and empty texts consist of an end.  Repeated rows each count and score.
    Without training text every token is unseen and both models are certain of it.
    """
    spark = docs.sparkSession
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = stored(_count(docs.where(training), parts), "ngrams")
    types, tokens = _by_level(counts)
    total, vocabulary = int(tokens[1].sum()), int(types[1].sum())
    common_level, common, common_counts = _common(counts, types[1])
    shared = spark.sparkContext.broadcast((common, common_counts))
    model = _build(counts, types)
    unseen = max(int(types[1][0]), 1) / max(total, 1)  # share of words seen once (Good and Turing)
    # The mean count of each level; a level without words is reached by chance only and stands for the one below.
    filled = np.maximum.accumulate(np.where(types[1] > 0, np.arange(LEVELS), 0))
    mean = tokens[1][filled] / np.maximum(types[1][filled], 1)
    texts = docs.where(training).count()

    word_chance = np.append(mean * (1 - min(unseen, 0.5)) / max(total, 1), min(unseen, 1.0))  # level -1 is the last
    most = np.append(2 ** ((np.arange(LEVELS) + 1) / 2), 0)

    def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, which = np.unique(keys, return_inverse=True)
        return values, which.astype(np.int32)

    def score(batches):
        held, size = [], 0
        for batch in batches:
            done = 0
            for tokens, before, first, keys in _token_blocks(batch["text"]):
                held.append((batch["doc_id"].slice(done, len(keys)), keys, first, *numbered(tokens),
                             *numbered(_pairs(before, tokens))))
                done += len(keys)
                size += len(tokens)
                if len(model.parts) == 1 or size >= LOOKED_UP:
                    yield from rated(held)
                    held, size = [], 0
        if held:
            yield from rated(held)

    def rated(blocks):
        common, common_counts = shared.value
        levels, done = model.levels(np.concatenate([k for block in blocks for k in (block[3], block[5])])), 0
        for ids, keys, first, words, which, pairs, of in blocks:
            level = levels[done:done + len(words)][which]
            pair = levels[done + len(words):done + len(words) + len(pairs)][of]
            done += len(words) + len(pairs)
            history = np.full_like(level, -1)
            history[1:] = level[:-1]
            seen = most[history]
            seen[first[:-1]] = texts
            trust = 0.6 * seen / (seen + 10)
            pair_chance = np.where(pair >= 0, np.minimum(2.0 ** (pair / 2) / np.maximum(seen, 1), 1), 0)
            chance = np.log10(trust * pair_chance + (1 - trust) * word_chance[level])
            at = np.minimum(np.searchsorted(common, words), max(len(common) - 1, 0))
            exact = common[at] == words if len(common) else np.zeros(len(words), bool)
            n = np.where(exact, common_counts[at] if len(common) else 0, 0)[which]
            rare = n == 0
            owner = np.repeat(np.arange(len(keys)), np.diff(first))
            lists = np.searchsorted(owner[rare], np.arange(len(keys) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(keys.view(np.int64)), pa.array(np.diff(first)),
                pa.array(np.add.reduceat((~rare).astype(np.int64), first[:-1])),
                pa.array(np.add.reduceat(np.where(rare, 0.0, np.log10(n + 0.1)), first[:-1])),
                pa.array(np.add.reduceat(chance, first[:-1])),
                pa.ListArray.from_arrays(pa.array(lists), pa.array(words[which[rare]].view(np.int64)))],
                names=["doc_id", "text_key", "n_tokens", "known", "logs", "score", "rare"])

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {typed(docs, 'doc_id')}, text_key long, n_tokens long, known long, logs double, score double, "
               "rare array<long>"), "scores")
    # Words too rare to broadcast: one row per text and word, met by the counts.
    rest = counts.where("size = 1").select(F.explode(F.arrays_zip("keys", "counts")).alias("w")) \
        .select(F.col("w.keys").alias("word"), F.col("w.counts").alias("n")).where(F.col("n") < 2 ** (common_level / 2 + 0.5))
    words = scored.where("size(rare) > 0").dropDuplicates(["doc_id", "text_key"]).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.explode("rare").alias("word"))
    added = words.join(rest, "word", "left").groupBy("id", "key").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_logs"))
    norm = float(np.log10(total + 0.1 * (vocabulary + 1)))
    return scored.join(added, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"), "score")


def held_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all stored documents by a model of nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_texts(documents(spark, tables_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
