"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents: beginnings of words, and whole
words of two or three letters, that toxic documents hold far more often than
others, weighted by how much more.  Pairs of words around them that clean
documents hold as often are learned as exception phrases.  Texts
and lexicon are folded first, so that look-alike letters, accents and digits
used as letters do not hide a word.  An Aho-Corasick automaton finds all
entries in one pass; a longer entry of harmless use, or an exception phrase,
takes precedence over an entry inside it.  The weights found, in total and for
the length of the text, give the score through a logistic curve fitted on the
same labelled documents.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm.storage import documents, set_aside, stored

# Documents the lexicon and the curve are learned from, about; more labels are thinned out by hash.
MOST_LABELLED = 40_000
MOST_ENTRIES = 20_000  # of each kind, the surest first: the model goes to every worker
LENGTHS = range(4, 9)  # letters of a word's beginning
WHOLE = "|"            # ends an entry that is a whole word
HELD = 100_000         # entries a worker counts before it passes them on
SURE = 1.5             # lower bound of the log ratio that makes an entry
EVEN = 0.5             # log ratio below which a longer entry counts as harmless

# Characters read as a Latin letter: digits and signs, then Cyrillic and Greek
# letters of the same shape.  Small l, i and the digit 1 are one letter.
LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "l": "i", "ß": "s",
               "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
               "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n", "α": "a", "β": "b", "ε": "e",
               "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i"}


@cache
def _folds() -> dict[int, str]:
    table = {}
    for code in [*range(0x80, 0x250), *range(0xFF10, 0xFF5B)]:  # accented and full-width letters
        plain = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if plain.isascii() and plain.isalnum():
            table[code] = LOOK_ALIKES.get(plain, plain)
    table |= dict.fromkeys([0x200B, 0x200C, 0x200D, 0x00AD, *range(0x300, 0x370)], "")  # invisible marks
    return table | {ord(c): plain for c, plain in LOOK_ALIKES.items()}


def fold(text: str) -> str:
    """Lower case, with look-alikes of Latin letters replaced."""
    return text.lower().translate(_folds())


class Model(NamedTuple):
    """``entries`` weigh beginnings of words, short words with ``WHOLE`` behind them, and
    exception phrases (0); ``curve`` has the factors of total weight, of weight for the length, and the constant."""
    entries: dict[str, float]
    curve: tuple[float, float, float]


def _automaton(entries: dict[str, float]) -> ahocorasick.Automaton | None:
    found = ahocorasick.Automaton()
    for entry, weight in entries.items():
        text = entry.removesuffix(WHOLE)
        found.add_word(text, (len(text), weight, text != entry))
    found.make_automaton()
    return found if entries else None


def _features(texts: pa.Array, entries: dict[str, float]) -> np.ndarray:
    """Per text, the logarithms of its total weight and of its weight for the length."""
    automaton = _automaton(entries)
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        text = fold(text.as_py() or "")
        if automaton is None or not text:
            continue
        longest: dict[int, tuple[int, float]] = {}
        for end, (length, weight, whole) in automaton.iter(text):
            start = end - length + 1
            if (start == 0 or not text[start - 1].isalpha()) and not (whole and text[end + 1:end + 2].isalpha()):
                longest[start] = (length, weight)  # ends come in order, so the longest is last
        total, clear = 0.0, 0
        for start in sorted(longest):
            length, weight = longest[start]
            if start >= clear:
                total += weight
                if weight == 0:
                    clear = start + length
        out[i] = np.log1p(total), np.log1p(1000 * total / (len(text) + 100))
    return out


def _beginnings(text: str) -> set[str]:
    words = set(re.findall(r"[^\W\d_]{2,}", text))
    return {w[:n] for w in words for n in LENGTHS if n <= len(w)} | {w + WHOLE for w in words if len(w) < LENGTHS[0]}


def _phrases(entries: dict[str, float]) -> Callable[[str], set[str]]:
    """Finds the pairs of words, one space apart, of which one is an entry."""
    def found(text: str) -> set[str]:
        known = {w for w in set(re.findall(r"[^\W\d_]{2,}", text))
                 if w + WHOLE in entries or any(w[:n] in entries for n in LENGTHS)}
        return {f"{a} {b}" for a, b in re.findall(r"(?<![^\W\d_])([^\W\d_]+) (?=([^\W\d_]+))", text)
                if a in known or b in known} if known else set()
    return found


def _entry_counts(batches: Iterable[pa.RecordBatch], parts: Callable[[str], set[str]]) -> Iterator[pa.RecordBatch]:
    """Counts of entries by label; an entry comes again for every ``HELD`` or so of them."""
    def rows(held):
        entries = list(held[0].keys() | held[1].keys())
        return pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *(
            pa.array([held[k][e] for e in entries], pa.int64()) for k in (1, 0))], names=["entry", "toxic", "clean"])

    held = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            held[toxic.as_py()].update(parts(fold(text.as_py() or "")))
            if sum(map(len, held)) > HELD:
                yield rows(held)
                held = (Counter(), Counter())
    yield rows(held)


def _counted(sample: DataFrame, parts: Callable[[str], set[str]]) -> DataFrame:
    """``(entry, toxic, clean)``: how many documents of either label have each of their ``parts``."""
    def run(batches):
        return _entry_counts(batches, parts)

    return sample.select("text", "toxic").mapInArrow(run, "entry string, toxic long, clean long") \
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, lightly held back."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.05, 0.05, 0.01])
        w += np.clip(np.linalg.solve(bend, x.T @ (toxic - p) - np.array([0.05, 0.05, 0.01]) * w), -3, 3)
    return tuple(w.tolist())


def learn(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = ()) -> Model:
    """Learn from documents with a label (``doc_id``, ``toxic`` 0 or 1) in ``labels``.

    ``exceptions`` are phrases in which no entry counts, besides those learned.  At most about
    ``MOST_LABELLED`` labelled documents are used, chosen by hash, so learning
    takes the same time whatever the corpus, and at most ``MOST_ENTRIES`` words and
    as many harmless words and phrases are kept.  A document labelled twice is
    toxic if one label says so; null ids and labels are ignored.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id") \
        .agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    share = min(1.0, MOST_LABELLED / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is bounded: 12 bytes a row, half a megabyte in all.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    size = dict(sample.groupBy("toxic").count().collect())
    none = Model({fold(e): 0.0 for e in exceptions if e}, (0.0, 0.0, -20.0))
    if not size.get(1) or not size.get(0):
        return none
    ratio = F.log((F.col("toxic") + 0.5) / (size[1] + 1)) - F.log((F.col("clean") + 0.5) / (size[0] + 1))
    seen = stored(_counted(sample, _beginnings), "beginnings").withColumn("ratio", ratio) \
        .withColumn("spread", F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)))
    strong = seen.where(F.col("ratio") - 1.96 * F.col("spread") > SURE) \
        .orderBy(F.desc(F.col("ratio") - 1.96 * F.col("spread")), "entry").limit(MOST_ENTRIES)
    entries: dict[str, float] = {}
    for row in sorted(strong.collect(), key=lambda r: (len(r["entry"]), r["entry"])):
        shorter = [entries[row["entry"][:n]] for n in LENGTHS if row["entry"][:n] in entries]
        if not shorter or row["ratio"] > shorter[-1] + 0.5:
            entries[row["entry"]] = row["ratio"]
    if not entries:
        return none
    # Longer beginnings that clean documents use as often are exceptions.
    within = F.lit(False)
    for n in LENGTHS:
        if some := [e for e in entries if len(e) == n]:
            within |= (F.length("entry") > n) & F.substring("entry", 1, n).isin(some)
    harmless = seen.where(within & (F.col("ratio") < EVEN) & (F.col("clean") >= 3)).orderBy(F.desc("clean"), "entry")
    phrases = _counted(sample, _phrases(dict(entries))).where((ratio < EVEN) & (F.col("clean") >= 3)) \
        .orderBy(F.desc("clean"), "entry")
    entries |= {r["entry"]: 0.0 for rows in (harmless, phrases) for r in rows.limit(MOST_ENTRIES).collect()} | none.entries

    def measure(batches):
        for batch in batches:
            features = _features(batch["text"], entries)
            yield pa.RecordBatch.from_arrays([pa.array(features[:, 0]), pa.array(features[:, 1]), batch["toxic"]],
                                             names=["total", "dense", "toxic"])

    table = sample.mapInArrow(measure, "total double, dense double, toxic int").toArrow()
    features = np.column_stack([table["total"].to_numpy(), table["dense"].to_numpy()])
    return Model(entries, _fit(features, table["toxic"].to_numpy().astype(float)))


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """The columns of ``docs`` and ``score``: the chance, from 0 to 1, that the text is toxic.

    Only ``text`` counts.  A null or empty text scores as one without any entry.
    A column ``score`` of ``docs`` is replaced.
    """
    docs = docs.drop("score")
    total, dense, constant = model.curve

    def run(batches):
        for batch in batches:
            features = _features(batch["text"], model.entries)
            score = 1 / (1 + np.exp(-np.clip(features @ np.array([total, dense]) + constant, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)


def _in_fold(fold_number: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == fold_number, F.lit(False))


def held_out_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all stored documents, learned from the labels of three quarters of them."""
    docs = documents(spark, tables_dir)
    model = learn(docs, documents(spark, tables_dir, "labels").where(~_in_fold(2)))
    return toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", _in_fold(2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.3) -> DataFrame:
    """The documents that score below ``most``."""
    model = learn(docs, labels)
    docs, restored = set_aside(docs, "text")
    return restored(toxicity_scores(docs, model).where(F.col("score") < most))
