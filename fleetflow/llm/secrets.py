"""Secrets in text: known forms, and strings that pass tests of randomness.

Known forms are assignments to names such as ``password``, cloud access keys
and long hexadecimal runs.  Other long tokens are tested as symbols of the encoding
they seem to use: a chi-squared test of uniform use of the alphabet, a runs test
about its middle and the correlation of neighbours.
A token is reported if the last two show no structure and its symbols are more
even than text of that length would be by chance, where the chance allowed
follows from the share of false reports wanted in each class: tokens of like
length, with a digit or without, so that long ordinary words do not raise the
bar for the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.llm.storage import documents, set_aside, stored

# Kind, pattern, group whose length counts, least length.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
# Whole tokens, 20 characters or longer.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Encodings by the characters they use, and how much more often than at random
# two characters of ordinary words agree when read as symbols of each.  Letters
# alone have alphabets of their own: in a wider one they lie to one side of the
# middle, which looks like structure in a long token.
ENCODINGS = [
    (r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz", 0.7),
    (r"^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.7),
    (r"^[A-Za-z]{64,}$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 2.2),
    (r"^[0-9]+$", "0123456789", 1.0),
    (r"^[0-9a-f]+$", "0123456789abcdef", 2.0),
    (r"^[0-9A-F]+$", "0123456789ABCDEF", 2.0),
    (r"^[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz", 1.3),
    (r"^[A-Z0-9=]+$", "0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1.3),
    (r"", "+-/0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz", 3.2),
]
FALSE_SHARE = 0.01  # of the reported tokens of a class
STRUCTURE = 3.0     # deviations at which runs or correlation give a token away as not random
BINS_PER_DECADE = 4
BLOCK = 256         # results collected in one array before the next is begun
SPAN = "struct<start: int, place: int, end: int, kind: string>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _before(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of an array of whole numbers, those before it merged (0 for the first).

    Results are collected in blocks, since adding to an array copies it.
    """
    def after(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(merge(F.element_at(done, -1), value)))

    def placed(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), merge))
        return F.flatten(F.zip_with(blocks, F.aggregate(totals, F.array(F.lit(0)), after), lambda block, first: F.when(
            block.isNotNull(), F.slice(F.aggregate(block, F.array(first), after), 1, F.size(block))).otherwise(
            F.expr("CAST(array() AS array<int>)"))))

    return _bound(values, lambda v: _bound(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")), lambda i: F.slice(v, i * BLOCK + 1, BLOCK)), placed))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """``start``, ``end`` (code points, end exclusive), ``length`` of ``group``
    and ``found`` of each match, left to right.  The texts between the matches
    and the matches themselves add up to the positions."""
    whole, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.zip_with(F.slice(between, 1, F.size(whole)), F.arrays_zip(whole.alias("whole"), counted.alias("counted")),
                       lambda gap, m: F.struct(F.length(gap).alias("gap"), m["whole"].alias("found"),
                                               F.length(m["counted"]).alias("length")))

    def place(part: Column, before: Column) -> Column:
        start = before + part["gap"]
        return F.struct(start.alias("start"), (start + F.length(part["found"])).alias("end"), part["length"].alias("length"),
                        part["found"].alias("found"))

    found = _bound(parts, lambda p: F.zip_with(p, _before(F.transform(p, lambda part: part["gap"] + F.length(part["found"])),
                                                          lambda total, n: total + n), place))
    return F.when(text.rlike(pattern), found).otherwise(
        F.expr("CAST(array() AS array<struct<start: int, end: int, length: int, found: string>>)"))


def _deviations(token: Column) -> Column:
    """``even`` (how far the symbols are from text towards uniform, negative is
    more uniform) and ``structure`` (the larger of runs and correlation), in
    standard deviations."""
    def total(values: Column, of: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda done, x: done + of(x))

    def tests(alphabet: str, agreement: float) -> Column:
        k, middle = len(alphabet), (len(alphabet) - 1) / 2

        def measured(letters: Column) -> Column:
            symbols = F.transform(letters, lambda c: F.instr(F.lit(alphabet), c) - 1 - F.lit(middle))
            return _bound(symbols, lambda s: F.struct(
                F.size(s).cast("double").alias("n"),
                total(F.array_distinct(letters), lambda c: F.pow(
                    F.length(token) - F.length(F.replace(token, c, F.lit(""))), F.lit(2))).alias("repeats"),
                total(s, lambda x: (x > 0).cast("double")).alias("high"),
                total(F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)), lambda x, y: x * y),
                      lambda product: product).alias("together"),
                total(F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)), lambda x, y: (x > 0) != (y > 0)),
                      lambda turn: turn.cast("double")).alias("turns")))

        def judged(m: Column) -> Column:
            n, high = m["n"], m["high"]
            even = (m["repeats"] * k / n - n - (k - 1) - n * agreement) / F.sqrt(2.0 * (k - 1) + 4 * n * agreement)
            expected = 2 * high * (n - high) / n + 1
            spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
            correlation = m["together"] / ((k * k - 1) / 12 * F.sqrt(n))
            return F.struct(even.alias("even"), F.greatest(F.abs((m["turns"] + 1 - expected) / spread),
                                                           F.abs(correlation)).alias("structure"))

        return _bound(_bound(F.split(token, ""), measured), judged)

    chosen = tests(*ENCODINGS[-1][1:])
    for pattern, alphabet, agreement in reversed(ENCODINGS[:-1]):
        chosen = F.when(token.rlike(pattern), tests(alphabet, agreement)).otherwise(chosen)
    return chosen


def _scanned(docs: DataFrame) -> DataFrame:
    """Add ``known`` (spans of known forms) and ``tested`` (tokens without structure)."""
    text = F.coalesce("text", F.lit(""))

    def form(place: int, kind: str, pattern: str, group: int, least: int) -> Column:
        return F.transform(F.filter(_matches(text, pattern, group), lambda m: m["length"] >= least), lambda m: F.struct(
            m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    known = F.concat(*(form(i, *rule) for i, rule in enumerate(FORMS)))

    def tested(m: Column) -> Column:
        return _bound(_deviations(m["found"]), lambda found: judged(m, found))

    def judged(m: Column, found: Column) -> Column:
        # Normal tail by its logistic approximation, as a power of ten.
        rare = F.log10(1 + F.exp(F.greatest(-1.5976 * found["even"] - 0.07056 * F.pow(found["even"], 3), F.lit(-30.0))))
        size = F.floor(F.log2(F.length(m["found"]).cast("double"))).cast("int")
        return F.struct(m["start"].alias("start"), m["end"].alias("end"),
                        (2 * size + m["found"].rlike("[0-9]").cast("int")).alias("class"),
                        F.floor(F.least(rare, F.lit(50.0)) * BINS_PER_DECADE).cast("int").alias("bin"),
                        (found["structure"] < STRUCTURE).alias("random"))

    return docs.withColumn("known", F.array_sort(known)) \
        .withColumn("tested", F.transform(_matches(text, TOKEN), tested))


def _thresholds(scanned: DataFrame) -> dict[int, int]:
    """Per class, the least bin whose tokens hold at most
    ``FALSE_SHARE`` false reports (Benjamini-Hochberg over binned chances)."""
    bins = scanned.select(F.explode("tested").alias("t")).groupBy("t.class", "t.bin").count()
    rarer = Window.partitionBy("class").orderBy(F.desc("bin"))
    false = F.sum("count").over(Window.partitionBy("class")) * F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_DECADE)
    return dict(bins.withColumn("reported", F.sum("count").over(rarer)).withColumn("false", false)
                .where(F.col("false") <= FALSE_SHARE * F.col("reported"))
                .groupBy("class").agg(F.min("bin")).collect())  # two rows for each doubling of the length


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in the whole text of each document.

    Returns the columns of ``docs`` and ``secrets``: ``start`` and ``end`` in code
    points, end exclusive, ``kind`` (``assign``, ``access``, ``hex`` or ``random``)
    and ``place``, the position of the kind in this list, ordered by start, then
    place.  Known forms may overlap; random tokens overlap none of them.  A null
    or empty text has no secrets.  A column ``secrets`` of ``docs`` is replaced.
    """
    docs, restored = set_aside(docs.drop("secrets"), "text")
    scanned = stored(_scanned(docs), "secrets")
    least = _thresholds(scanned)
    limit = F.lit(None).cast("int")
    allowed = F.create_map(*(F.lit(x) for pair in least.items() for x in pair)) if least else None

    def reported(t: Column) -> Column:
        bound = F.element_at(allowed, t["class"]) if least else limit
        return t["random"] & F.coalesce(t["bin"] >= bound, F.lit(False)) & ~F.exists(
            "known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))

    more = F.transform(F.filter("tested", reported), lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(FORMS)).alias("place"), t["end"].alias("end"), F.lit("random").alias("kind")))
    return restored(scanned.withColumn("secrets", F.array_sort(F.concat("known", more))), "secrets")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each stored document: counts of the known forms, a digest of
    their spans and all spans as ``kind:start:end``."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["place"] < len(FORMS))

    def number(place: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["place"] == place)).cast("long")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        "doc_id", *(number(i).alias(f"n_{rule[0]}") for i, rule in enumerate(FORMS)),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mark``; ``n_chars``, if there, is counted anew."""
    def clean(letters: Column) -> Column:
        """Each secret's text since the end of all before it, and what follows the last one."""
        ends = _before(F.transform("secrets", lambda s: s["end"]), lambda most, end: F.greatest(most, end))
        kept = F.zip_with("secrets", ends, lambda s, at: F.concat(
            F.array_join(F.slice(letters, at + 1, F.greatest(s["start"] - at, F.lit(0))), ""),
            F.when(s["start"] >= at, F.lit(mark)).otherwise("")))
        last = F.array_max(F.transform("secrets", lambda s: s["end"]))
        return F.concat(F.array_join(kept, ""), F.array_join(F.slice(letters, last + 1, F.size(letters)), ""))

    named, restored = set_aside(docs, "text", "n_chars")
    out = find_secrets(named).withColumn("text", F.when(
        F.size("secrets") > 0, _bound(F.split("text", ""), clean)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return restored(out)
