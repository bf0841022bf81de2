"""The one-or-more pattern: every run of qualifying records per key.

For a key whose qualifying records in order are q1..qk, the pattern (one
looping stage, skip-till-next-match, no time limit) matches exactly the runs
qi..qj with 1 <= i <= j <= k; non-qualifying records in between are skipped
and never end a match.  So there are k(k+1)/2 matches, and the match count that
starts at qi is ``k - i + 1``.

Four output shapes are offered:

* :func:`match_counts` -- compact: one row per qualifying record with its
  ``n_matches``.  Linear in the input; the form alarms are sent in.
* :func:`expand_first_events` -- one row per match taken from its first record,
  duplicates kept (``n_matches`` copies of each record).
* :func:`enumerate_matches` -- one row per match with its first and last record,
  generated from pairs of position blocks so that the quadratic output is
  never shuffled.
* :func:`match_members` -- the records inside chosen matches.

The counting goes through :func:`fleetflow.operators.ranking.rank_within_key`,
so a key that holds a large share of all records is still split across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.operators.ranking import rank_within_key

# Positions that one row asks for when members are listed.
MATCH_BLOCK = 512
# Matches that one row stands for before they are expanded.  These rows are shuffled, and
# their number grows with that of the matches.
MATCHES_PER_ROW = 16_384
# Matches that one task generates, on average.
MATCHES_PER_TASK = 4_000_000


def match_counts(df: DataFrame, key_cols: list[str], order_cols: list[str], cond: Column,
                 bucket: Column, *, n_col: str = "n_matches", keep_rank: bool = False,
                 reuse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Qualifying records (copies counted once) with ``n_matches = k - i + 1``.

    Rows with a null key never match.  The condition is applied before the
    shuffle, which is valid because skipped records never affect a match.
    """
    q = df.where(cond)
    for k in key_cols:
        q = q.where(F.col(k).isNotNull())
    ranked = rank_within_key(q, key_cols, order_cols, bucket, pos_col="_ff_i", total_col="_ff_k", reuse=reuse)
    out = ranked.withColumn(n_col, (F.col("_ff_k") - F.col("_ff_i") + 1).cast("long"))
    if keep_rank:
        return out.withColumnRenamed("_ff_i", "match_pos").withColumnRenamed("_ff_k", "match_total")
    return out.drop("_ff_i", "_ff_k")


def expected_matches(df: DataFrame, key_cols: list[str], cond: Column) -> int:
    """How many matches the keys of ``df`` have, counted without ranking them; copies
    of a record count again, so it is an upper bound.  Runs a small aggregation."""
    k = F.col("count").cast("double")
    per_key = df.where(cond).dropna(subset=key_cols).groupBy(*key_cols).count() if key_cols else df.where(cond).groupBy().count()
    return int(per_key.agg(F.sum(k * (k + 1) / 2)).first()[0] or 0)


def spread(df: DataFrame, cols: list[str], matches: int = 0) -> DataFrame:
    """Spread rows evenly before a step that turns them into ``matches`` rows, so that a
    busy key's share is not generated by one task.  There is a task for every
    ``MATCHES_PER_TASK`` of them, and at least one for each core.  The count is fixed, so
    adaptive coalescing, which only sees the small input, leaves it alone."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-matches // MATCHES_PER_TASK))
    return df.repartition(tasks, *[F.col(c) for c in cols])


def expand_first_events(counted: DataFrame, cols: list[str], n_col: str = "n_matches",
                        spread_by: list[str] | None = None, matches: int = 0, block_size: int = MATCHES_PER_ROW) -> DataFrame:
    """One row per match, taken from the match's first record; the i-th record of
    k appears ``k - i + 1`` times.  The output size is the number of ``matches``
    (see :func:`expected_matches`).

    A record that starts many matches is first copied once for every ``block_size`` of
    them, so that its matches spread over tasks too and no row holds more than a block.
    """
    n = F.col(n_col)
    blocks = counted.where(n > 0).withColumn("_ff_from", F.explode(F.sequence(F.lit(0).cast("long"), n - 1, F.lit(block_size).cast("long"))))
    wide = spread(blocks, [*(spread_by or cols), "_ff_from"], matches)
    size = F.least(n - F.col("_ff_from"), F.lit(block_size)).cast("int")
    return wide.select(*cols, F.explode(F.array_repeat(F.lit(True), size)).alias("_ff_rep")).drop("_ff_rep")


def pair_block(matches: int) -> int:
    """How many records of a key go into one array when blocks of them are paired.

    Larger blocks mean fewer copies on the network, smaller ones let a few tasks come out even.
    """
    return 2048 if matches > 256 * MATCHES_PER_TASK else 512


def paired_blocks(firsts: DataFrame, lasts: DataFrame, on: list[str], matches: int) -> DataFrame:
    """Join two tables of blocks on ``on``, which names a pair of blocks.  Both are dealt by
    it, so that each pair crosses the network once and a busy key's pairs spread over
    tasks.  ``matches`` is about how many rows the pairs are turned into."""
    return spread(firsts, on, matches).join(spread(lasts, on, matches), on)


def enumerate_matches(df: DataFrame, key_cols: list[str], order_cols: list[str], cond: Column,
                      bucket: Column, id_col: str, carry: list[str],
                      block_size: int | None = None) -> DataFrame:
    """One row per match qi..qj: key, ``first_<id>``, ``last_<id>``, ``length``
    and ``first_<c>`` for each carried column.

    The output is quadratic in a key's qualifying records, so it is generated
    where it lands rather than shuffled: each key's records are cut into
    blocks of ``block_size`` consecutive positions (one array per block,
    :func:`pair_block` unless given), every block is paired with itself and each
    later block of its key, and each pair is exploded into its matches.
    """
    matches = expected_matches(df, key_cols, cond)
    size = F.lit(block_size or pair_block(matches))
    counted = match_counts(df, key_cols, order_cols, cond, bucket, keep_rank=True) \
        .withColumn("_ff_blk", F.floor((F.col("match_pos") - 1) / size)) \
        .withColumn("_ff_nblk", F.floor((F.col("match_total") - 1) / size))
    place = [F.col("match_pos").alias("p"), F.col(id_col).alias("id")]
    carried = [F.col(c).alias(f"c{n}") for n, c in enumerate(carry)]
    blocks = counted.groupBy(*key_cols, "_ff_blk", "_ff_nblk")
    firsts = blocks.agg(F.collect_list(F.struct(*place, *carried)).alias("_ff_a")).select(
        *key_cols, F.col("_ff_blk").alias("_ff_ablk"), "_ff_a",
        F.explode(F.sequence("_ff_blk", "_ff_nblk")).alias("_ff_bblk"))
    lasts = blocks.agg(F.collect_list(F.struct(*place)).alias("_ff_b")).select(
        *key_cols, F.col("_ff_blk").alias("_ff_bblk"), "_ff_b",
        F.explode(F.sequence(F.lit(0).cast("long"), "_ff_blk")).alias("_ff_ablk"))
    pairs = paired_blocks(firsts, lasts, [*key_cols, "_ff_ablk", "_ff_bblk"], matches)
    a, b = F.col("_ff_x"), F.col("_ff_y")
    return (pairs.select(*key_cols, F.explode("_ff_a").alias("_ff_x"), "_ff_b")
                 .select(*key_cols, "_ff_x", F.explode("_ff_b").alias("_ff_y"))
                 .where(a["p"] <= b["p"])
                 .select(*key_cols, a["id"].alias(f"first_{id_col}"),
                         *[a[f"c{n}"].alias(f"first_{c}") for n, c in enumerate(carry)],
                         b["id"].alias(f"last_{id_col}"),
                         (b["p"] - a["p"] + 1).cast("long").alias("length")))


def pairs_with_new(df: DataFrame, key: str, id_col: str, carry: str, new: str, block_size: int | None = None) -> DataFrame:
    """Each record where ``new`` holds, paired with every older record of its key and, once,
    with each new one and itself: key, ``first_<id>``, ``end_<id>`` and ``first_<carry>``,
    in the order of ``id_col``, which identifies a record.

    Records are dealt into blocks of about ``block_size``, and blocks are paired as
    in :func:`enumerate_matches`.  Runs a small aggregation.
    """
    per_key = df.groupBy(key).agg(F.count("*").alias("_ff_n"), F.count_if(new).alias("_ff_m")).where("_ff_m > 0")
    matches = int(per_key.agg(F.sum(F.col("_ff_n").cast("double") * F.col("_ff_m"))).first()[0] or 0)
    ablks, bblks = (F.ceil(F.col(c) / F.lit(block_size or pair_block(matches))) for c in ("_ff_n", "_ff_m"))
    sized = df.join(per_key.select(key, ablks.alias("_ff_ablks"), bblks.alias("_ff_bblks")), key)

    def blocks(rows: DataFrame, side: str, other: str) -> DataFrame:
        dealt = rows.withColumn(f"_ff_{side}blk", F.pmod(F.xxhash64(id_col), f"_ff_{side}blks"))
        return dealt.groupBy(key, f"_ff_{side}blk", f"_ff_{other}blks") \
            .agg(F.collect_list(F.struct(F.col(id_col).alias("id"), F.col(carry).alias("c"), F.col(new).alias("new"))).alias(f"_ff_{side}")) \
            .withColumn(f"_ff_{other}blk", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"_ff_{other}blks") - 1))) \
            .drop(f"_ff_{other}blks")

    pairs = paired_blocks(blocks(sized, "a", "b"), blocks(sized.where(new), "b", "a"), [key, "_ff_ablk", "_ff_bblk"], matches)
    a, b = F.col("_ff_x"), F.col("_ff_y")
    return (pairs.select(key, F.explode("_ff_b").alias("_ff_y"), "_ff_a")
                 .select(key, "_ff_y", F.explode("_ff_a").alias("_ff_x"))
                 .where(~a["new"] | (a["id"] <= b["id"]))
                 .select(key, F.least(a["id"], b["id"]).alias(f"first_{id_col}"), F.greatest(a["id"], b["id"]).alias(f"end_{id_col}"),
                         F.when(a["id"] <= b["id"], a["c"]).otherwise(b["c"]).alias(f"first_{carry}")))


def match_members(df: DataFrame, key_cols: list[str], order_cols: list[str], cond: Column, bucket: Column, id_col: str,
                  matches: DataFrame, block_size: int = MATCH_BLOCK) -> DataFrame:
    """One row per member of each of ``matches`` (keys, ``first_<id>`` and ``last_<id>``,
    as :func:`enumerate_matches` returns them): its ``place`` in the match, from 1,
    and its record.

    A match may hold any share of a key's records, so members are rows, not a
    list: each match asks for the blocks of positions it covers, and a long one
    is put together by many tasks.  Bounds that no match has give no rows.
    """
    first, last = f"first_{id_col}", f"last_{id_col}"
    placed = match_counts(df, key_cols, order_cols, cond, bucket, keep_rank=True).drop("n_matches", "match_total")
    bounds = matches.select(*key_cols, first, last).distinct()
    for end in (first, last):
        bounds = bounds.join(placed.select(*key_cols, F.col(id_col).alias(end), F.col("match_pos").alias(f"_ff_{end}")),
                             [*key_cols, end])
    block = F.floor((F.col("match_pos") - 1) / F.lit(block_size))
    asked = bounds.where(F.col(f"_ff_{first}") <= F.col(f"_ff_{last}")).withColumn("_ff_block", F.explode(F.sequence(
        *[F.floor((F.col(f"_ff_{end}") - 1) / F.lit(block_size)) for end in (first, last)])))
    return asked.join(placed.withColumn("_ff_block", block), [*key_cols, "_ff_block"]) \
        .where(F.col("match_pos").between(F.col(f"_ff_{first}"), F.col(f"_ff_{last}"))) \
        .withColumn("place", F.col("match_pos") - F.col(f"_ff_{first}") + 1) \
        .drop("_ff_block", f"_ff_{first}", f"_ff_{last}", "match_pos")
