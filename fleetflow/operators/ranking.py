"""Skew-safe position of each row within its key, in a total order.

A plain ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of
a key to one task; one device can send a large share of all readings, so that
does not scale.  Instead each row also falls into an order bucket (a range of
the leading order column):

1. rows are shuffled once on ``(key, bucket)`` and numbered inside each
   bucket (bounded by the bucket width, not by the key's size);
2. the per-bucket counts form a small summary whose running total per key is
   computed over buckets, never over the rows themselves;
3. the summary joins back on ``(key, bucket)``:
   ``position = rows in earlier buckets + position inside the bucket``.

Rows whose order columns are all equal are copies of one record; with
``drop_copies`` only one of them is kept and numbered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default widths of an order bucket.  A bucket of arrival sequence numbers holds
# at most this many distinct records, whatever the key.
SEQ_BUCKET_WIDTH = 1 << 20
# For broker timestamps (microseconds): one hour per bucket.
TIME_BUCKET_MICROS = 3_600_000_000

_B = "_ff_bucket"
_LOCAL = "_ff_local"
_PREV = "_ff_prev"
_CNT = "_ff_cnt"
_BEFORE = "_ff_before"


def value_bucket(c: Column | str, width: int = SEQ_BUCKET_WIDTH) -> Column:
    """Bucket of a numeric order column: ``floor(value / width)``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col / F.lit(width))


def time_bucket(c: Column | str, width_micros: int = TIME_BUCKET_MICROS) -> Column:
    """Bucket of a timestamp order column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(F.unix_micros(col) / F.lit(width_micros))


def rank_within_key(df: DataFrame, key_cols: list[str], order_cols: list[str],
                    bucket: Column, *, drop_copies: bool = True,
                    pos_col: str = "pos", total_col: str = "total",
                    reuse: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``pos`` (1-based position in ``order_cols`` order within the key) and
    ``total`` (rows in the key).

    ``bucket`` must not decrease along ``order_cols`` (a bucket of the leading
    order column).  Key columns must be non-null; ``key_cols=[]`` ranks the
    whole DataFrame, with the running total taken over the bucket summary only.

    The bucketed rows are read twice (rows and counts); ``reuse`` (such as
    :class:`fleetflow.operators.reuse.Reused`) may keep them between the reads.
    """
    keys = list(key_cols)
    parts = keys + [_B]
    ordered = [F.col(c).asc_nulls_first() for c in order_cols]
    w = Window.partitionBy(*parts).orderBy(*ordered)
    x = df.withColumn(_B, bucket)
    if drop_copies:
        this = F.struct(*order_cols)
        x = (x.select("*", F.dense_rank().over(w).alias(_LOCAL), F.lag(this).over(w).alias(_PREV))
              .where(F.col(_PREV).isNull() | ~F.col(_PREV).eqNullSafe(this))
              .drop(_PREV))
    else:
        x = x.withColumn(_LOCAL, F.row_number().over(w))

    if reuse is not None:
        x = reuse(x)
    per_bucket = x.groupBy(*parts).agg(F.max(_LOCAL).alias(_CNT))
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    running = by_key.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = per_bucket.select(
        *parts,
        F.coalesce(F.sum(_CNT).over(running), F.lit(0)).cast("long").alias(_BEFORE),
        F.sum(_CNT).over(by_key).cast("long").alias(total_col),
    )
    return (x.join(summary, on=parts, how="inner")
             .withColumn(pos_col, (F.col(_BEFORE) + F.col(_LOCAL)).cast("long"))
             .drop(_B, _LOCAL, _BEFORE))


def dense_keys_after(df: DataFrame, order_cols: list[str], bucket: Column, offset: Column | int,
                     key_col: str) -> DataFrame:
    """Number rows ``offset + 1, offset + 2, ...`` in ``order_cols`` order, with no
    gaps, without moving all rows to one task."""
    off = offset if isinstance(offset, Column) else F.lit(offset)
    ranked = rank_within_key(df, [], order_cols, bucket, drop_copies=False,
                             pos_col="_ff_pos", total_col="_ff_total")
    return (ranked.withColumn(key_col, (off + F.col("_ff_pos")).cast("long"))
                  .drop("_ff_pos", "_ff_total"))


def running_totals(df: DataFrame, key_cols: list[str], order: list[Column], bucket: Column,
                   totals: dict[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """Add running totals over each key's rows in ``order``, up to and with the row itself.

    ``totals`` names each new column and gives its aggregate (``F.sum``, ``F.min`` or
    ``F.max``) and what it covers.  ``bucket`` must not decrease along ``order``, and
    keys must be non-null.  A busy key is split as in :func:`rank_within_key`.
    """
    parts = [*key_cols, _B]
    x = df.withColumn(_B, bucket)
    inside = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*key_cols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = x.groupBy(*parts).agg(*[f(c).alias(name) for name, (f, c) in totals.items()]) \
        .select(*parts, *[f(F.col(name)).over(earlier).alias(f"{_BEFORE}_{name}") for name, (f, _) in totals.items()])
    merge = {F.sum: lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), F.min: F.least, F.max: F.greatest}
    local = x.select("*", *[f(c).over(inside).alias(name) for name, (f, c) in totals.items()])
    return local.join(summary, parts) \
        .withColumns({name: merge[f](F.col(f"{_BEFORE}_{name}"), F.col(name)) for name, (f, _) in totals.items()}) \
        .drop(_B, *[f"{_BEFORE}_{name}" for name in totals])
