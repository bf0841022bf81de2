"""Runs of neighbouring records: the longest stretches in which all of them qualify.

Unlike the one-or-more pattern, which skips what does not qualify, a run ends
there, so every record takes part.  A busy key is split like in
:mod:`fleetflow.operators.ranking`: runs are found inside order buckets, and only
those that touch the edge of a bucket are compared with the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B, _RUN, _ENDS, _FITS = "_ff_bucket", "_ff_run", "_ff_ends", "_ff_fits"


def neighbour_runs(df: DataFrame, key_cols: list[str], order_cols: list[str], cond: Column, bucket: Column,
                   peak_col: str) -> DataFrame:
    """One row per run: the keys, ``first`` and ``last`` (structs of ``order_cols``),
    ``n`` records and ``peak``, their largest ``peak_col``.

    ``bucket`` must not decrease along ``order_cols``.  Records of a key that are
    equal in all ``order_cols`` are copies and count once.
    """
    this = F.struct(*order_cols)
    inside = Window.partitionBy(*key_cols, _B)
    ordered = inside.orderBy(*order_cols)
    previous, following = F.lag(this).over(ordered), F.lead(this).over(ordered)
    rows = df.select(*key_cols, *order_cols, peak_col, F.coalesce(cond, F.lit(False)).alias(_FITS), bucket.alias(_B)) \
        .withColumn("_ff_previous", previous).where(~F.col("_ff_previous").eqNullSafe(this)).drop("_ff_previous")

    # A run is numbered by the records before it that end one.  The last record of a bucket
    # stays even if it does not qualify: it tells the next bucket that nothing is carried over.
    ends = F.when(F.col(_FITS), 0).otherwise(1)
    found = rows.select("*", F.sum(ends).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias(_RUN),
                        F.sum(ends).over(inside).alias(_ENDS), following.alias("_ff_following")) \
        .where(F.col(_FITS) | F.col("_ff_following").isNull()) \
        .groupBy(*key_cols, _B, _RUN, _ENDS) \
        .agg(F.count_if(_FITS).alias("n"), F.min(this).alias("first"), F.max(this).alias("last"), F.max(peak_col).alias("peak"))
    result = [*key_cols, "first", "last", "n", "peak"]
    at_edge = (F.col(_RUN) == 0) | (F.col(_RUN) == F.col(_ENDS))
    whole = found.where(~at_edge).select(result)

    # At most two rows of each bucket.
    by_bucket = Window.partitionBy(*key_cols).orderBy(_B, _RUN)
    carried = (F.col(_RUN) == 0) & F.coalesce(F.lag("n").over(by_bucket) > 0, F.lit(False))
    joined = found.where(at_edge).withColumn("_ff_new", F.when(carried, 0).otherwise(1)) \
        .withColumn("_ff_chain", F.sum("_ff_new").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*key_cols, "_ff_chain") \
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.max("peak").alias("peak")) \
        .where("n > 0").select(result)
    return whole.unionByName(joined)
