"""Mixing sources to target weights by pivotal rounding.

A source's target gives each of its documents the same fractional number of
copies.  The whole part is taken outright.  The fractions are rounded in pairs:
word mass moves at random from one document to the other, with unchanged
expectation, until one of them is wholly in or out; the other goes on.  Bounded
groups of a source round at once and hand on one fractional document each,
which round in the next level, down to one document per source.  The words
taken therefore miss a source's target by less than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.llm.storage import documents, set_aside, stored

MOST_COPIES = 3
GROUP = 256  # documents rounded by one task step
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(rows: DataFrame) -> DataFrame:
    """``source, source_size, target`` from the ``size`` of each document.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    The whole size is shared by weight; what would lift a source above three
    times its size goes to the others.  The windows run over one row per source.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("weight", (place - 1) % 3 + 1).withColumn("most", MOST_COPIES * F.col("source_size"))
    # Sources that reach their limit first come first; each is limited if an
    # equal share of what the earlier ones leave would lift it above the limit.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    limited = weighed.withColumn("limited", F.col("most") * F.sum("weight").over(rest) <= left * F.col("weight"))
    share = (F.sum("source_size").over(everywhere) - F.sum(F.when(F.col("limited"), F.col("most")).otherwise(0))
             .over(everywhere)) / F.sum(F.when(~F.col("limited"), F.col("weight"))).over(everywhere)
    return limited.select("source", "source_size", F.when(F.col("limited"), F.col("most").cast("double"))
                          .otherwise(F.col("weight") * share).alias("target"))


def _chance(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _unit(u: Column, part: Column) -> Column:
    return F.struct(u["size"].alias("size"), u["doc_id"].alias("doc_id"), u["text_key"].alias("text_key"),
                    part.cast("double").alias("part"))


def _paired(state: Column, b: Column) -> Column:
    """One pivotal step between the open document ``a`` and the next, ``b``."""
    a = state["open"]
    p, q, s, t = a["part"], b["part"], a["size"], b["size"]
    up, down = F.least((1 - p) * s, q * t), F.least(p * s, (1 - q) * t)  # words that can move to a, or from it
    to_a = _chance(F.lit("pair"), a["doc_id"], a["text_key"], b["doc_id"], b["text_key"]) * (up + down) < down
    full, empty = (1 - p) * s <= q * t, p * s <= (1 - q) * t  # a ends whole, or out, rather than b
    a_done = F.when(to_a, full).otherwise(empty)
    done = F.when(a_done, _unit(a, F.when(to_a, 1.0).otherwise(0.0))).otherwise(
        _unit(b, F.when(to_a, 0.0).otherwise(1.0)))
    still = F.when(a_done, _unit(b, F.when(to_a, q - up / t).otherwise(q + down / t))).otherwise(
        _unit(a, F.when(to_a, p + up / s).otherwise(p - down / s)))
    return F.struct(F.concat(state["done"], F.array(done)).alias("done"), still.alias("open"))


def _rounded(units: DataFrame) -> DataFrame:
    """Round the fraction of each ``unit`` (by ``source``) to 0 or 1.

    Long documents come first, so that mostly short ones stay open to the end.
    The last one of a source goes to the nearer side.
    """
    most = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    out = units.limit(0)
    while most:
        groups = units.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count("*") / GROUP).alias("groups"))
        dealt = units.join(groups, F.col("source").eqNullSafe(F.col("of"))) \
            .withColumn("nth", F.pmod(F.xxhash64("unit"), "groups"))
        start = F.struct(F.slice("units", 1, 0).alias("done"), F.element_at("units", 1).alias("open"))
        folded = stored(dealt.groupBy("source", "nth").agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units")).select(
            "source", F.aggregate(F.slice("units", 2, F.size("units")), start, _paired).alias("state")), "rounded")
        out = out.unionByName(folded.select("source", F.explode("state.done").alias("unit")))
        units = folded.select("source", F.col("state.open").alias("unit"))
        most = 0 if most <= GROUP else -(-most // GROUP)
    return out.unionByName(units.select("source", _unit(F.col("unit"), F.round("unit.part")).alias("unit")))


def _mixed(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id, source, text_key, size``) with ``source_size``, ``target`` and ``copies``."""
    targets = stored(source_targets(rows), "targets").withColumnRenamed("source", "of")
    share = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    aimed = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("share", share).drop("of")
    units = aimed.where("size > 0 AND share > floor(share)").groupBy("source", "doc_id", "text_key", "share") \
        .agg(F.sum("size").alias("size"))
    rounded = _rounded(units.select("source", _unit(F.struct("doc_id", "text_key", "size"),
                                                    F.expr("share - floor(share)")).alias("unit"))) \
        .select(F.col("source").alias("of"), F.col("unit.doc_id").alias("id"), F.col("unit.text_key").alias("key"),
                F.col("unit.part").cast("int").alias("extra"))
    same = F.col("source").eqNullSafe(F.col("of")) & F.col("doc_id").eqNullSafe(F.col("id")) \
        & F.col("text_key").eqNullSafe(F.col("key"))
    return aimed.join(rounded, same, "left").withColumn(
        "copies", (F.floor("share") + F.coalesce("extra", F.lit(0))).cast("int")).drop("of", "id", "key", "extra", "share")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, up to three times.

    Words are runs of characters other than ASCII white space.  Documents
    without words are not taken.  A null source is a source of its own.
    Repeated rows (equal ``doc_id``, source and text) are taken alike.  The same
    input always gives the same mix.
    """
    copies = _mixed(stored(_sized(docs), "sizes")).where("copies > 0 AND size > 0") \
        .select("doc_id", "source", "text_key", "copies").distinct().toDF("id", "of", "key", "copies")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of")) \
        & (F.xxhash64("text") == F.col("key"))
    named, restored = set_aside(docs, "doc_id", "source", "text")
    return restored(named.join(copies, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored document, its source's target and the words the mix takes from it."""
    return _mixed(stored(_sized(documents(spark, tables_dir)), "sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
