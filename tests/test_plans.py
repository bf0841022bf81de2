"""Physical-plan checks: filters and columns reach the scan, small sides are
broadcast, and batch jobs run no Python."""

from __future__ import annotations

import contextlib
import io

from fleetflow.plans import messages, rules
from fleetflow.sources import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_rule_table_is_broadcast(spark, sf001):
    text = plan(rules.readings_over_rule(spark, sf001))
    assert "BroadcastHashJoin" in text and "BuildRight" in text


def test_relay_is_one_shuffle_free_stage(spark, sf001):
    m = tables.queue_messages(spark, sf001)
    text = plan(messages.relay_provinces(m.where(m.topic == "addresses")))
    assert "Exchange" not in text
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,addresses)]" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_a_hot_key_is_ranked_in_many_tasks(spark):
    from pyspark.sql import functions as F

    from fleetflow.operators.ranking import rank_within_key, value_bucket
    # One device sends 20,000 readings and another a handful.
    hot = spark.range(20_000).select(F.col("id").alias("seq"), F.lit("hot").alias("imei"))
    cold = spark.range(20_000, 20_010).select(F.col("id").alias("seq"), F.lit("cold").alias("imei"))
    ranked = rank_within_key(hot.unionByName(cold), ["imei"], ["seq"], value_bucket("seq", 1_000))
    # Adaptive coalescing would merge these tiny partitions; at scale they are not tiny.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = ranked.where(F.col("imei") == "hot").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 1
    got = ranked.where(F.col("imei") == "hot").agg(F.min("pos"), F.max("pos"), F.max("total")).first()
    assert tuple(got) == (1, 20_000, 20_000)
    assert ranked.where((F.col("imei") == "hot") & (F.col("pos") != F.col("seq") + 1)).count() == 0
