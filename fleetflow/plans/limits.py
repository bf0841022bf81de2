"""Jobs that judge stored readings by project limits: episodes of speeding, a
replay against every limit ever set, and readings that name another project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.operators.asof import current_at, versions
from fleetflow.operators.ranking import TIME_BUCKET_MICROS, value_bucket
from fleetflow.operators.readings import is_number, over_limit_condition
from fleetflow.operators.rules import checked_rules
from fleetflow.operators.runs import neighbour_runs
from fleetflow.sources import tables

EVENT_TIME = r"^[0-9]{1,13}\z"  # epoch milliseconds as text


def speeding_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stretch of uninterrupted speeding once, in the order it was driven.

    Per project and device, readings are ordered by event time, then ``seq``, late
    ones included.  An episode is a longest run of neighbours strictly above the
    project's limit.  Readings without device, speed, event time or rule neither
    extend nor end one.
    """
    readings = tables.readings(spark, tables_dir).select("seq", "imei", "id", "time", "speed") \
        .where(F.col("imei").isNotNull() & is_number("speed") & F.col("time").rlike(EVENT_TIME))
    judged = readings.join(checked_rules(tables.rule_table(spark, tables_dir)), "id") \
        .withColumn("at", F.col("time").cast("long"))
    runs = neighbour_runs(judged, ["id", "imei"], ["at", "seq"], over_limit_condition("speed", F.col("threshold")),
                          value_bucket("at", TIME_BUCKET_MICROS // 1000), "speed")
    return runs.select("id", "imei", F.col("first.seq").alias("first_seq"), F.col("last.seq").alias("last_seq"),
                       F.timestamp_millis("first.at").alias("started_at"), F.timestamp_millis("last.at").alias("ended_at"),
                       F.col("n").alias("n_readings"), F.col("peak").alias("max_speed"))


SPEEDING_EPISODES_SQL = """
WITH judged AS (
  SELECT DISTINCT r.id, imei, seq, CAST(time AS BIGINT) AS ms, speed, speed > threshold AS fast
  FROM speed_readings r JOIN event_mapping t ON r.id = t.id
  WHERE imei IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed) AND regexp_full_match(time, '[0-9]{1,13}')
), numbered AS (
  SELECT *, count(*) FILTER (NOT fast) OVER (PARTITION BY id, imei ORDER BY ms, seq) AS run FROM judged
)
SELECT id, imei, arg_min(seq, (ms, seq)) AS first_seq, arg_max(seq, (ms, seq)) AS last_seq,
       make_timestamptz(min(ms) * 1000) AS started_at, make_timestamptz(max(ms) * 1000) AS ended_at,
       count(*) AS n_readings, max(speed) AS max_speed
FROM numbered WHERE fast GROUP BY id, imei, run
"""


def limit_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readings, devices and alarms each limit ever set or proposed for a
    project would have had, one row per project and limit.

    A project's limits form a ladder, and a reading is counted once, at the highest
    rung below its speed; what exceeds a rung are the counts from there to the top.
    Alarms of a device grow by ``k(k+1)/2`` of its ``k`` readings so far, so they add
    up over devices rung by rung.
    """
    rules, changes = tables.rule_table(spark, tables_dir), tables.rule_changes(spark, tables_dir)
    ladders = rules.select("id", "threshold").unionByName(changes.select("id", "threshold")) \
        .where(F.col("id").isNotNull() & is_number("threshold")).distinct() \
        .groupBy("id").agg(F.array_sort(F.collect_list("threshold")).alias("limits"))
    rung = F.size(F.filter("limits", lambda limit: limit < F.col("speed")))
    readings = tables.readings(spark, tables_dir).select("seq", "imei", "id", "speed") \
        .where(F.col("imei").isNotNull() & is_number("speed"))
    reached = readings.join(ladders, "id").select("seq", "id", "imei", rung.alias("rung")).where("rung > 0") \
        .dropDuplicates(["seq"]).groupBy("id", "imei", "rung").count()

    down = Window.partitionBy("id", "imei").orderBy(F.desc("rung")).rowsBetween(Window.unboundedPreceding, 0)
    added = reached.withColumn("k", F.sum("count").over(down)).withColumn("above", F.col("k") - F.col("count")) \
        .groupBy("id", "rung").agg(F.sum("count").alias("readings"), F.count_if(F.col("above") == 0).alias("devices"),
                                   F.sum(F.expr("k * (k + 1) div 2 - above * (above + 1) div 2")).alias("alarms"))
    rungs = ladders.select("id", F.posexplode("limits").alias("below", "threshold")).withColumn("rung", F.col("below") + 1)
    to_top = Window.partitionBy("id").orderBy(F.desc("rung")).rowsBetween(Window.unboundedPreceding, 0)
    return rungs.join(added, ["id", "rung"], "left").select(
        "id", "threshold", *[F.coalesce(F.sum(c).over(to_top), F.lit(0)).cast("long").alias(f"n_{c}")
                             for c in ("readings", "devices", "alarms")])


LIMIT_BACKTEST_SQL = """
WITH limits AS (
  SELECT DISTINCT id, threshold FROM (SELECT id, threshold FROM event_mapping UNION ALL SELECT id, threshold FROM rule_changes)
  WHERE id IS NOT NULL AND threshold IS NOT NULL AND NOT isnan(threshold)
), readings AS (
  SELECT DISTINCT seq, imei, id, speed FROM speed_readings
  WHERE imei IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed)
), devices AS (
  SELECT l.id, threshold, imei, count(imei) AS k FROM limits l LEFT JOIN readings r ON r.id = l.id AND speed > threshold
  GROUP BY l.id, threshold, imei
)
SELECT id, threshold, sum(k)::BIGINT AS n_readings, count(imei) AS n_devices, sum(k * (k + 1) // 2)::BIGINT AS n_alarms
FROM devices GROUP BY id, threshold
"""


def project_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose device is registered to another project than they name, where
    exactly one of the two projects' limits is exceeded.

    ``outcome`` is ``missed`` if only the registered project's limit is (no alarm was
    raised), ``false`` if only the reported one is.  The registration is the latest
    one at the reading's arrival.  Readings at or below every limit are left out
    before the lookup.
    """
    rules = checked_rules(tables.rule_table(spark, tables_dir))
    lowest = rules.select(F.min("threshold")).scalar()
    readings = tables.readings(spark, tables_dir).select("seq", "imei", "id", "speed", "arrived_at") \
        .where(F.col("imei").isNotNull() & over_limit_condition("speed", lowest)).withColumnRenamed("id", "reported_id")
    registered = versions(tables.device_registry(spark, tables_dir), F.trim("imei"), "registered_at", "device_key",
                          {"registered_id": F.col("id")})
    judged = current_at(readings, registered, F.trim(readings["imei"]), F.col("arrived_at"), "inner") \
        .where(~F.col("reported_id").eqNullSafe(F.col("registered_id")))
    for side in ("reported", "registered"):
        judged = judged.join(rules.select(F.col("id").alias(f"{side}_id"), F.col("threshold").alias(f"{side}_limit")),
                             f"{side}_id", "left")
    false, missed = (over_limit_condition("speed", F.col(f"{side}_limit")) for side in ("reported", "registered"))
    return judged.where(false != missed).dropDuplicates(["seq"]).select(
        "seq", "imei", "reported_id", "registered_id", "speed", "reported_limit", "registered_limit",
        F.when(missed, "missed").otherwise("false").alias("outcome"))


PROJECT_MISMATCHES_SQL = """
WITH registered AS (
  SELECT DISTINCT r.seq, r.imei, r.id AS reported_id, r.speed, arg_max(d.id, (d.registered_at, d.device_key)) AS registered_id
  FROM (SELECT DISTINCT * FROM speed_readings) r
  JOIN device_registry d ON trim(r.imei, ' ') = trim(d.imei, ' ') AND d.registered_at <= r.arrived_at
  WHERE r.speed IS NOT NULL AND NOT isnan(r.speed) GROUP BY ALL
)
SELECT seq, imei, reported_id, registered_id, speed, a.threshold AS reported_limit, b.threshold AS registered_limit,
       CASE WHEN coalesce(speed > a.threshold, false) THEN 'false' ELSE 'missed' END AS outcome
FROM registered LEFT JOIN event_mapping a ON a.id = reported_id LEFT JOIN event_mapping b ON b.id = registered_id
WHERE coalesce(speed > a.threshold, false) <> coalesce(speed > b.threshold, false)
"""


def limit_proposals(spark: SparkSession, tables_dir: str, percent: int = 85) -> DataFrame:
    """For each project the lowest speed that ``percent`` of its moving readings keep
    to, beside the limit in force, with the readings above either.

    Readings are counted by speed first, so a window holds a project's different
    speeds, not its readings.
    """
    by_speed = tables.readings(spark, tables_dir).select("seq", "id", "speed") \
        .where(F.col("id").isNotNull() & is_number("speed") & (F.col("speed") > 0)).dropDuplicates(["seq"]) \
        .groupBy("id", "speed").count()
    project = Window.partitionBy("id")
    rising = project.orderBy("speed").rowsBetween(Window.unboundedPreceding, 0)
    judged = by_speed.withColumn("up_to", F.sum("count").over(rising)).withColumn("total", F.sum("count").over(project)) \
        .join(checked_rules(tables.rule_table(spark, tables_dir)), "id", "left")
    enough = F.col("up_to") * 100 >= F.col("total") * percent
    over = F.when(F.col("threshold").isNotNull(), F.when(F.col("speed") > F.col("threshold"), F.col("count")).otherwise(0))
    return judged.groupBy("id", "threshold").agg(
        F.sum("count").alias("n_readings"), F.min(F.when(enough, F.col("speed"))).alias("proposed_limit"),
        F.sum(over).alias("n_over_threshold"), (F.sum("count") - F.min(F.when(enough, F.col("up_to")))).alias("n_over_proposed"))


LIMIT_PROPOSALS_SQL = """
WITH readings AS (
  SELECT DISTINCT seq, id, speed FROM speed_readings WHERE id IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed) AND speed > 0
), proposals AS (
  SELECT id, quantile_disc(speed, 0.85) AS proposed_limit FROM readings GROUP BY id
)
SELECT r.id, threshold, count(*) AS n_readings, proposed_limit,
       CASE WHEN threshold IS NOT NULL THEN count(*) FILTER (speed > threshold) END AS n_over_threshold,
       count(*) FILTER (speed > proposed_limit) AS n_over_proposed
FROM readings r JOIN proposals p ON p.id = r.id LEFT JOIN event_mapping t ON t.id = r.id GROUP BY r.id, threshold, proposed_limit
"""
