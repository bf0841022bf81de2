"""Jobs about readings that arrive late: what an event-time job would lose for each
waiting time, and daily reports restated as late readings come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetflow.functions.delay import DELAY_LEVEL_SECONDS
from fleetflow.functions.time import utc_day
from fleetflow.operators.ranking import time_bucket
from fleetflow.operators.readings import band_condition, is_number
from fleetflow.plans.limits import EVENT_TIME
from fleetflow.sources import tables

WAITS = [s for s in DELAY_LEVEL_SECONDS if s > 0]
ARRIVAL_MICROS = 1_000_000  # readings of one second of arrival are ordered together


def lateness(readings: DataFrame) -> DataFrame:
    """``readings`` (each ``seq`` once) with ``late_by``: how many milliseconds the latest
    event time among all earlier arrivals is ahead of their own; null for the first.

    The order spans all devices, so it is cut into seconds of arrival: a running
    maximum inside each, and one over the seconds' own maxima.
    """
    order = ["arrived_at", "seq"]
    inside = Window.partitionBy("_ff_second").orderBy(*order)
    rows = readings.withColumn("at", F.col("time").cast("long")).withColumn("_ff_second", time_bucket("arrived_at", ARRIVAL_MICROS)) \
        .withColumn("_ff_copy", F.lag("seq").over(inside).eqNullSafe(F.col("seq"))).where("NOT _ff_copy")
    before = Window.orderBy("_ff_second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = rows.groupBy("_ff_second").agg(F.max("at").alias("top")).select("_ff_second", F.max("top").over(before).alias("_ff_top"))
    ahead = F.greatest("_ff_top", F.max("at").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    return rows.join(seconds, "_ff_second").withColumn("late_by", ahead - F.col("at")).drop("_ff_second", "_ff_copy", "_ff_top", "at")


def watermark_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readings, devices and speed-band readings each waiting time loses.

    A reading is counted at the longest waiting time it is too late for, and a
    device at the longest of its readings; every shorter one loses them too.
    """
    readings = tables.readings(spark, tables_dir).select("seq", "imei", "time", "speed", "arrived_at") \
        .where(F.col("time").rlike(EVENT_TIME))
    rung = F.size(F.filter(F.lit(WAITS), lambda wait: F.col("late_by") > wait * 1000))
    lost = lateness(readings).where(F.col("late_by") > WAITS[0] * 1000).groupBy("imei", rung.alias("rung")).agg(
        F.count("*").alias("readings"), F.count_if(band_condition("speed") & F.col("imei").isNotNull()).alias("alarms"))
    last = F.col("imei").isNotNull() & (F.col("rung") == F.max("rung").over(Window.partitionBy("imei")))
    added = lost.withColumn("last", last).groupBy("rung").agg(
        F.sum("readings").alias("readings"), F.count_if("last").alias("devices"), F.sum("alarms").alias("alarms"))
    longer = Window.orderBy(F.desc("rung")).rowsBetween(Window.unboundedPreceding, 0)  # one row for each waiting time
    waits = spark.range(1).select(F.posexplode(F.lit(WAITS)).alias("place", "wait_seconds")).withColumn("rung", F.col("place") + 1)
    return waits.join(added, "rung", "left").select("wait_seconds", *[
        F.coalesce(F.sum(c).over(longer), F.lit(0)).cast("long").alias(name)
        for c, name in (("readings", "n_lost"), ("devices", "n_devices"), ("alarms", "n_alarm_readings"))])


WATERMARK_BACKTEST_SQL = """
WITH readings AS (
  SELECT DISTINCT seq, imei, CAST(time AS BIGINT) AS ms, speed, arrived_at FROM speed_readings
  WHERE regexp_full_match(time, '[0-9]{1,13}')
), late AS (
  SELECT *, max(ms) OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms AS late_by FROM readings
), waits AS (
  SELECT unnest([1, 5, 10, 30, 60, 120, 180, 240, 300, 360, 420, 480, 540, 600, 1200, 1800, 3600, 7200])::INT AS wait_seconds
)
SELECT wait_seconds, count(seq) AS n_lost, count(DISTINCT imei) AS n_devices,
       count(*) FILTER (imei IS NOT NULL AND NOT isnan(speed) AND (speed < 60 OR speed > 120)) AS n_alarm_readings
FROM waits LEFT JOIN late ON late_by > wait_seconds * 1000 GROUP BY wait_seconds
"""


def project_day_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every publication of each project's daily speed report.

    A report is published at the end of each day on which readings of its day
    arrived, and covers all of them up to then.  Each day of arrival is added up
    by itself; a device counts from the first one that has it.
    """
    readings = tables.readings(spark, tables_dir).select("seq", "imei", "id", "time", "speed", "arrived_at") \
        .where(F.col("id").isNotNull() & is_number("speed") & F.col("time").rlike(EVENT_TIME)).dropDuplicates(["seq"])
    report = ["id", "report_day"]
    by_device = readings.groupBy("id", utc_day(F.timestamp_millis(F.col("time").cast("long"))).alias("report_day"),
                                 utc_day("arrived_at").alias("as_of_day"), "imei") \
        .agg(F.count("*").alias("n"), F.max("speed").alias("speed"))
    first = F.min("as_of_day").over(Window.partitionBy(*report, "imei")) == F.col("as_of_day")
    by_day = by_device.withColumn("is_new", first & F.col("imei").isNotNull()).groupBy(*report, "as_of_day").agg(
        F.sum("n").alias("n_new"), F.count_if("is_new").alias("devices"), F.max("speed").alias("speed"))
    published = Window.partitionBy(*report).orderBy("as_of_day")
    so_far = published.rowsBetween(Window.unboundedPreceding, 0)
    return by_day.select(*report, "as_of_day", F.row_number().over(published).alias("version"), "n_new",
                         F.sum("n_new").over(so_far).alias("n_readings"), F.sum("devices").over(so_far).alias("n_devices"),
                         F.max("speed").over(so_far).alias("max_speed"))


PROJECT_DAY_RESTATEMENTS_SQL = """
WITH readings AS (
  SELECT DISTINCT seq, id, imei, speed, CAST(timezone('UTC', make_timestamptz(CAST(time AS BIGINT) * 1000)) AS DATE) AS report_day,
         CAST(timezone('UTC', arrived_at) AS DATE) AS day
  FROM speed_readings WHERE id IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed) AND regexp_full_match(time, '[0-9]{1,13}')
), published AS (
  SELECT id, report_day, day AS as_of_day, count(*) AS n_new FROM readings GROUP BY ALL
)
SELECT p.id, p.report_day, as_of_day, CAST(count(DISTINCT r.day) AS INT) AS version, n_new, count(*) AS n_readings,
       count(DISTINCT imei) AS n_devices, max(speed) AS max_speed
FROM published p JOIN readings r ON r.id = p.id AND r.report_day = p.report_day AND r.day <= as_of_day
GROUP BY p.id, p.report_day, as_of_day, n_new
"""
