"""Jobs that look up devices in the registry: the alarms of each owner, and the
current state of the fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.functions.text import utf8_text
from fleetflow.functions.time import utc_day
from fleetflow.operators import messages as msg
from fleetflow.operators.asof import current_at, versions
from fleetflow.operators.reports import REPORT_ORDER, ingest_device_reports, json_object
from fleetflow.session import output_root
from fleetflow.sinks.batches import write_batch
from fleetflow.sources import tables

DEVICE_EVENT = T.StructType([T.StructField("imei", T.StringType()), T.StructField("device_status", T.VariantType()),
                             T.StructField("battery", T.VariantType())])


def alarm_owner_digest(spark: SparkSession, tables_dir: str, target: str | None = None, batch_id: int = 0) -> DataFrame:
    """A daily digest of the stored alarm messages for the owner of each device.

    Messages whose body is not an alarm go to ``target/quarantine`` with a reason;
    a rerun of the same ``batch_id`` replaces them.  Equal bodies born at the same
    instant are retries of one alarm.  The owner is the user of the device's
    latest registration at that instant, null where there is none.
    """
    stored = tables.queue_messages(spark, tables_dir).where(F.col("topic") == "alarms")
    alarms = msg.decode_alarms(stored, ["msg_id", "queue_id", "queue_offset", "body", "born_ts"])
    write_batch(msg.rejected(alarms).drop("imei", "speed"), f"{target or output_root(spark, 'alarm-digest')}/quarantine", batch_id)
    raised = msg.accepted(alarms).dropDuplicates(["body", "born_ts"]).select("imei", "speed", "born_ts")
    owners = versions(tables.device_registry(spark, tables_dir), F.trim("imei"), "registered_at", "device_key",
                      {"user_id": F.col("user_id")})
    # Counted per device first, so that one busy owner is spread over many tasks.
    return current_at(raised, owners, F.col("imei"), F.col("born_ts")) \
        .groupBy("user_id", utc_day("born_ts").alias("day"), "imei").agg(F.count("*").alias("n"), F.max("speed").alias("speed")) \
        .groupBy("user_id", "day").agg(F.sum("n").alias("n_alarms"), F.count("*").alias("n_devices"),
                                       F.max("speed").alias("max_speed"))


ALARM_OWNER_DIGEST_SQL = r"""
WITH texts AS (
  SELECT msg_id, born_ts, body, CASE WHEN regexp_full_match(b, '[\x21-\x7E]+ [0-9]+(\.[0-9]+)?') THEN b END AS t
  FROM (SELECT *, CAST(body AS VARCHAR) AS b FROM queue_messages WHERE topic = 'alarms')
), alarms AS (
  SELECT DISTINCT born_ts, split_part(t, ' ', 1) AS imei, t, CAST(split_part(t, ' ', 2) AS DOUBLE) AS speed
  FROM texts WHERE t IS NOT NULL
), owned AS (
  SELECT a.born_ts, a.imei, a.t, a.speed, arg_max(d.user_id, (d.registered_at, d.device_key)) AS user_id
  FROM alarms a LEFT JOIN device_registry d ON trim(d.imei, ' ') = a.imei AND d.registered_at <= a.born_ts
  GROUP BY ALL
)
SELECT user_id, CAST(timezone('UTC', born_ts) AS DATE) AS day, count(*) AS n_alarms, count(DISTINCT imei) AS n_devices,
       max(speed) AS max_speed
FROM owned GROUP BY user_id, day
"""


def _latest(rows: DataFrame, order: list[str], carry: list[str]) -> DataFrame:
    """The ``carry`` columns of each device's last row; partial maxima leave a row per task and device."""
    last = F.max_by(F.struct(*carry), F.struct(*order)).alias("last")
    return rows.where("imei != ''").groupBy("imei").agg(last).select("imei", "last.*")


def fleet_status_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every registered device: project and owner from its
    latest registration, position and speed from its last report, and status and
    battery level from its last event.

    Devices compare by imei without surrounding spaces.  Reports that cannot be
    typed and events without a text status or a whole battery level do not count;
    what a device never sent is null.
    """
    imei = F.trim("imei").alias("imei")
    devices = tables.device_registry(spark, tables_dir).groupBy(imei).agg(
        F.max_by(F.struct("id", "user_id"), F.struct("registered_at", "device_key")).alias("last")).select("imei", "last.*")
    reports = msg.accepted(ingest_device_reports(tables.device_reports(spark, tables_dir), keep=REPORT_ORDER)) \
        .select(imei, *REPORT_ORDER, F.col("kafka_ts").alias("reported_at"), "lat", "lng", "speed")

    def kind(field: str) -> Column:
        return F.schema_of_variant(f"event.{field}")

    events = tables.queue_messages(spark, tables_dir).where(F.col("topic") == "device-events") \
        .select("born_ts", "queue_id", "queue_offset", json_object(utf8_text("body"), DEVICE_EVENT).alias("event")) \
        .where((kind("device_status") == "STRING") & (kind("battery") == "BIGINT")) \
        .select(F.trim("event.imei").alias("imei"), "born_ts", "queue_id", "queue_offset", F.col("born_ts").alias("event_at"),
                F.variant_get("event.device_status", "$", "string").alias("device_status"),
                F.variant_get("event.battery", "$", "bigint").alias("battery"))
    return devices.join(_latest(reports, REPORT_ORDER, ["reported_at", "lat", "lng", "speed"]), "imei", "left") \
        .join(_latest(events, ["born_ts", "queue_id", "queue_offset"], ["event_at", "device_status", "battery"]), "imei", "left")
