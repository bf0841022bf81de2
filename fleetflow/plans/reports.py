"""Jobs over the raw device-report topic: typing, quarantine, routing and
registration of new devices.

Reports are parsed once per job.  The typed report table keeps accepted and
rejected records side by side, partitioned by ``outcome``, so one pass over
the topic yields both the table and its quarantine, and readers of either
part prune the other away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.operators import messages as msg
from fleetflow.operators.ranking import time_bucket
from fleetflow.operators.reports import (
    REPORT_ORDER,
    REPORT_POSITION,
    distinct_reports,
    ingest_device_reports,
    json_object,
    json_object_fields,
)
from fleetflow.schemas import DEVICE_REPORT_FIELDS
from fleetflow.session import output_root
from fleetflow.sinks.tables import append_keyed, kept, next_keys
from fleetflow.sources import tables
from fleetflow.sources.queues import topic_text

ACCEPTED, REJECTED = "accepted", "rejected"
REPORT_FIELDS = [n for n, _ in DEVICE_REPORT_FIELDS]
DEFAULT_REPORT_TOPIC = "reports-default"

TYPED_REPORT = T.StructType(
    [T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
     T.StructField("kafka_ts", T.TimestampType())]
    + [T.StructField(n, t) for n, t in DEVICE_REPORT_FIELDS]
    + [T.StructField(msg.REJECT, T.StringType()), T.StructField("outcome", T.StringType())])


def typed_reports(records: DataFrame) -> DataFrame:
    """Typed reports of distinct positions, with ``reject_reason`` and ``outcome``.

    Copies share their position and are identical, so they are dropped after
    parsing: the shuffle carries typed fields, not raw JSON text.
    """
    typed = distinct_reports(ingest_device_reports(records, keep=["kafka_partition", "kafka_offset", "kafka_ts"]))
    outcome = F.when(F.col(msg.REJECT).isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    return typed.withColumn("outcome", outcome)


def write_typed_reports(records: DataFrame, path: str) -> None:
    """Write the typed report table and its quarantine in one pass."""
    typed_reports(records).write.partitionBy("outcome").parquet(path)


def read_typed_reports(spark: SparkSession, path: str, outcome: str = ACCEPTED) -> DataFrame:
    df = spark.read.schema(TYPED_REPORT).parquet(path)
    return df.where(F.col("outcome") == outcome)


def device_report_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Typed 22-field report table; rejected reports go to its quarantine part."""
    out = target or output_root(spark, "device-reports")
    write_typed_reports(tables.device_reports(spark, tables_dir), out)
    return read_typed_reports(spark, out).select(*REPORT_POSITION, *REPORT_FIELDS)


def device_report_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that cannot be typed, one per position, with the reason."""
    typed = ingest_device_reports(tables.device_reports(spark, tables_dir).select(*REPORT_POSITION, "value"))
    return distinct_reports(msg.rejected(typed).select(*REPORT_POSITION, msg.REJECT))


def topic_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every body of the report topic as text from the earliest offset of every
    partition; one row per (partition, offset), keys ignored."""
    return topic_text(tables.device_reports(spark, tables_dir))


TOPIC_TEXT_SCAN_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, value FROM device_reports
"""


def route_reports_by_field(spark: SparkSession, tables_dir: str, topic_field: str = "index_name",
                           default_topic: str = DEFAULT_REPORT_TOPIC, tag_field: str = "alarm_type",
                           default_tag: str = "") -> DataFrame:
    """Topic and tag of each report taken from its own fields, with defaults
    when a field is absent or null (``''`` is kept)."""
    records = tables.device_reports(spark, tables_dir).select(*REPORT_POSITION, "value")
    fields = json_object_fields(records, [topic_field, tag_field])
    routed = msg.route_by_field(fields, F.col(topic_field), default_topic, F.col(tag_field), default_tag)
    return distinct_reports(routed.select(*REPORT_POSITION, "topic", "tag"))


def new_report_devices(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Register the imeis of accepted reports that the registry lacks.

    An imei is a JSON string, taken exactly as sent; new ones are numbered after the
    registry's largest ``device_key`` in order of their first report
    (broker time, partition, offset), appended to the registry table at
    ``target`` (without one, to a new folder) and returned as ``device_key, imei``.
    """
    sent = json_object("value", T.StructType([T.StructField("imei", T.VariantType())]))["imei"]
    records = tables.device_reports(spark, tables_dir).where(F.schema_of_variant(sent) == "STRING")
    fields = json_object_fields(records.select(*REPORT_ORDER, "value"), ["imei"], keep=REPORT_ORDER)
    first = (fields.where(F.col("imei").isNotNull() & (F.col("imei") != ""))
                   .groupBy("imei")
                   .agg(F.min(F.struct(*REPORT_ORDER)).alias("_ff_first")))
    registry = tables.registry_at(spark, tables_dir, target)
    new = first.join(registry.select("imei"), on="imei", how="left_anti") \
               .select("imei", *[F.col(f"_ff_first.{c}").alias(c) for c in REPORT_ORDER])
    keyed = next_keys(new, registry, "device_key", REPORT_ORDER, time_bucket("kafka_ts"))
    result = kept(keyed.select("device_key", "imei"), "new-devices")
    append_keyed(result, registry, target or output_root(spark, "device-registry"), "device_key")
    return result
