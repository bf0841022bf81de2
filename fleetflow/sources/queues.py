"""Broker topics as tables: the stored message log and the report topic.

Offline, a topic is a Parquet table of messages (partitioned by ``topic`` when
written by :mod:`fleetflow.sinks.message_store`), so selecting one topic is a
partition-pruned scan.  Live, the same projections run over a streaming read;
with a Kafka broker, :func:`kafka_topic_text` reads the topic directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUEUE_SCAN_COLUMNS = ["msg_id", "queue_id", "queue_offset", "tag", "msg_key", "body", "born_ts"]


def queue_scan(messages: DataFrame, topic: str, columns: list[str] | None = None) -> DataFrame:
    """All queues of one topic: position, tag, key, body (bytes) and producer time.

    The topic is compared exactly; an empty topic name is an error.  The
    filter reaches the Parquet scan, and queues are read in parallel as the
    scan's splits.
    """
    if topic is None or topic == "":
        raise ValueError("topic name must not be empty")
    return messages.where(F.col("topic") == topic).select(*(columns or QUEUE_SCAN_COLUMNS))


def topic_text(records: DataFrame, value_col: str = "value",
               keep: list[str] | None = None) -> DataFrame:
    """Every record body as text, keys ignored; one row per (partition, offset)."""
    keep = list(keep or ["kafka_partition", "kafka_offset"])
    return records.select(*keep, F.col(value_col).cast("string").alias("value")).dropDuplicates(keep)


def kafka_topic_text(spark: SparkSession, servers: str, topic: str, stream: bool = False,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Read a Kafka topic from its earliest offsets as ``kafka_partition,
    kafka_offset, kafka_ts, msg_key, value`` (needs the Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest",
            **(options or {})}
    raw = reader.format("kafka").options(**opts).load()
    return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))
