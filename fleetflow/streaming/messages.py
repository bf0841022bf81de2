"""Message relays on live topics (Structured Streaming).

Both jobs are stateless per message, so each micro-batch is one
shuffle-free stage, and the file sink's commit log makes the output
exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetflow.operators import messages as msg
from fleetflow.plans.messages import ADDRESS_TOPIC, relay_provinces
from fleetflow.sources.queues import queue_scan
from fleetflow.sinks.streams import file_sink

RELAY_CHECKPOINT_INTERVAL = "3 seconds"

RELAYED = T.StructType([
    T.StructField("msg_id", T.StringType()), T.StructField("topic", T.StringType()),
    T.StructField("tag", T.StringType()), T.StructField("msg_key", T.StringType()),
    T.StructField("body", T.StringType()), T.StructField("delay_level", T.IntegerType())])

SCANNED = T.StructType([
    T.StructField("msg_id", T.StringType()), T.StructField("queue_id", T.IntegerType()),
    T.StructField("queue_offset", T.LongType()), T.StructField("msg_key", T.StringType()),
    T.StructField("body", T.BinaryType()), T.StructField("born_ts", T.TimestampType())])


def province_relay_stream(messages: DataFrame, out: str, checkpoint: str,
                          trigger: str = RELAY_CHECKPOINT_INTERVAL) -> list[StreamingQuery]:
    """The province relay as a continuous job, committing every few seconds.

    Provinces go to the message store at ``out/messages`` (topic ``mqTest``,
    delay level 5); null or blank addresses to ``out/quarantine``.
    """
    relayed = relay_provinces(queue_scan(messages, ADDRESS_TOPIC))
    good = msg.accepted(relayed).select(*RELAYED.fieldNames())
    bad = msg.rejected(relayed)
    return [file_sink(good, f"{out}/messages", f"{checkpoint}/messages", trigger, ["topic"]),
            file_sink(bad, f"{out}/quarantine", f"{checkpoint}/quarantine", trigger)]


def province_relay_results(spark: SparkSession, out: str) -> DataFrame:
    """``msg_id, msg_key, body, topic, delay_level`` of the relayed messages."""
    return spark.read.schema(RELAYED).parquet(f"{out}/messages").select(
        "msg_id", "msg_key", "body", "topic", "delay_level")


def queue_scan_stream(messages: DataFrame, topic: str, out: str, checkpoint: str,
                      trigger: str = "10 seconds") -> StreamingQuery:
    """All queues of one topic as a stream into ``out/messages``.

    The cap on rows per micro-batch is the source's: landing files of at most
    that many rows, read one at a time
    (:func:`fleetflow.sources.streams.stream_table`), or
    ``maxOffsetsPerTrigger`` for a broker; the checkpoint holds the positions
    read.
    """
    scanned = queue_scan(messages, topic, SCANNED.fieldNames())
    return file_sink(scanned, f"{out}/messages", checkpoint, trigger)


def queue_scan_results(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SCANNED).parquet(f"{out}/messages")
