"""Alarm messages to a live broker, through Spark's Kafka sink.

Send modes are producer settings, not code: a synchronous send waits for
every replica before the next record, an asynchronous one keeps several
requests in flight, and a batched one lingers to fill batches.  Retries and
the request timeout apply to all three.  A send that still fails fails the
task, and Spark retries the task, so messages are never dropped silently
(delivery is at least once).

Needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetflow.sources.streams import trigger_options

SYNC, ASYNC, BATCHED = "sync", "async", "batched"
DEFAULT_RETRIES = 3
DEFAULT_TIMEOUT_MS = 3000
DEFAULT_BATCH_SIZE = 1000


def producer_options(mode: str = SYNC, retries: int = DEFAULT_RETRIES, timeout_ms: int = DEFAULT_TIMEOUT_MS,
                     batch_size: int = DEFAULT_BATCH_SIZE, linger_ms: int = 50) -> dict[str, str]:
    """Kafka producer settings for a send mode."""
    base = {"kafka.retries": str(retries), "kafka.request.timeout.ms": str(timeout_ms),
            "kafka.delivery.timeout.ms": str(timeout_ms * (retries + 1) + linger_ms)}
    if mode == SYNC:
        return {**base, "kafka.acks": "all", "kafka.max.in.flight.requests.per.connection": "1",
                "kafka.linger.ms": "0"}
    if mode == ASYNC:
        return {**base, "kafka.acks": "1", "kafka.linger.ms": "0"}
    if mode == BATCHED:
        # batch.size is in bytes: room for batch_size messages of about 256 bytes.
        return {**base, "kafka.acks": "1", "kafka.linger.ms": str(linger_ms),
                "kafka.batch.size": str(batch_size * 256)}
    raise ValueError(f"unknown send mode {mode!r}")


def as_kafka_records(messages: DataFrame) -> DataFrame:
    """``topic, key, value`` records from ``topic, msg_key, body`` messages,
    with the delay level, when present, as a header."""
    cols = [F.col("topic"), F.col("msg_key").cast("binary").alias("key"), F.col("body").cast("binary").alias("value")]
    if "delay_level" in messages.columns:
        header = F.struct(F.lit("delay_level").alias("key"), F.col("delay_level").cast("string").cast("binary")
                          .alias("value"))
        cols.append(F.array(header).alias("headers"))
    return messages.select(*cols)


def send_messages(messages: DataFrame, servers: str, mode: str = SYNC, **options) -> None:
    """Send a batch of messages to their topics on the broker at ``servers``."""
    records = as_kafka_records(messages)
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if "headers" in records.columns:
        writer = writer.option("includeHeaders", "true")
    writer.options(**producer_options(mode, **options)).save()


def send_stream(messages: DataFrame, servers: str, checkpoint: str, mode: str = SYNC,
                trigger: str = "10 seconds", **options) -> StreamingQuery:
    """Send a stream of messages as they arise."""
    records = as_kafka_records(messages)
    writer = (records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                     .option("checkpointLocation", checkpoint).options(**producer_options(mode, **options)))
    if "headers" in records.columns:
        writer = writer.option("includeHeaders", "true")
    return writer.trigger(**trigger_options(trigger)).start()
