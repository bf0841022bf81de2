"""Jobs over the stored message log: decoding, routing, validation, delays,
subscription and the province relay.

Every job here is a projection or filter of the message table, so it runs as
one shuffle-free stage whose topic filter reaches the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.functions.time import utc_instant
from fleetflow.operators import messages as msg
from fleetflow.operators.reuse import Reused
from fleetflow.session import output_root
from fleetflow.sinks.batches import write_batch
from fleetflow.sinks.message_store import read_messages, write_messages
from fleetflow.sources import tables
from fleetflow.sources.queues import queue_scan

ADDRESS_TOPIC = "addresses"
ALARM_TOPIC = "alarms"
PROVINCE_TOPIC = "mqTest"
RELAY_DELAY_LEVEL = 5
DELAY_AS_OF = "2026-03-20T00:00:00+00:00"
SUBSCRIPTION = "TagA || TagB"
RELAY_SUBSCRIPTION = "TagA || TagC"

STORED_MESSAGE = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

PROVINCE_MESSAGE = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("delay_level", T.IntegerType()),
])


def _topic(spark: SparkSession, tables_dir: str, topic: str, columns: list[str] | None = None) -> DataFrame:
    return queue_scan(tables.queue_messages(spark, tables_dir), topic,
                      columns or ["msg_id", "queue_id", "queue_offset", "tag", "msg_key", "body", "born_ts"])


def queue_scan_job(spark: SparkSession, tables_dir: str, topic: str = ADDRESS_TOPIC) -> DataFrame:
    """All queues of one topic: position, tag, key, body bytes and producer time."""
    return _topic(spark, tables_dir, topic)


QUEUE_SCAN_SQL = """
SELECT msg_id, queue_id, queue_offset, tag, msg_key, body, born_ts FROM queue_messages WHERE topic = 'addresses'
"""


def decoded_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, id, address``: key and body of the address topic as text."""
    return msg.decode_messages(_topic(spark, tables_dir, ADDRESS_TOPIC), "id", "address", keep=["msg_id"])


def decoded_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, msg_key, body`` of the alarm topic as text, nulls as ``''``."""
    return msg.decode_messages_nonnull(_topic(spark, tables_dir, ALARM_TOPIC), keep=["msg_id"])


def address_provinces(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """``msg_id, id, province`` for every address with a province; addresses
    that are null or blank are set aside with their reason in ``quarantine``."""
    decoded = msg.decode_messages(_topic(spark, tables_dir, ADDRESS_TOPIC), "id", "address", keep=["msg_id"])
    judged = msg.extract_province(decoded)
    msg.rejected(judged).select("msg_id", "id", "address", msg.REJECT) \
        .write.parquet(quarantine or output_root(spark, "province-quarantine"))
    return msg.accepted(judged).select("msg_id", "id", "province")


def static_routes(spark: SparkSession, tables_dir: str, topic: str = PROVINCE_TOPIC, tag: str = "") -> DataFrame:
    """Every address message routed to one fixed topic and tag."""
    m = _topic(spark, tables_dir, ADDRESS_TOPIC, ["msg_id"])
    return msg.route_static(m, topic, tag, topic_col="out_topic", tag_col="out_tag")


ROUTE_STATIC_SQL = """
SELECT msg_id, 'mqTest' AS out_topic, '' AS out_tag FROM queue_messages WHERE topic = 'addresses'
"""


def outbound_check(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Messages fit to send: null tag and key become ``''``; a null topic,
    else a null body, sets the message aside with its reason in ``quarantine``."""
    m = tables.queue_messages(spark, tables_dir).select("msg_id", "topic", "tag", "msg_key", "body")
    judged = msg.validate_messages(m)
    msg.rejected(judged).write.parquet(quarantine or output_root(spark, "outbound-quarantine"))
    return msg.accepted(judged).select("msg_id", "topic", "tag", "msg_key", "body")


VALIDATE_OUTBOUND_SQL = """
SELECT msg_id, topic, coalesce(tag, '') AS tag, coalesce(msg_key, '') AS msg_key, body
FROM queue_messages WHERE topic IS NOT NULL AND body IS NOT NULL
"""


def due_messages(spark: SparkSession, tables_dir: str, level: int = RELAY_DELAY_LEVEL,
                 as_of: datetime | str = DELAY_AS_OF, topic: str = ALARM_TOPIC) -> DataFrame:
    """``msg_id, delay_level, deliver_at`` of the topic's messages due by ``as_of``."""
    m = _topic(spark, tables_dir, topic, ["msg_id", "born_ts"])
    return msg.delay_messages(m, level, as_of=utc_instant(as_of)).select("msg_id", "delay_level", "deliver_at")


DUE_MESSAGES_SQL = """
SELECT msg_id, 5 AS delay_level, born_ts + INTERVAL 60 SECOND AS deliver_at
FROM queue_messages
WHERE topic = 'alarms' AND born_ts + INTERVAL 60 SECOND <= TIMESTAMPTZ '2026-03-20 00:00:00+00'
"""


def message_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, event_time``: each message's producer timestamp."""
    m = tables.queue_messages(spark, tables_dir).select("msg_id", "born_ts")
    return msg.assign_event_time(m).select("msg_id", "event_time")


EVENT_TIMES_SQL = "SELECT msg_id, born_ts AS event_time FROM queue_messages"


def subscribed_messages(spark: SparkSession, tables_dir: str, expr: str = SUBSCRIPTION,
                        topic: str = ADDRESS_TOPIC) -> DataFrame:
    """``msg_id, tag`` of the topic's messages whose tag the expression subscribes."""
    return msg.tag_filter(_topic(spark, tables_dir, topic, ["msg_id", "tag"]), expr)


TAG_FILTER_SQL = """
SELECT msg_id, tag FROM queue_messages WHERE topic = 'addresses' AND tag IN ('TagA', 'TagB')
"""


def write_validated(spark: SparkSession, tables_dir: str, target: str | None = None,
                    batch_id: int = 0) -> DataFrame:
    """Append validated messages to their topics in the message store and read
    them back.  The write is idempotent per ``batch_id`` (a rerun of the same
    batch replaces its own files), and a failed write fails the job."""
    out = target or output_root(spark, "message-store")
    m = tables.queue_messages(spark, tables_dir).select("msg_id", "topic", "tag", "msg_key", "body")
    valid = msg.accepted(msg.validate_messages(m))
    write_messages(valid, out, batch_id=batch_id)
    return read_messages(spark, out, STORED_MESSAGE)


QUEUE_WRITE_SQL = """
SELECT msg_id, topic, coalesce(tag, '') AS tag, coalesce(msg_key, '') AS msg_key, body
FROM queue_messages WHERE body IS NOT NULL
"""


# -- the province relay ------------------------------------------------------

def relay_provinces(messages: DataFrame, topic: str = PROVINCE_TOPIC,
                    level: int = RELAY_DELAY_LEVEL, keep: list[str] | None = None) -> DataFrame:
    """Address messages -> province messages, with ``reject_reason`` set for
    null or blank addresses.

    Key and body are decoded as UTF-8, the body reduced to its last word, and
    the message re-encoded for ``topic`` with an empty tag, the key (``''``
    when null) and the delay level.
    """
    keep = list(keep if keep is not None else ["msg_id"])
    decoded = msg.decode_messages(messages, "id", "address", keep=keep)
    judged = msg.extract_province(decoded)
    out = judged.select(*keep, F.lit(topic).alias("topic"), F.lit("").alias("tag"),
                        F.coalesce(F.col("id"), F.lit("")).alias("msg_key"),
                        F.col("province").alias("body"),
                        F.lit(level).cast("int").alias("delay_level"), msg.REJECT)
    return out


def province_relay(spark: SparkSession, tables_dir: str, expr: str = "*",
                   target: str | None = None, batch_id: int = 0) -> DataFrame:
    """Relay the address topic (tags subscribed by ``expr``) to the province
    topic: messages with a province are written to the message store, the
    others to its quarantine; returns the messages of this batch as read back.

    Both writes replace what an earlier run of the same ``batch_id`` wrote,
    so a rerun after a failure neither loses nor repeats messages.
    """
    out = target or output_root(spark, "province-relay")
    m = msg.tag_filter(_topic(spark, tables_dir, ADDRESS_TOPIC), expr)
    with Reused() as reuse:
        relayed = reuse(relay_provinces(m))
        write_batch(msg.rejected(relayed), f"{out}/quarantine", batch_id)
        write_messages(msg.accepted(relayed).select(*PROVINCE_MESSAGE.fieldNames()), f"{out}/messages",
                       batch_id=batch_id)
    return read_messages(spark, f"{out}/messages", PROVINCE_MESSAGE, batch_id=batch_id)


def province_relay_job(spark: SparkSession, tables_dir: str, target: str | None = None,
                       batch_id: int = 0) -> DataFrame:
    """The relay of every tag of the address topic; to restart a failed run,
    give its ``target`` and ``batch_id`` again."""
    return province_relay(spark, tables_dir, "*", target, batch_id)


def tagged_province_relay(spark: SparkSession, tables_dir: str, expr: str = RELAY_SUBSCRIPTION) -> DataFrame:
    """The relay subscribed to a subset of tags; ``msg_id, msg_key, body,
    topic, delay_level`` of each relayed message."""
    return province_relay(spark, tables_dir, expr).select("msg_id", "msg_key", "body", "topic", "delay_level")
