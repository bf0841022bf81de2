"""Consumer positions and the incremental province relay.

An incremental run resumes each queue where the consumer group stopped,
relays only the unread messages and saves the next positions, which the next
run reads back.  Positions are per-queue aggregates; the messages are joined
to the one-row-per-queue start table, which the adaptive planner broadcasts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.operators import messages as msg
from fleetflow.operators import queues as q
from fleetflow.operators.reuse import Reused
from fleetflow.plans.messages import ADDRESS_TOPIC, PROVINCE_MESSAGE, relay_provinces
from fleetflow.session import output_root
from fleetflow.sinks.batches import BATCH, read_batches, write_batch
from fleetflow.sinks.message_store import read_messages, write_messages
from fleetflow.sources import tables

RELAY_GROUP = "relay-group"
START_AT = "2026-03-15T00:00:00+00:00"

# A relayed message keeps the queue position of the message it came from.
RELAYED_MESSAGE = T.StructType(PROVINCE_MESSAGE.fields + [
    T.StructField("queue_id", T.IntegerType()),
    T.StructField("queue_offset", T.LongType()),
])

SAVED_POSITION = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("queue_id", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])


def queue_start_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start offset per queue when consuming from the earliest retained message."""
    return q.queue_start_position(tables.queue_messages(spark, tables_dir), q.EARLIEST)


def queue_start_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start offset per queue when consuming only new messages."""
    return q.queue_start_position(tables.queue_messages(spark, tables_dir), q.LATEST)


def queue_start_at_time(spark: SparkSession, tables_dir: str, ts: datetime | str = START_AT) -> DataFrame:
    """Start offset per queue when consuming from a point in time (store time)."""
    return q.queue_start_position(tables.queue_messages(spark, tables_dir), q.TIMESTAMP, ts)


QUEUE_START_EARLIEST_SQL = "SELECT topic, queue_id, min(queue_offset) AS start_offset FROM queue_messages GROUP BY 1, 2"
QUEUE_START_LATEST_SQL = "SELECT topic, queue_id, max(queue_offset) + 1 AS start_offset FROM queue_messages GROUP BY 1, 2"
QUEUE_START_AT_TIME_SQL = """
SELECT topic, queue_id,
       coalesce(min(CASE WHEN store_ts >= TIMESTAMPTZ '2026-03-15 00:00:00+00' THEN queue_offset END),
                max(queue_offset) + 1) AS start_offset
FROM queue_messages GROUP BY 1, 2
"""


def unread_messages(spark: SparkSession, tables_dir: str, group: str = RELAY_GROUP,
                    topic: str = ADDRESS_TOPIC) -> DataFrame:
    """``msg_id, queue_id, queue_offset, start_offset`` of messages the group
    has not yet read (saved position, else committed, else earliest)."""
    unread = q.queue_resume(tables.queue_messages(spark, tables_dir), tables.queue_positions(spark, tables_dir),
                            group, topic, q.EARLIEST)
    return unread.select("msg_id", "queue_id", "queue_offset", "start_offset")


RESUME_START_SQL = """
WITH p AS (
  SELECT queue_id, max(CASE WHEN kind = 'saved' THEN next_offset END) AS saved,
         max(CASE WHEN kind = 'committed' THEN next_offset END) AS committed
  FROM queue_positions WHERE group_name = 'relay-group' AND topic = 'addresses' GROUP BY 1
), b AS (
  SELECT queue_id, min(queue_offset) AS earliest FROM queue_messages WHERE topic = 'addresses' GROUP BY 1
)
SELECT b.queue_id, coalesce(p.saved, CASE WHEN p.committed >= 0 THEN p.committed END, b.earliest) AS start_offset
FROM b LEFT JOIN p USING (queue_id)
"""

QUEUE_RESUME_SQL = f"""
SELECT m.msg_id, m.queue_id, m.queue_offset, s.start_offset
FROM queue_messages m JOIN ({RESUME_START_SQL}) s USING (queue_id)
WHERE m.topic = 'addresses' AND m.queue_offset >= s.start_offset
"""


def next_positions(spark: SparkSession, tables_dir: str, group: str = RELAY_GROUP,
                   topic: str = ADDRESS_TOPIC, target: str | None = None) -> DataFrame:
    """``queue_id, next_offset`` after consuming the unread messages, merged with
    the group's saved snapshots; where they disagree the largest wins.

    The positions are saved to ``target`` as ``saved`` rows of the group, in
    the layout of the positions table, for the next incremental run.
    """
    messages = tables.queue_messages(spark, tables_dir)
    positions = tables.queue_positions(spark, tables_dir)
    consumed = q.queue_resume(messages, positions, group, topic, q.EARLIEST)
    previous = positions.where((F.col("group_name") == group) & (F.col("topic") == topic)
                               & (F.col("kind") == "saved"))
    progress = q.queue_progress(consumed, previous)
    out = target or output_root(spark, "queue-progress")
    progress.select(F.lit(group).alias("group_name"), "topic", "queue_id", F.lit("saved").alias("kind"),
                    "next_offset", F.current_timestamp().alias("recorded_at")) \
        .write.parquet(out)
    return spark.read.schema(SAVED_POSITION).parquet(out).select("queue_id", "next_offset")


QUEUE_PROGRESS_SQL = f"""
SELECT queue_id, max(next_offset) AS next_offset FROM (
  SELECT queue_id, queue_offset + 1 AS next_offset FROM ({QUEUE_RESUME_SQL})
  UNION ALL
  SELECT queue_id, next_offset FROM queue_positions
  WHERE group_name = 'relay-group' AND topic = 'addresses' AND kind = 'saved'
) GROUP BY 1
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and queue: committed offset and stored messages beyond it."""
    return q.consumer_lag(tables.queue_messages(spark, tables_dir), tables.queue_positions(spark, tables_dir))


CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT group_name, topic, queue_id, max(next_offset) AS committed FROM queue_positions
  WHERE kind = 'committed' GROUP BY 1, 2, 3
), b AS (
  SELECT topic, queue_id, min(queue_offset) AS earliest, max(queue_offset) + 1 AS latest
  FROM queue_messages GROUP BY 1, 2
)
SELECT c.group_name, c.topic, c.queue_id, c.committed,
       CASE WHEN c.committed >= 0 THEN b.latest - c.committed ELSE b.latest - b.earliest END AS lag
FROM c LEFT JOIN b USING (topic, queue_id)
"""


def consumer_delay_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every consumer group was behind each time it saved its position."""
    return q.delay_history(tables.queue_messages(spark, tables_dir), tables.queue_positions(spark, tables_dir))


CONSUMER_DELAY_HISTORY_SQL = """
WITH s AS (
  SELECT group_name, topic, queue_id, recorded_at,
         max(max(next_offset)) OVER (PARTITION BY group_name, topic, queue_id ORDER BY recorded_at) AS position
  FROM queue_positions WHERE kind = 'saved' GROUP BY 1, 2, 3, 4
)
SELECT s.*, count(m.msg_id) AS n_waiting, min(m.store_ts) AS waiting_since
FROM s LEFT JOIN queue_messages m ON m.topic = s.topic AND m.queue_id = s.queue_id
  AND m.store_ts <= s.recorded_at AND m.queue_offset >= s.position
GROUP BY ALL
"""


def incremental_relay(spark: SparkSession, messages: DataFrame, positions: DataFrame, out: str,
                      group: str = RELAY_GROUP, topic: str = ADDRESS_TOPIC,
                      run_at: datetime | None = None) -> DataFrame:
    """One incremental run of the province relay for a consumer group.

    Each queue starts at the group's saved position, given or left in ``out``
    by earlier runs, else its committed offset when >= 0, else the latest
    position (so a new group reads nothing old).  Unread messages with a
    province are written to ``out/messages``, null or blank addresses to
    ``out/quarantine``, and last the next position of every queue (largest
    offset read + 1, else the start) to ``out/positions``, as ``saved`` rows.

    A run takes the batch id after the last one with saved positions.  If it
    stops before saving its own, the next run starts at the same offsets under
    the same id and replaces what was written, so nothing is lost or repeated.
    ``out`` belongs to one group, one run at a time.  Returns the rows that
    this run relayed.
    """
    done = read_batches(spark, f"{out}/positions", SAVED_POSITION)
    last = done.agg(F.max(BATCH)).first()[0]
    batch_id = 0 if last is None else last + 1
    known = positions.select(*SAVED_POSITION.fieldNames()).unionByName(done.drop(BATCH))
    with Reused() as reuse:
        starts = reuse(q.resume_start(messages, known, group, topic, q.LATEST))
        unread = reuse(messages.where(F.col("topic") == topic).join(starts, on=q.QUEUE, how="inner")
                               .where(F.col("queue_offset") >= F.col("start_offset")))
        relayed = relay_provinces(unread, keep=["msg_id", "queue_id", "queue_offset"])
        write_batch(msg.rejected(relayed), f"{out}/quarantine", batch_id)
        write_messages(msg.accepted(relayed).select(*RELAYED_MESSAGE.fieldNames()), f"{out}/messages",
                       batch_id=batch_id)

        read_upto = unread.groupBy("queue_id").agg((F.max("queue_offset") + 1).alias("_ff_read"))
        recorded = F.lit(run_at).cast("timestamp") if run_at is not None else F.current_timestamp()
        saved = (starts.join(read_upto, on="queue_id", how="left")
                       .select(F.lit(group).alias("group_name"), F.lit(topic).alias("topic"), "queue_id",
                               F.lit("saved").alias("kind"),
                               F.coalesce(F.col("_ff_read"), F.col("start_offset")).cast("long")
                               .alias("next_offset"),
                               recorded.alias("recorded_at")))
        write_batch(saved, f"{out}/positions", batch_id)
    return read_messages(spark, f"{out}/messages", RELAYED_MESSAGE, batch_id=batch_id).select(
        "msg_id", "queue_id", "queue_offset", "msg_key", "body")


def incremental_relay_run(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """An incremental relay run over the stored log and positions."""
    out = target or output_root(spark, "incremental-relay")
    return incremental_relay(spark, tables.queue_messages(spark, tables_dir),
                             tables.queue_positions(spark, tables_dir), out)
