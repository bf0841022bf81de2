"""Queue positions: where consumers start, resume and stand.

A topic is a set of queues of offset-addressed messages; a position is "the
next offset to read".  Every operator here aggregates per queue with partial
(map-side) aggregation, so a hot queue is never gathered into one task, and
then joins the resulting one-row-per-queue table back to the messages; that
table is tiny and the adaptive planner broadcasts it at run time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.time import utc_instant
from fleetflow.operators.ranking import running_totals, time_bucket, value_bucket
from fleetflow.session import checkpoint_root

QUEUE = ["topic", "queue_id"]
EARLIEST, LATEST, TIMESTAMP = "earliest", "latest", "timestamp"
START_MODES = (EARLIEST, LATEST, TIMESTAMP)


def queue_bounds(messages: DataFrame) -> DataFrame:
    """``topic, queue_id, earliest, latest`` (latest = largest offset + 1)."""
    return (messages.groupBy(*QUEUE)
                    .agg(F.min("queue_offset").alias("earliest"),
                         (F.max("queue_offset") + 1).alias("latest")))


def queue_start_position(messages: DataFrame, mode: str = LATEST,
                         ts: datetime | str | None = None, ts_col: str = "store_ts") -> DataFrame:
    """Start offset per queue for a consumer with no saved position.

    ``earliest``: the smallest retained offset.  ``latest`` (default): the next
    offset to be written.  ``timestamp``: the first message stored at or after
    ``ts`` (default now), or the next offset to be written when there is none.
    """
    if mode not in START_MODES:
        raise ValueError(f"unknown start mode {mode!r}; expected one of {START_MODES}")
    if mode == EARLIEST:
        agg = F.min("queue_offset")
    elif mode == LATEST:
        agg = F.max("queue_offset") + 1
    else:
        at = utc_instant(ts) if ts is not None else F.current_timestamp()
        agg = F.coalesce(F.min(F.when(F.col(ts_col) >= at, F.col("queue_offset"))),
                         F.max("queue_offset") + 1)
    return messages.groupBy(*QUEUE).agg(agg.cast("long").alias("start_offset"))


def group_positions(positions: DataFrame, group: str, topic: str | None = None) -> DataFrame:
    """Saved and committed offsets of one consumer group, one row per queue.

    ``saved``: the largest offset among the group's saved snapshots (an older
    snapshot may hold the larger one); ``committed``: the largest committed
    offset, -1 meaning none.  Repeated rows change nothing.
    """
    p = positions.where(F.col("group_name") == group)
    if topic is not None:
        p = p.where(F.col("topic") == topic)
    return (p.groupBy(*QUEUE)
             .agg(F.max(F.when(F.col("kind") == "saved", F.col("next_offset"))).alias("saved"),
                  F.max(F.when(F.col("kind") == "committed", F.col("next_offset"))).alias("committed")))


def resume_start(messages: DataFrame, positions: DataFrame, group: str, topic: str,
                 fallback: str = EARLIEST) -> DataFrame:
    """``topic, queue_id, start_offset`` for every queue of the topic.

    The saved position wins; else the committed offset when it is >= 0; else
    the start given by ``fallback`` (a :func:`queue_start_position` mode).
    """
    queues = messages.where(F.col("topic") == topic)
    fallback_start = queue_start_position(queues, fallback).withColumnRenamed("start_offset", "_ff_fb")
    group_pos = group_positions(positions, group, topic)
    start = F.coalesce(F.col("saved"),
                       F.when(F.col("committed") >= 0, F.col("committed")),
                       F.col("_ff_fb"))
    return (fallback_start.join(group_pos, on=QUEUE, how="left")
                          .select(*QUEUE, start.cast("long").alias("start_offset")))


def queue_resume(messages: DataFrame, positions: DataFrame, group: str, topic: str,
                 fallback: str = EARLIEST) -> DataFrame:
    """Messages the group has not yet read, with their queue's ``start_offset``."""
    starts = resume_start(messages, positions, group, topic, fallback)
    return (messages.where(F.col("topic") == topic)
                    .join(starts, on=QUEUE, how="inner")
                    .where(F.col("queue_offset") >= F.col("start_offset")))


def queue_progress(consumed: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Next offset per queue: one past the largest offset consumed, merged with
    a previous snapshot of ``(topic, queue_id, next_offset)``; the largest wins."""
    now = consumed.select(*QUEUE, (F.col("queue_offset") + 1).alias("next_offset"))
    if previous is not None:
        now = now.unionByName(previous.select(*QUEUE, "next_offset"))
    return now.groupBy(*QUEUE).agg(F.max("next_offset").cast("long").alias("next_offset"))


def consumer_lag(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Per group and queue with a committed row: the committed offset and how
    many stored messages lie beyond it (all retained ones when it is -1)."""
    committed = (positions.where(F.col("kind") == "committed")
                          .groupBy("group_name", *QUEUE)
                          .agg(F.max("next_offset").alias("committed")))
    bounds = queue_bounds(messages)
    lag = F.when(F.col("committed") >= 0, F.col("latest") - F.col("committed")) \
           .otherwise(F.col("latest") - F.col("earliest"))
    return (committed.join(bounds, on=QUEUE, how="left")
                     .select("group_name", *QUEUE, F.col("committed").cast("long").alias("committed"),
                             lag.cast("long").alias("lag")))


def _snapshots_before(log: DataFrame, snapshots: DataFrame, keys: list[str], at: str, snapshot_at: str,
                      bucket: Column, name: str, equal: bool) -> DataFrame:
    """Add to each row of ``log`` how many snapshots of its key have a smaller
    ``snapshot_at`` than its ``at``, or with ``equal`` no larger one."""
    both = log.withColumns({"_ff_at": F.col(at), "_ff_one": F.lit(0)}).unionByName(
        snapshots.select(*keys, F.col(snapshot_at).alias("_ff_at"), F.lit(1).alias("_ff_one")), allowMissingColumns=True)
    ties = F.desc("_ff_one") if equal else F.asc("_ff_one")
    return running_totals(both, keys, [F.col("_ff_at"), ties], bucket, {name: (F.sum, F.col("_ff_one"))}) \
        .where("_ff_one = 0").drop("_ff_at", "_ff_one")


def delay_history(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """How far each group was behind on each queue whenever it saved its position.

    One row per group, queue and ``recorded_at``: the ``position`` (largest offset saved so
    far), ``n_waiting`` messages stored by then at or beyond it, and ``waiting_since``,
    when the oldest of them was stored (null if none waits).

    A position never falls, so a message waits in consecutive snapshots: those from its
    storing until the position passes its offset.  It is counted where it starts and where
    it stops to wait, and never joined to the snapshots in between.
    """
    checkpoint_root(messages.sparkSession)
    line = ["group_name", *QUEUE]
    saved = positions.where(F.col("kind") == "saved").groupBy(*line, "recorded_at").agg(F.max("next_offset").alias("saved"))
    snapshots = running_totals(saved, line, [F.col("recorded_at")], time_bucket("recorded_at"),
                               {"position": (F.max, F.col("saved")), "n": (F.sum, F.lit(1))}).drop("saved").checkpoint()
    log = messages.select(*QUEUE, "queue_offset", "store_ts").join(snapshots.select(*line).distinct(), QUEUE)
    log = _snapshots_before(log, snapshots, line, "store_ts", "recorded_at", time_bucket("_ff_at"), "missed", equal=False)
    log = _snapshots_before(log, snapshots, line, "queue_offset", "position", value_bucket("_ff_at"), "unread", equal=True)

    def change(n: Column, waiting: int, since: Column) -> Column:
        return F.struct(n.alias("n"), F.lit(waiting).alias("change"), since.alias("stored"))
    nothing = F.lit(None).cast("timestamp")
    changes = log.where("missed < unread").select(*line, F.inline(F.array(
        change(F.col("missed") + 1, 1, nothing), change(F.col("unread") + 1, -1, nothing),
        change(F.col("unread"), 0, F.col("store_ts"))))) \
        .groupBy(*line, "n").agg(F.sum("change").alias("change"), F.min("stored").alias("stored"))
    history = snapshots.join(changes, [*line, "n"], "left").checkpoint()
    # The oldest message at or beyond a position is among those that stop to wait here or later.
    history = running_totals(history, line, [F.col("n")], value_bucket("n"), {"n_waiting": (F.sum, F.col("change"))})
    history = running_totals(history, line, [F.desc("n")], value_bucket(-F.col("n")), {"oldest": (F.min, F.col("stored"))})
    return history.select(*line, "recorded_at", "position", "n_waiting",
                          F.when(F.col("n_waiting") > 0, F.col("oldest")).alias("waiting_since"))
