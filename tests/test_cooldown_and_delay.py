"""Alarms with a silence after each, and waiting messages, against plain-Python walks."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from fleetflow.operators.cooldown import cooldown_alarms
from fleetflow.operators.queues import delay_history
from fleetflow.schemas import QUEUE_MESSAGE, QUEUE_POSITION

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def walked(rows: set[tuple], silence: float) -> list[tuple]:
    """Alarms of (key, instant, seq) rows as (key, instant, members), one record at a time."""
    found = []
    for key, at, seq in sorted(rows):
        if not found or found[-1][0] != key or at - found[-1][1] >= silence:
            found.append((key, at, []))
        found[-1][2].append(seq)
    return found


@pytest.mark.parametrize("gap", [1, 7, 40, 400])
def test_alarms_equal_a_walk(spark, gap):
    """A busy device without a pause, others with long ones, equal instants, copies and missing keys."""
    drawn, at, rows = random.Random(gap), -5000, []
    for seq in range(3000):
        at += drawn.choice([0, gap, drawn.randrange(2 * gap)])
        rows.append((drawn.choice("aaaab"), at, seq))
    rows += rows[::7]
    given = [*rows, (None, 5, 1), ("a", None, 2)]
    df = spark.createDataFrame(given, "k string, s long, seq long").withColumn("at", F.timestamp_seconds("s"))
    got = cooldown_alarms(df, "k", "at", ["seq"], 60).withColumn("s", F.unix_seconds("raised_at")).collect()
    assert sorted((r["k"], r["s"], [m["seq"] for m in r["members"]]) for r in got) == walked(set(rows), 60)


def test_delay_history_equals_a_count(spark):
    """Offsets stored out of order, positions ahead of the log or behind older ones, equal instants."""
    drawn = random.Random(3)

    def instant() -> datetime:
        return START + timedelta(minutes=drawn.randrange(600))

    log = [(str(n), "t", n % 2, drawn.randrange(200) if n % 5 else n, None, None, None, START, instant()) for n in range(300)]
    saved = [(drawn.choice(["g", "h"]), "t", drawn.randrange(3), "saved", min(drawn.randrange(250), n * 3), instant()) for n in range(120)]
    saved += saved[::6] + [("g", "t", 0, "committed", 999, START)]
    got = delay_history(spark.createDataFrame(log, QUEUE_MESSAGE), spark.createDataFrame(saved, QUEUE_POSITION))
    expected = {}
    for group, _, queue, kind, _, at in saved:
        if kind == "saved":
            position = max(s[4] for s in saved if s[:4] == (group, "t", queue, "saved") and s[5] <= at)
            waiting = [m[8] for m in log if m[2] == queue and m[8] <= at and m[3] >= position]
            expected[group, queue, at] = (position, len(waiting), min(waiting, default=None))
    rows = got.withColumns({c: F.unix_seconds(c) for c in ("recorded_at", "waiting_since")}).collect()
    assert len(rows) == len(expected)
    assert {(r["group_name"], r["queue_id"], r["recorded_at"]): (r["position"], r["n_waiting"], r["waiting_since"]) for r in rows} == {
        (g, queue, at.timestamp()): (p, n, since and since.timestamp()) for (g, queue, at), (p, n, since) in expected.items()}
