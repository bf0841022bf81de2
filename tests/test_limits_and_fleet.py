"""Runs of readings, as-of lookups and the fleet board against plain-Python walks."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from conftest import normal_rows, pandas_table
from fleetflow.functions.text import utf8_text
from fleetflow.operators.asof import current_at, versions
from fleetflow.operators.messages import decode_alarms
from fleetflow.operators.patterns import match_members
from fleetflow.operators.ranking import value_bucket
from fleetflow.operators.readings import band_condition
from fleetflow.operators.runs import neighbour_runs
from fleetflow.plans import fleet
from fleetflow.schemas import QUEUE_MESSAGE


def walked(rows: set[tuple]) -> list[tuple]:
    """Runs of (key, at, speed) rows above 5, one record at a time."""
    found = []
    for key, mine in groupby(sorted(rows), key=lambda r: r[0]):
        for fast, run in groupby(mine, key=lambda r: r[2] is not None and r[2] > 5):
            if fast:
                run = list(run)
                found.append((key, run[0][1], run[-1][1], len(run), max(r[2] for r in run)))
    return sorted(found)


def runs(spark, rows: list[tuple], width: int) -> list[tuple]:
    df = spark.createDataFrame(rows, "key string, at long, speed double")
    got = neighbour_runs(df, ["key"], ["at"], F.col("speed") > 5, value_bucket("at", width), "speed")
    return sorted((r["key"], r["first"]["at"], r["last"]["at"], r["n"], r["peak"]) for r in got.collect())


def test_a_run_over_several_buckets_is_one(spark):
    rows = [("a", at, 9.0 + at) for at in range(8, 35)] + [("a", 7, 1.0), ("a", 35, 5.0), ("a", 60, 6.0), ("b", 20, 7.0)]
    assert runs(spark, rows, 10) == [("a", 8, 34, 27, 43.0), ("a", 60, 60, 1, 6.0), ("b", 20, 20, 1, 7.0)]


@pytest.mark.parametrize("width", [1, 3, 10, 1000])
def test_runs_equal_a_walk(spark, width):
    """A busy key with a third of all rows and more, empty buckets, copies and negative times."""
    drawn = random.Random(width)
    rows = [(drawn.choice("aaab"), at, drawn.choice([None, 1.0, 5.0, 6.0, 7.5, 9.0, 9.0])) for at in range(-50, 300)
            if drawn.random() < 0.8]
    rows += rows[::4]
    assert runs(spark, rows, width) == walked(set(rows))


def test_the_row_in_force_at_an_event(spark):
    day = datetime(2026, 3, 1)
    table = spark.createDataFrame(  # the same instant twice, a key with one row, and a null key
        [("a", day, 1, "old"), ("a", day + timedelta(5), 2, "x"), ("a", day + timedelta(5), 3, "new"), ("b", day, 4, None),
         (None, day, 5, "never")], "k string, since timestamp, n long, v string")
    events = spark.createDataFrame(
        [(1, "a", day - timedelta(1)), (2, "a", day), (3, "a", day + timedelta(5)), (4, "b", day + timedelta(9)), (5, None, day)],
        "e int, key string, at timestamp")
    found = versions(table, F.col("k"), "since", "n", {"v": F.col("v"), "n": F.col("n")})
    got = current_at(events, found, F.col("key"), F.col("at"))
    assert got.columns == ["e", "key", "at", "v", "n"]
    assert sorted((r["e"], r["v"], r["n"]) for r in got.collect()) == [
        (1, None, None), (2, "old", 1), (3, "new", 3), (4, None, 4), (5, None, None)]


def test_alarm_bodies(spark):
    bodies = [b"869 145.3", b"869 145", b"869 145.", b"869  145", b" 869 145", b"869 145\n", b"869 -1", b"8\xff9 1", b"8 69 1", b"",
              None, "é 1".encode(), "869 ١".encode()]
    rows = [(str(i), "alarms", 0, i, None, None, b, datetime(2026, 3, 1), datetime(2026, 3, 1)) for i, b in enumerate(bodies)]
    got = decode_alarms(spark.createDataFrame(rows, QUEUE_MESSAGE), ["queue_offset"]).orderBy("queue_offset").collect()
    assert [(r["imei"], r["speed"]) for r in got if r["reject_reason"] is None] == [("869", 145.3), ("869", 145.0), ("é", 1.0)]
    assert [r["reject_reason"] for r in got if r["queue_offset"] in (7, 10, 12)] == ["not UTF-8", "null body", "not an alarm"]


def number(value) -> float | None:
    try:
        return float(value) if isinstance(value, (int, float, str)) and not isinstance(value, bool) else None
    except ValueError:
        return None


def json_object(text: str | None) -> dict:
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def imei_of(fields: dict) -> str:
    imei = fields.get("imei")
    return (imei if isinstance(imei, str) else "" if imei is None else json.dumps(imei)).strip(" ")


def test_fleet_status_board(spark, tables_dir):
    devices, reports, events = {}, {}, {}
    for r in pandas_table(tables_dir, "device_registry").sort_values(["registered_at", "device_key"]).itertuples():
        devices[r.imei.strip(" ")] = (r.id, r.user_id)
    for r in pandas_table(tables_dir, "device_reports").sort_values(["kafka_ts", "kafka_partition", "kafka_offset"]).itertuples():
        fields = json_object(r.value)
        numbers = [number(fields.get(f)) for f in ("lat", "lng", "speed", "years", "months", "days")]
        if imei_of(fields) and None not in numbers:
            reports[imei_of(fields)] = (r.kafka_ts, *numbers[:3])
    messages = pandas_table(tables_dir, "queue_messages")
    for r in messages[messages.topic == "device-events"].sort_values(["born_ts", "queue_id", "queue_offset"]).itertuples():
        fields = json_object(r.body.decode(errors="replace") if r.body is not None else None)
        if imei_of(fields) and isinstance(fields.get("device_status"), str) and type(fields.get("battery")) is int:
            events[imei_of(fields)] = (r.born_ts, fields["device_status"], fields["battery"])
    got = fleet.fleet_status_board(spark, tables_dir)
    columns = got.columns
    expected = [(i, *d, *reports.get(i, (None,) * 4), *events.get(i, (None,) * 3)) for i, d in devices.items()]
    import pandas as pd
    assert normal_rows(got.toPandas()) == normal_rows(pd.DataFrame(expected, columns=columns))


def test_members_of_chosen_matches(spark):
    drawn = random.Random(8)
    rows = [(seq, drawn.choice("aab"), drawn.choice([50.0, 90.0, 130.0])) for seq in range(200)]
    df = spark.createDataFrame([*rows, *rows[::5]], "seq long, imei string, speed double")
    quick = {imei: [r[0] for r in rows if r[1] == imei and r[2] != 90] for imei in "ab"}
    chosen = [("a", quick["a"][3], quick["a"][60]), ("a", quick["a"][5], quick["a"][5]), ("b", quick["b"][0], quick["b"][-1]),
              ("b", quick["b"][4], quick["b"][2]), ("c", 1, 2)]
    matches = spark.createDataFrame(chosen, "imei string, first_seq long, last_seq long")
    got = match_members(df, ["imei"], ["seq"], band_condition(), value_bucket("seq", 30), "seq", matches, block_size=7)
    assert sorted((r["imei"], r["first_seq"], r["place"], r["seq"]) for r in got.collect()) == sorted(
        (imei, first, place, seq) for imei, first, last in chosen[:3]
        for place, seq in enumerate((s for s in quick[imei] if first <= s <= last), 1))


def test_incomplete_utf8_sequences_become_one_mark(spark):
    made = [b"a\xe4\xb8b", b"a\xff\xffb", b"\xf0\x9f\x98", b"\xc0\x80", b"ok \xe2\x82\xac", b"\xed\xa0\x80x"]
    got = spark.createDataFrame(list(enumerate(made)), "i int, b binary").orderBy("i").select(utf8_text("b")).collect()
    assert [r[0] for r in got] == [b.decode("utf-8", errors="replace") for b in made]
