"""Jobs without SQL, against plain-Python versions written from their definitions.

Each check reads the stored tables with pyarrow and walks the rows one by
one (JSON with the ``json`` module, UTF-8 with Python's decoder, the rule log
replayed change by change), so it shares no code with the Spark jobs.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import datetime, timezone

import pandas as pd
import pytest

from conftest import normal_rows, pandas_table
from fleetflow.plans import messages, queues, registry, reports, rules

WS = " \t\n\r\f\v"
NUMERIC = ["lat", "lng", "speed", "years", "months", "days"]
FIELDS = ["imei", "alarm_type", "lat", "lng", "create_time", "device_status", "mc_type", "push_time",
          "read_status", "speed", "status", "addr", "id", "index_name", "user_id", "user_parent_id",
          "extendedfield_3", "extendedfield_4", "extendedfield_5", "years", "months", "days"]


def rows(df) -> list[tuple]:
    return normal_rows(df.toPandas())


def ref_rows(records: list[tuple], columns: list[str]) -> list[tuple]:
    return normal_rows(pd.DataFrame.from_records(records, columns=columns))


# -- JSON reports -------------------------------------------------------------

def as_number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def parse_report(value):
    """(fields, reason): the typed report, or the reason it cannot be typed."""
    if value is None or value.strip() == "":
        return None, "empty"
    try:
        obj = json.loads(value)
    except ValueError:
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "not an object"
    if not isinstance(obj.get("imei"), str) or obj.get("imei") == "":
        return None, "imei"
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in NUMERIC:
            n = as_number(v)
            if n is None:
                return None, f
            out[f] = int(n) if f in ("years", "months", "days") else n
        else:
            out[f] = as_text(v)
    return out, None


def distinct_reports(tables_dir):
    rep = pandas_table(tables_dir, "device_reports")
    return rep.drop_duplicates(["kafka_partition", "kafka_offset"])


def accepted_reports(tables_dir):
    out = []
    for r in distinct_reports(tables_dir).itertuples(index=False):
        fields, reason = parse_report(r.value)
        if reason is None:
            out.append((r, fields))
    return out


def test_device_report_ingest(spark, tables_dir):
    expected = [(r.kafka_partition, r.kafka_offset, *[f[c] for c in FIELDS]) for r, f in accepted_reports(tables_dir)]
    got = reports.device_report_ingest(spark, tables_dir)
    assert rows(got) == ref_rows(expected, ["kafka_partition", "kafka_offset", *FIELDS])


def test_device_report_rejects(spark, tables_dir):
    expected = set()
    for r in distinct_reports(tables_dir).itertuples(index=False):
        if parse_report(r.value)[1] is not None:
            expected.add((r.kafka_partition, r.kafka_offset))
    got = reports.device_report_rejects(spark, tables_dir).toPandas()
    assert set(zip(got.kafka_partition, got.kafka_offset)) == expected
    assert got.reject_reason.notna().all()


def band(speed) -> bool:
    return speed is not None and speed == speed and (speed < 60 or speed > 120)


def counts_by_key(items, key, order):
    """n_matches = k - i + 1 per key in order."""
    groups = defaultdict(list)
    for it in items:
        groups[key(it)].append(it)
    out = []
    for members in groups.values():
        members.sort(key=order)
        k = len(members)
        for i, it in enumerate(members, start=1):
            out.append((it, k - i + 1))
    return out


def text_of(x: float) -> str:
    return repr(float(x)) if abs(x) >= 1e-3 or x == 0 else format(x, "f")


def test_route_by_field(spark, tables_dir):
    expected = []
    for r in distinct_reports(tables_dir).itertuples(index=False):
        try:
            obj = json.loads(r.value) if r.value and r.value.strip() else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            topic = as_text(obj.get("index_name"))
            tag = as_text(obj.get("alarm_type"))
            expected.append((r.kafka_partition, r.kafka_offset, "reports-default" if topic is None else topic,
                             "" if tag is None else tag))
    got = reports.route_reports_by_field(spark, tables_dir)
    assert rows(got) == ref_rows(expected, got.columns)


def test_table_insert_with_keys(spark, tables_dir):
    reg = pandas_table(tables_dir, "device_registry")
    known = set(reg.imei)
    first = {}
    for r in pandas_table(tables_dir, "device_reports").itertuples(index=False):
        try:
            obj = json.loads(r.value) if r.value and r.value.strip() else None
        except ValueError:
            obj = None
        if isinstance(obj, dict) and isinstance(obj.get("imei"), str) and obj["imei"] and obj["imei"] not in known:
            pos = (r.kafka_ts, r.kafka_partition, r.kafka_offset)
            first[obj["imei"]] = min(first.get(obj["imei"], pos), pos)
    m = int(reg.device_key.max())
    expected = [(m + i, imei) for i, (imei, _) in enumerate(sorted(first.items(), key=lambda kv: kv[1]), start=1)]
    got = reports.new_report_devices(spark, tables_dir)
    assert rows(got) == ref_rows(expected, ["device_key", "imei"])


# -- readings and the registry ------------------------------------------------

def test_register_new_devices(spark, tables_dir):
    reg = pandas_table(tables_dir, "device_registry")
    known = {i.strip(WS) for i in reg.imei}
    first = {}
    for r in pandas_table(tables_dir, "speed_readings").itertuples(index=False):
        if r.imei is None:
            continue
        dev = r.imei.strip(WS)
        if dev not in known and (dev not in first or r.seq < first[dev][0]):
            first[dev] = (r.seq, r.id)
    m = int(reg.device_key.max())
    ordered = sorted(first.items(), key=lambda kv: kv[1][0])
    expected = [(m + i, dev, rid, seq) for i, (dev, (seq, rid)) in enumerate(ordered, start=1)]
    got = registry.register_new_devices(spark, tables_dir)
    assert rows(got) == ref_rows(expected, ["device_key", "imei", "id", "first_seq"])


def epoch_ms(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    return int(text)


# -- the rule log ---------------------------------------------------------------

def replay(start: dict, log: pd.DataFrame, outcomes: list | None = None) -> dict:
    table = dict(start)
    for c in log.itertuples(index=False):
        thr = None if c.threshold is None or c.threshold != c.threshold else c.threshold
        hit = 0
        if c.op == "insert" and c.id not in table and thr is not None:
            table[c.id], hit = thr, 1
        elif c.op == "update" and c.id in table and thr is not None:
            table[c.id], hit = thr, 1
        elif c.op == "delete" and c.id in table:
            del table[c.id]
            hit = 1
        if outcomes is not None:
            outcomes.append((c.change_id, c.op, c.id, hit))
    return table


def rule_inputs(tables_dir):
    start = dict(pandas_table(tables_dir, "event_mapping")[["id", "threshold"]].itertuples(index=False))
    log = pandas_table(tables_dir, "rule_changes").drop_duplicates(["change_id"]).sort_values("change_id")
    return start, log


def test_rule_table_sync(spark, tables_dir):
    start, log = rule_inputs(tables_dir)
    expected = sorted(replay(start, log).items())
    assert rows(rules.rule_table_sync(spark, tables_dir)) == ref_rows(expected, ["id", "threshold"])


def test_rule_snapshot_as_of(spark, tables_dir):
    start, log = rule_inputs(tables_dir)
    at = datetime(2026, 3, 15, tzinfo=timezone.utc)
    expected = sorted(replay(start, log[log.changed_at <= at]).items())
    assert rows(rules.rule_snapshot_as_of(spark, tables_dir)) == ref_rows(expected, ["id", "threshold"])


def test_rule_change_outcome(spark, tables_dir):
    start, log = rule_inputs(tables_dir)
    outcomes: list = []
    replay(start, log, outcomes)
    got = rules.rule_change_outcome(spark, tables_dir)
    assert rows(got) == ref_rows(outcomes, ["change_id", "op", "id", "affected"])


# -- messages -------------------------------------------------------------------

def utf8(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def province(address):
    """(province, rejected)."""
    if address is None:
        return None, True
    words = re.findall(r"[^ \t\n\r\f\v]+", address)
    if address == "":
        return "", False
    if not words:
        return None, True
    return words[-1], False


def address_messages(tables_dir):
    m = pandas_table(tables_dir, "queue_messages")
    return m[m.topic == "addresses"]


def test_decode_messages(spark, tables_dir):
    expected = [(r.msg_id, r.msg_key, utf8(r.body)) for r in address_messages(tables_dir).itertuples(index=False)]
    got = messages.decoded_addresses(spark, tables_dir)
    assert rows(got) == ref_rows(expected, ["msg_id", "id", "address"])


def test_decode_messages_nonnull(spark, tables_dir):
    m = pandas_table(tables_dir, "queue_messages")
    expected = [(r.msg_id, r.msg_key or "", utf8(r.body) or "")
                for r in m[m.topic == "alarms"].itertuples(index=False)]
    got = messages.decoded_alarms(spark, tables_dir)
    assert rows(got) == ref_rows(expected, ["msg_id", "msg_key", "body"])


def relayed(tables_dir, tags=None):
    out = []
    for r in address_messages(tables_dir).itertuples(index=False):
        if tags is not None and r.tag not in tags:
            continue
        p, bad = province(utf8(r.body))
        if not bad:
            out.append((r, p))
    return out


def test_extract_province(spark, tables_dir):
    expected = [(r.msg_id, r.msg_key, p) for r, p in relayed(tables_dir)]
    got = messages.address_provinces(spark, tables_dir)
    assert rows(got) == ref_rows(expected, ["msg_id", "id", "province"])


def test_province_relay_job(spark, tables_dir):
    expected = [(r.msg_id, "mqTest", "", r.msg_key or "", p, 5) for r, p in relayed(tables_dir)]
    got = messages.province_relay_job(spark, tables_dir)
    assert rows(got) == ref_rows(expected, got.columns)


def test_tagged_province_relay(spark, tables_dir):
    expected = [(r.msg_id, r.msg_key or "", p, "mqTest", 5) for r, p in relayed(tables_dir, {"TagA", "TagC"})]
    got = messages.tagged_province_relay(spark, tables_dir)
    assert rows(got) == ref_rows(expected, got.columns)


def test_incremental_relay_run(spark, tables_dir, tmp_path):
    msgs = address_messages(tables_dir)
    pos = pandas_table(tables_dir, "queue_positions")
    pos = pos[(pos.group_name == "relay-group") & (pos.topic == "addresses")]
    start = {}
    for qid, g in msgs.groupby("queue_id"):
        saved = pos[(pos.queue_id == qid) & (pos.kind == "saved")].next_offset
        committed = pos[(pos.queue_id == qid) & (pos.kind == "committed")].next_offset
        if len(saved):
            start[qid] = int(saved.max())
        elif len(committed) and committed.max() >= 0:
            start[qid] = int(committed.max())
        else:
            start[qid] = int(g.queue_offset.max()) + 1
    expected = []
    for r in msgs.itertuples(index=False):
        if r.queue_offset >= start[r.queue_id]:
            p, bad = province(utf8(r.body))
            if not bad:
                expected.append((r.msg_id, r.queue_id, r.queue_offset, r.msg_key or "", p))
    columns = ["msg_id", "queue_id", "queue_offset", "msg_key", "body"]
    out = str(tmp_path / "relay")
    assert rows(queues.incremental_relay_run(spark, tables_dir, out)) == ref_rows(expected, columns)
    # A second run into the same folder finds nothing new, and keeps what is there.
    assert queues.incremental_relay_run(spark, tables_dir, out).count() == 0
    assert spark.read.parquet(f"{out}/messages").count() == len(expected)


def test_relay_stopped_before_saving_positions_repeats_nothing(spark, tables_dir, tmp_path, monkeypatch):
    expected = queues.incremental_relay_run(spark, tables_dir, str(tmp_path / "whole"))
    out = str(tmp_path / "stopped")
    write = queues.write_batch

    def stop_at_positions(df, path, batch_id):
        if path.endswith("/positions"):
            raise RuntimeError("stopped")
        write(df, path, batch_id)

    monkeypatch.setattr(queues, "write_batch", stop_at_positions)
    with pytest.raises(RuntimeError, match="stopped"):
        queues.incremental_relay_run(spark, tables_dir, out)
    monkeypatch.undo()
    again = queues.incremental_relay_run(spark, tables_dir, out)
    assert rows(again) == rows(expected)
    assert spark.read.parquet(f"{out}/messages").count() == expected.count()


def test_relay_restarted_under_its_batch_replaces_its_rows(spark, tables_dir, tmp_path):
    out = str(tmp_path / "relay")
    first = messages.province_relay_job(spark, tables_dir, out, batch_id=3).count()
    assert messages.province_relay_job(spark, tables_dir, out, batch_id=3).count() == first
    assert spark.read.parquet(f"{out}/messages").count() == first


def test_queue_write_twice_does_not_duplicate(spark, tables_dir, tmp_path):
    target = str(tmp_path / "store")
    first = messages.write_validated(spark, tables_dir, target, batch_id=7).count()
    again = messages.write_validated(spark, tables_dir, target, batch_id=7)
    assert again.count() == first == again.select("msg_id").distinct().count()
    m = pandas_table(tables_dir, "queue_messages")
    assert first == int(m.body.notna().sum())
