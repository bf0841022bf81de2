"""Small hand-made inputs with answers worked out by hand: bounds, nulls, NaN,
white space, routing, offsets, delays and the pattern's match counts."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.functions.delay import delay_seconds
from fleetflow.functions.text import double_text
from fleetflow.operators import messages as msg
from fleetflow.operators import queues as q
from fleetflow.operators.patterns import enumerate_matches, expand_first_events, match_counts
from fleetflow.operators.ranking import value_bucket
from fleetflow.operators.readings import band_condition, over_limit_condition, speed_band_filter
from fleetflow.operators.reports import ingest_device_reports
from fleetflow.sources.jdbc import scalar_query
from fleetflow.sources.queues import queue_scan

UTC = timezone.utc
READING = "seq long, imei string, speed double"


def readings(spark, rows):
    return spark.createDataFrame(rows, READING)


def test_band_bounds_are_strict(spark):
    df = readings(spark, [(i, "A", s) for i, s in enumerate([59.99, 60.0, 120.0, 120.01, float("nan"), None])])
    kept = sorted(x.speed for x in speed_band_filter(df).collect())
    assert kept == [59.99, 120.01]


def test_one_or_more_pattern_counts(spark):
    df = readings(spark, [(i, "A", s) for i, s in enumerate([130.0, 100.0, 50.0, 120.0, 60.0, 140.0])])
    counted = match_counts(df, ["imei"], ["seq"], band_condition("speed"), value_bucket("seq", 2))
    assert sorted((x.speed, x.n_matches) for x in counted.collect()) == [(50.0, 2), (130.0, 3), (140.0, 1)]
    alarms = sorted(x.speed for x in expand_first_events(counted, ["imei", "speed"]).collect())
    assert alarms == [50.0, 50.0, 130.0, 130.0, 130.0, 140.0]
    matches = enumerate_matches(df, ["imei"], ["seq"], band_condition("speed"), value_bucket("seq", 2),
                                id_col="seq", carry=["speed"])
    got = sorted((x.first_seq, x.last_seq, x.length) for x in matches.collect())
    assert got == [(0, 0, 1), (0, 2, 2), (0, 5, 3), (2, 2, 1), (2, 5, 2), (5, 5, 1)]


def test_keyed_and_global_patterns(spark):
    df = readings(spark, [(1, "A", 130.0), (2, "B", 140.0), (3, "A", 150.0)])
    cond = over_limit_condition("speed", 120.0)
    keyed = match_counts(df, ["imei"], ["seq"], cond, value_bucket("seq", 1))
    assert sorted((x.speed, x.n_matches) for x in keyed.collect()) == [(130.0, 2), (140.0, 1), (150.0, 1)]
    glob = match_counts(df, [], ["seq"], cond, value_bucket("seq", 1))
    assert sorted((x.speed, x.n_matches) for x in glob.collect()) == [(130.0, 3), (140.0, 2), (150.0, 1)]


def test_copies_and_null_keys_do_not_count(spark):
    # Seq 2 arrives twice; a reading without a device never matches.
    df = readings(spark, [(1, "A", 130.0), (2, "A", 130.0), (2, "A", 130.0), (3, None, 150.0)])
    counted = match_counts(df, ["imei"], ["seq"], band_condition("speed"), value_bucket("seq", 1))
    assert sorted((x.seq, x.n_matches) for x in counted.collect()) == [(1, 2), (2, 1)]


# A device report made up for the test; the variants below break it on purpose.
REPORT = ('{"imei":"A","alarm_type":"1","lat":1.5,"lng":2.5,"create_time":"t","device_status":"s",'
          '"mc_type":"m","push_time":"p","read_status":"0","speed":"130.5","status":"1","addr":"x",'
          '"id":"001","index_name":"i","user_id":"u","user_parent_id":null,"extendedfield_3":"",'
          '"extendedfield_4":null,"extendedfield_5":"","years":"2026","months":3.9,"days":1,"extra":7}')


def test_report_typing(spark):
    no_addr = REPORT.replace('"addr":"x",', "")
    no_speed = REPORT.replace('"speed":"130.5",', "")
    no_imei = REPORT.replace('"imei":"A",', "")
    values = [REPORT, no_addr, "{bad", "", "   ", no_speed, no_imei, "[1]"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "kafka_offset long, value string") \
              .withColumn("kafka_partition", F.lit(0))
    typed = {x.kafka_offset: x for x in ingest_device_reports(df).collect()}
    assert typed[0].reject_reason is None and typed[0].speed == 130.5 and typed[0].years == 2026
    assert typed[0].months == 3 and typed[0].user_parent_id is None
    assert typed[1].reject_reason is None and typed[1].addr is None
    assert all(typed[i].reject_reason is not None for i in range(2, 8))


def message_rows(spark, rows):
    schema = "msg_id string, topic string, tag string, msg_key string, body binary"
    return spark.createDataFrame(rows, schema)


def test_tag_filter(spark):
    df = message_rows(spark, [(str(i), "t", tag, None, None) for i, tag in enumerate(["a", "b", "c", None, ""])])
    assert sorted(x.tag for x in msg.tag_filter(df, "a || b").collect()) == ["a", "b"]
    assert msg.tag_filter(df, "*").count() == 5


def test_decoding(spark):
    # Made-up messages; the second body is deliberately invalid UTF-8 (byte FF).
    df = message_rows(spark, [("1", "t", None, None, None), ("2", "t", None, "k", bytearray(b"a\xff"))])
    plain = {x.msg_id: x for x in msg.decode_messages(df, "key", "value", keep=["msg_id"]).collect()}
    assert plain["1"].key is None and plain["1"].value is None
    assert plain["2"].value == "a�"
    filled = {x.msg_id: x for x in msg.decode_messages_nonnull(df, keep=["msg_id"]).collect()}
    assert filled["1"].msg_key == "" and filled["1"].body == ""


def test_last_word(spark):
    addresses = ["x y", "x  y ", "y", "", "  ", None, "a\tb\n", "中国 广东"]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(addresses)], "n int, address string")
    out = {x.n: x for x in msg.extract_province(df).collect()}
    assert [out[i].province for i in (0, 1, 2, 3, 6, 7)] == ["y", "y", "y", "", "b", "广东"]
    assert out[4].reject_reason is not None and out[5].reject_reason is not None


def test_encoding_and_routing(spark):
    alarms = spark.createDataFrame([("A", 130.0), ("B", 59.9), ("C", 0.0), ("D", 1.0e7), ("E", 1.0e-4)],
                                   "imei string, speed double")
    bodies = sorted(x.body for x in msg.encode_alarms(alarms).collect())
    assert bodies == ["A 130.0", "B 59.9", "C 0.0", "D 10000000.0", "E 0.0001"]
    assert {x.msg_key for x in msg.encode_alarms(alarms).collect()} == {"alarmMessage: "}
    recs = spark.createDataFrame([("t",), ("7",), ("",), (None,)], "f string")
    routed = [x.topic for x in msg.route_by_field(recs, F.col("f"), "dflt", None).collect()]
    assert sorted(routed) == ["", "7", "dflt", "t"]


def test_validation(spark):
    df = message_rows(spark, [("1", "t", None, None, bytearray(b"x")), ("2", None, "a", "k", None),
                              ("3", "t", "a", "k", None), ("4", "t", "a", "k", bytearray(b""))])
    judged = {x.msg_id: x for x in msg.validate_messages(df).collect()}
    assert judged["1"].tag == "" and judged["1"].msg_key == "" and judged["1"].reject_reason is None
    assert judged["2"].reject_reason == "null topic"
    assert judged["3"].reject_reason == "null body"
    assert judged["4"].reject_reason is None
    with pytest.raises(Exception, match="invalid message"):
        msg.require_valid(msg.validate_messages(df)).collect()


def test_delay_levels(spark):
    df = spark.createDataFrame([(lvl,) for lvl in [-1, 0, 5, 18, 99]], "level int")
    out = df.select(delay_seconds(F.col("level")).alias("s")).collect()
    assert [x.s for x in out] == [0, 0, 60, 7200, 7200]


def test_start_positions(spark):
    def t(second):
        return datetime(2026, 3, 1, 0, 0, second, tzinfo=UTC)

    def first(df):
        return df.collect()[0].start_offset

    log = spark.createDataFrame([("x", 0, 3, t(10)), ("x", 0, 4, t(20)), ("x", 0, 5, t(30))],
                                "topic string, queue_id int, queue_offset long, store_ts timestamp")
    assert first(q.queue_start_position(log, "earliest")) == 3
    assert first(q.queue_start_position(log, "latest")) == 6
    assert first(q.queue_start_position(log, "timestamp", t(15))) == 4
    assert first(q.queue_start_position(log, "timestamp", t(59))) == 6
    with pytest.raises(ValueError):
        q.queue_start_position(log, "middle")


def test_resume_and_progress(spark):
    log = spark.createDataFrame([("x", 0, o, f"m{o}") for o in range(3, 9)],
                                "topic string, queue_id int, queue_offset long, msg_id string")
    pos_schema = "group_name string, topic string, queue_id int, kind string, next_offset long"
    cases = [([("g", "x", 0, "saved", 5), ("g", "x", 0, "committed", 4)], 5),
             ([("g", "x", 0, "committed", 4)], 4),
             ([("g", "x", 0, "committed", -1)], 3)]
    for rows, start in cases:
        positions = spark.createDataFrame(rows, pos_schema)
        got = q.queue_resume(log, positions, "g", "x")
        assert min(x.queue_offset for x in got.collect()) == start
    consumed = spark.createDataFrame([("x", 0, 3), ("x", 0, 4)], "topic string, queue_id int, queue_offset long")
    previous = spark.createDataFrame([("x", 0, 7)], "topic string, queue_id int, next_offset long")
    assert q.queue_progress(consumed, previous).collect()[0].next_offset == 7


def test_empty_topic_is_an_error(spark):
    with pytest.raises(ValueError):
        queue_scan(message_rows(spark, []), "")


def test_scalar_query_of_nothing_is_one_null(spark):
    t = spark.createDataFrame([(1, "002")], "device_key long, id string")
    out = scalar_query(spark, {"t": t}, "SELECT max(device_key) FROM {t} WHERE id = ? GROUP BY id", ["001"])
    assert [tuple(x) for x in out.collect()] == [(None,)]


def test_double_text(spark):
    values = [130.0, 59.9, 0.0, -0.5, 1.0e7, 1.5e-3, 1.0e-4, 123456789.125, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.DoubleType())]))
    got = [x.t for x in df.select(double_text("v").alias("t")).collect()]
    assert got == ["130.0", "59.9", "0.0", "-0.5", "10000000.0", "0.0015", "0.0001", "123456789.125", "NaN", None]


def test_generated_keys_follow_the_largest(spark):
    from fleetflow.sinks.tables import next_keys
    table = spark.createDataFrame([(1,), (3,), (2,)], "device_key long")
    rows = spark.createDataFrame([("b", 20), ("a", 10)], "imei string, first_seq long")
    keyed = next_keys(rows, table, "device_key", ["first_seq"], value_bucket("first_seq", 4))
    assert sorted((x.device_key, x.imei) for x in keyed.collect()) == [(4, "a"), (5, "b")]
    empty = spark.createDataFrame([], "device_key long")
    assert sorted(x.device_key for x in next_keys(rows, empty, "device_key", ["first_seq"],
                                                  value_bucket("first_seq", 4)).collect()) == [1, 2]


def test_broker_records_and_modes(spark):
    from fleetflow.sinks.broker import as_kafka_records, producer_options
    m = spark.createDataFrame([("t", "alarmMessage: ", "A 130.0", 5)],
                              "topic string, msg_key string, body string, delay_level int")
    rec = as_kafka_records(m).collect()[0]
    assert rec.topic == "t" and bytes(rec.key) == b"alarmMessage: " and bytes(rec.value) == b"A 130.0"
    assert bytes(rec.headers[0].value) == b"5"
    assert producer_options("sync")["kafka.acks"] == "all"
    assert producer_options("batched", batch_size=1000)["kafka.linger.ms"] != "0"
    with pytest.raises(ValueError):
        producer_options("carrier-pigeon")


def test_absent_fields_and_default_start_time(spark):
    df = spark.createDataFrame([("A", "001"), (None, None)], "imei string, id string")
    got = sorted((x.msg_key, x.body) for x in msg.encode_messages(df, "nope", "id").collect()
                 if x.body is not None)
    assert got == [(None, bytearray(b"001"))]
    assert msg.encode_messages(df, "imei", None).where(F.col("body").isNotNull()).count() == 0
    log = spark.createDataFrame([("x", 0, 3, datetime(2026, 3, 1, tzinfo=UTC))],
                                "topic string, queue_id int, queue_offset long, store_ts timestamp")
    # With no instant, "from a point in time" means from now: nothing stored yet, so the next offset.
    assert q.queue_start_position(log, "timestamp").collect()[0].start_offset == 4


def test_strict_typing_fails_on_a_bad_report(spark):
    # "{bad" is deliberately broken JSON, made up for the test.
    df = spark.createDataFrame([(0, 0, "{bad")], "kafka_partition int, kafka_offset long, value string")
    with pytest.raises(Exception, match="invalid message"):
        ingest_device_reports(df, strict=True).collect()


def test_routing_fields_from_json(spark):
    from fleetflow.operators.reports import json_object_fields
    # Made-up report bodies: a number, an empty string, a missing field and a JSON null.
    values = ['{"index_name":7,"alarm_type":""}', '{"alarm_type":"sos"}', '{"index_name":null}', "[1]"]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset long, value string")
    fields = json_object_fields(df, ["index_name", "alarm_type"])
    routed = msg.route_by_field(fields, F.col("index_name"), "dflt", F.col("alarm_type"), "")
    got = sorted((x.kafka_offset, x.topic, x.tag) for x in routed.collect())
    assert got == [(0, "7", ""), (1, "dflt", "sos"), (2, "dflt", "")]


def test_console_prints_every_copy(spark, tmp_path):
    """The tasks print to their own output, here sent to a file by a process of its own."""
    import subprocess
    import sys
    code = ("from fleetflow.session import build_session; from fleetflow.sinks.console import print_lines\n"
            "s = build_session(master='local[2]')\n"
            "print_lines(s.createDataFrame([('a 1', 10000), ('b 2', 3), ('c 3', 0), ('d 4', 4096)], 'line string, n long'), "
            "copies_col='n')")
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    lines = (out.stdout + out.stderr).splitlines()
    assert [lines.count(x) for x in ("a 1", "b 2", "c 3", "d 4")] == [10000, 3, 0, 4096]
