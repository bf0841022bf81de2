"""What counts as a report, and appends to an existing registry."""

from __future__ import annotations

import threading
from datetime import datetime

import pytest

from fleetflow.operators.reports import ingest_device_reports
from fleetflow.plans import registry, reports
from fleetflow.schemas import DEVICE, DEVICE_REPORT_RECORD
from fleetflow.sinks.tables import append_keyed
from fleetflow.sources import tables

NUMBERS = '"lat":1,"lng":2,"speed":%s,"years":"2026","months":3,"days":4.9'


@pytest.mark.parametrize("value, reason", [  # made-up reports
    ('{"imei":"1",' + NUMBERS % '"130.5"' + "}", None),
    ('{"imei":123,' + NUMBERS % "1e2" + ',"other":[1]}', None),
    ('{"imei":"1",' + NUMBERS % "1" + "} xyz", "not a JSON object"),
    ('{"imei":"1",' + NUMBERS % "1" + '}{"imei":"2"}', "not a JSON object"),
    ('{"imei":"1",' + NUMBERS % "1" + '},{"imei":"2"}', "not a JSON object"),
    ('{"imei":"1",' + NUMBERS % "1" + "}]", "not a JSON object"),
    ('{"imei":"1",' + NUMBERS % "1" + "}] xyz", "not a JSON object"),
    ('{"imei":"1",' + NUMBERS % "1" + "}} xyz", "not a JSON object"),
    ('{"imei":"1",' + NUMBERS % "1" + '},{"imei":"2"}] xyz', "not a JSON object"),
    ('{"imei":"0","imei":"1",' + NUMBERS % "1" + "} \n", None),
    ("{'imei':'1'," + NUMBERS % "1" + "}", "not a JSON object"),
    ('{"imei":"1",' + NUMBERS % '"NaN"' + "}", "speed missing or not a number"),
    ('{"imei":"1",' + NUMBERS % '"Infinity"' + "}", "speed missing or not a number"),
    ('{"imei":"1",' + NUMBERS % '"130d"' + "}", "speed missing or not a number"),
    ("[1]", "not a JSON object"), ("null", "not a JSON object"), (" \n", "empty or blank value"), (None, "empty or blank value"),
])
def test_report_typing(spark, value, reason):
    got = ingest_device_reports(spark.createDataFrame([(value,)], "value string"), keep=[]).first()
    assert got["reject_reason"] == reason
    if reason is None:
        assert (got["years"], got["days"]) == (2026, 4)


@pytest.mark.parametrize("sent, text", [
    ("1e3", "1e3"), ("1.10", "1.10"), ("-0.5E-2", "-0.5E-2"), ("12", "12"), ("123456789012345678", "123456789012345678"),
    ('"1000.0"', "1000.0"), ('"1e3"', "1e3"), ("null", None), ("true", "true"),
    ('1e3,"other":{"id":7.5}', "1e3"), ('"x","extra":"\\"id\\":5.5"', "x")])
def test_numbers_in_text_fields_keep_their_text(spark, sent, text):
    value = '{"imei":"1",' + NUMBERS % "1" + f',"id":{sent}}}'  # made-up report
    assert ingest_device_reports(spark.createDataFrame([(value,)], "value string"), keep=[]).first()["id"] == text


def test_only_string_imeis_of_whole_objects_are_registered(spark, tmp_path):
    made = ['{"imei":"new1"}', '{"imei":5}', '{"imei":"new2"}]', '{"imei":"x","imei":"new3"}', '{"imei":null}', '{"imei":""}']
    rows = [(0, i, datetime(2026, 3, 1), None, value) for i, value in enumerate(made)]  # made-up reports
    spark.createDataFrame(rows, DEVICE_REPORT_RECORD).write.parquet(f"{tmp_path}/device_reports.parquet")
    spark.createDataFrame([], DEVICE).write.parquet(f"{tmp_path}/device_registry.parquet")
    assert sorted(map(tuple, reports.new_report_devices(spark, str(tmp_path)).collect())) == [(1, "new1"), (2, "new3")]


def test_new_devices_join_the_existing_registry(spark, sf001, tmp_path):
    before = tables.device_registry(spark, sf001).count()
    for job in (registry.register_new_devices, reports.new_report_devices):
        target = f"{tmp_path}/{job.__name__}"
        tables.device_registry(spark, sf001).write.parquet(target)
        new = job(spark, sf001, target=target)
        stored = spark.read.schema(DEVICE).parquet(target)
        assert new.count() == stored.count() - before > 0
        assert stored.select("device_key").distinct().count() == stored.count()
        assert stored.join(tables.device_registry(spark, sf001), DEVICE.names, "left_anti").count() >= new.count()
        with pytest.raises(RuntimeError, match="another writer"):
            append_keyed(new, stored, target, "device_key")
        assert job(spark, sf001, target=target).count() == 0


def test_of_two_writers_at_once_one_fails(spark, tmp_path):
    path, barrier, outcomes = str(tmp_path / "registry"), threading.Barrier(2), []
    table = spark.createDataFrame([], DEVICE)

    def write(imei: str) -> None:
        rows = spark.createDataFrame([(1, imei), (2, imei)], "device_key long, imei string")
        barrier.wait()
        try:
            append_keyed(rows, table, path, "device_key")
            outcomes.append("written")
        except Exception as failed:
            outcomes.append(str(failed))

    writers = [threading.Thread(target=write, args=(name,)) for name in "ab"]
    for writer in writers:
        writer.start()
    for writer in writers:
        writer.join()
    assert outcomes.count("written") == 1
    stored = spark.read.schema(DEVICE).parquet(path).collect()
    assert sorted(r["device_key"] for r in stored) == [1, 2] and len({r["imei"] for r in stored}) == 1
    append_keyed(spark.createDataFrame([(3, "c")], "device_key long, imei string"), table, path, "device_key")
    assert spark.read.schema(DEVICE).parquet(path).count() == 3
