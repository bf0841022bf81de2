"""Record layouts used across fleetflow."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed reading as the alarm jobs receive it.
READING = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("imei", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("time", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# The 22 fields of a device report, in the order the report declares them.
DEVICE_REPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("imei", T.StringType()),
    ("alarm_type", T.StringType()),
    ("lat", T.DoubleType()),
    ("lng", T.DoubleType()),
    ("create_time", T.StringType()),
    ("device_status", T.StringType()),
    ("mc_type", T.StringType()),
    ("push_time", T.StringType()),
    ("read_status", T.StringType()),
    ("speed", T.DoubleType()),
    ("status", T.StringType()),
    ("addr", T.StringType()),
    ("id", T.StringType()),
    ("index_name", T.StringType()),
    ("user_id", T.StringType()),
    ("user_parent_id", T.StringType()),
    ("extendedfield_3", T.StringType()),
    ("extendedfield_4", T.StringType()),
    ("extendedfield_5", T.StringType()),
    ("years", T.IntegerType()),
    ("months", T.IntegerType()),
    ("days", T.IntegerType()),
]
DEVICE_REPORT_NUMERIC = [n for n, t in DEVICE_REPORT_FIELDS if not isinstance(t, T.StringType)]

# Stored broker message.
QUEUE_MESSAGE = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("queue_id", T.IntegerType()),
    T.StructField("queue_offset", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("born_ts", T.TimestampType()),
    T.StructField("store_ts", T.TimestampType()),
])

# Raw record of the device-report topic.
DEVICE_REPORT_RECORD = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Consumer position of a group on one queue; an offset is the next to read.
QUEUE_POSITION = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("queue_id", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])

# Speed rule of a project.
RULE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])

# One edit of the rule table.
RULE_CHANGE = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("changed_at", T.TimestampType()),
])

# Device master row.
DEVICE = T.StructType([
    T.StructField("device_key", T.LongType()),
    T.StructField("imei", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_parent_id", T.StringType()),
    T.StructField("mc_type", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])
