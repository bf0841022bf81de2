"""Jobs over the device registry: SQL queries and registration of new devices."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators.ranking import value_bucket
from fleetflow.session import output_root
from fleetflow.sinks.tables import append_keyed, kept, next_keys
from fleetflow.sources import tables
from fleetflow.sources.jdbc import run_query, scalar_query

# Registry rows of one project registered before an instant.
PROJECT_DEVICES_SQL = "SELECT * FROM {device_registry} WHERE id = ? AND registered_at < ?"
PROJECT_DEVICES_ARGS = ("001", datetime(2026, 1, 1, tzinfo=timezone.utc))

# Largest surrogate key among one project's devices.
PROJECT_MAX_KEY_SQL = "SELECT max(device_key) FROM {device_registry} WHERE id = ? GROUP BY id"
PROJECT_MAX_KEY_ARGS = ("001",)

_WS = r"[ \t\n\r\f\x0B]"


def project_devices(spark: SparkSession, tables_dir: str, sql: str = PROJECT_DEVICES_SQL,
                    args: tuple = PROJECT_DEVICES_ARGS) -> DataFrame:
    """A parameterised query over the registry, every column named by label."""
    return run_query(spark, {"device_registry": tables.device_registry(spark, tables_dir)}, sql, args)


JDBC_QUERY_SQL = """
SELECT * FROM device_registry WHERE id = '001' AND registered_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""


def project_max_key(spark: SparkSession, tables_dir: str, sql: str = PROJECT_MAX_KEY_SQL,
                    args: tuple = PROJECT_MAX_KEY_ARGS) -> DataFrame:
    """First column of the first row of a registry query, null when it has none."""
    return scalar_query(spark, {"device_registry": tables.device_registry(spark, tables_dir)}, sql, args)


SCALAR_QUERY_SQL = "SELECT (SELECT max(device_key) FROM device_registry WHERE id = '001' GROUP BY id) AS value"


def trimmed(c: str) -> F.Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(F.col(c), rf"^{_WS}+|{_WS}+$", "")


def register_new_devices(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Give devices that report readings but are missing from the registry new
    surrogate keys after the largest existing one, in order of first reading.

    Devices compare by imei without surrounding white space.  Each new device
    takes its first reading's seq and project id.  The new rows are appended
    to the registry table at ``target`` (without one, to a new folder) and
    returned as ``device_key, imei, id, first_seq``.
    """
    readings = tables.readings(spark, tables_dir).select(trimmed("imei").alias("imei"), "seq", "id") \
                                                  .where(F.col("imei").isNotNull())
    first = readings.groupBy("imei").agg(F.min(F.struct("seq", "id")).alias("_ff_first"))
    registry = tables.registry_at(spark, tables_dir, target)
    known = registry.select(trimmed("imei").alias("imei"))
    new = first.join(known, on="imei", how="left_anti").select(
        "imei", F.col("_ff_first.seq").alias("first_seq"), F.col("_ff_first.id").alias("id"))
    keyed = next_keys(new, registry, "device_key", ["first_seq"], value_bucket("first_seq"))
    # Written before the append, so that the keys returned are the keys stored.
    result = kept(keyed.select("device_key", "imei", "id", "first_seq"), "new-devices")
    append_keyed(result, registry, target or output_root(spark, "device-registry"), "device_key")
    return result
