"""Stored tables: one Parquet dataset per table under a tables folder.

Each table is read with its explicit schema, so no file is opened to infer
one and a column whose type drifts fails the read instead of the job's logic.
Catalyst prunes columns and pushes filters into every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "speed_readings", schemas.READING)


def device_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_reports", schemas.DEVICE_REPORT_RECORD)


def queue_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "queue_messages", schemas.QUEUE_MESSAGE)


def queue_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "queue_positions", schemas.QUEUE_POSITION)


def rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_mapping", schemas.RULE)


def rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rule_changes", schemas.RULE_CHANGE)


def device_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_registry", schemas.DEVICE)


def registry_at(spark: SparkSession, tables_dir: str, target: str | None) -> DataFrame:
    """The device registry to extend: the table at ``target`` if one is named, else the stored one."""
    return spark.read.schema(schemas.DEVICE).parquet(target) if target else device_registry(spark, tables_dir)
