"""Intermediate tables of corpus jobs, written to the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.session import scratch_path
from fleetflow.sources.tables import table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Later steps read the files instead of repeating the work, on any executor
    and after losing some.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``df`` with all columns but ``used`` under names of their own, so that a step
    may add columns of any name, and a function that gives its result the columns
    of ``df`` back, followed by more."""
    names = {c: c if c in used else f"_column_{i}" for i, c in enumerate(df.columns)}

    def restored(result: DataFrame, *more: str) -> DataFrame:
        return result.select(*(F.col(name).alias(c) for c, name in names.items()), *more)

    return df.withColumnsRenamed(names), restored


def documents(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, table))


def typed(df: DataFrame, column: str) -> str:
    """The column's type as DDL, for schemas of Python stages that pass it on."""
    return df.schema[column].dataType.simpleString()
