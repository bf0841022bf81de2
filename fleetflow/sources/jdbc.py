"""SQL databases: partitioned JDBC reads and parameterised Spark SQL over them.

A query's tables are read with ``spark.read.jdbc`` (split into parallel range
reads when a numeric partition column is given), registered as views, and the
query runs in Spark SQL with positional ``?`` parameters, so filters, joins and
aggregates run on the cluster rather than in one database connection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """One database table as a DataFrame; filters and projections are pushed
    into the generated SQL."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def rule_table_scan(rules: DataFrame) -> DataFrame:
    """Full snapshot of the speed rule table: ``id, threshold`` as stored."""
    return rules.select("id", "threshold")


def jdbc_rule_table(spark: SparkSession, url: str, table: str = "event_mapping",
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The rule table read from a database.  The DataFrame is not cached, so
    every action (and every micro-batch of a stream joined to it) re-reads
    the current rows."""
    return rule_table_scan(read_jdbc_table(spark, url, table, properties))


def run_query(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
              args: Sequence[Any] | None = None) -> DataFrame:
    """Rows of a SQL query over the given tables, columns named by label.

    ``sql`` names each table as a ``{name}`` placeholder and ``tables`` maps
    those names to DataFrames (Spark binds them as views for this query only).
    ``args`` fill positional ``?`` markers.  Every column of the result is
    returned.
    """
    return spark.sql(sql, args=list(args) if args is not None else None, **dict(tables))


def scalar_query(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                 args: Sequence[Any] | None = None, out_col: str = "value") -> DataFrame:
    """First column of the first row of a query, as exactly one row.

    ``first`` over an empty input is null, so a query with no rows gives one
    row holding null.
    """
    rows = run_query(spark, tables, sql, args)
    first_col = rows.columns[0]
    return rows.limit(1).agg(F.first(first_col).alias(out_col))
