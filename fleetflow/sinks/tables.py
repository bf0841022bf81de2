"""Keyed tables: inserts that generate keys and change sets applied to a table.

Spark's table writers only append or overwrite, so a change set is resolved
in the plan (which rows an insert, update or delete affects) and the resulting
table is written as a whole to a new location, never over a table the same
plan reads.  Generated keys continue after the table's largest key and are
numbered without gathering the rows in one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.operators.ranking import dense_keys_after
from fleetflow.session import scratch_path


def next_keys(rows: DataFrame, table: DataFrame, key_col: str, order_cols: list[str],
              bucket: Column) -> DataFrame:
    """``rows`` with ``key_col`` = m+1, m+2, ... in ``order_cols`` order, where m
    is the largest key in ``table`` (0 for an empty table).

    The largest key is a scalar subquery; the numbering is the distributed
    rank of :func:`dense_keys_after`, so no task holds all new rows.
    """
    top = table.select(F.coalesce(F.max(key_col), F.lit(0)).cast("long")).scalar()
    return dense_keys_after(rows, order_cols, bucket, top, key_col)


def append_keyed(rows: DataFrame, table: DataFrame, path: str, key_col: str) -> None:
    """Append rows with generated keys to the Parquet table at ``path``.

    ``rows`` take the columns of ``table``, whose schema the stored table has;
    columns they lack are null.

    The first key is claimed by a file below ``path/_claims``, which only one
    writer can create.  Of two writers that generated the same keys one fails,
    whether the other has finished or not, and nothing of it is written.  If a
    writer dies before it has appended, its claim stays; the error of the next
    one names the file to remove.
    """
    spark = rows.sparkSession
    first = rows.agg(F.min(key_col)).first()[0]
    if first is None:
        return
    try:
        stored = spark.read.schema(table.schema).parquet(path).agg(F.max(key_col)).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is not None and stored >= first:
        raise RuntimeError(f"another writer appended to {path}: keys up to {stored} exist, {first} was to be next")
    claim = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_claims/{first}")
    files = claim.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.createNewFile(claim):
        raise RuntimeError(f"another writer is appending to {path}: key {first} is claimed by {claim}")
    full = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema]
    try:
        append_rows(rows.select(*full), path)
    except Exception:
        files.delete(claim, False)  # nothing was committed, so the keys are free again
        raise


def append_rows(rows: DataFrame, path: str, fmt: str = "parquet", jdbc_url: str | None = None,
                jdbc_table: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Append rows to a table: a Parquet folder, or a database table by JDBC.

    Keys are assigned by Spark, so only one writer may append at a time.
    """
    if jdbc_url is not None:
        rows.write.mode("append").jdbc(jdbc_url, jdbc_table, properties=properties or {})
    else:
        rows.write.mode("append").format(fmt).save(path)


def kept(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a folder of their own on shared storage and read them back."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
