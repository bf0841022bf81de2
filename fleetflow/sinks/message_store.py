"""The message store: messages kept as Parquet, partitioned by topic.

Appending a DataFrame is one Spark write job; a failed task is retried by Spark
and a failed job fails the caller, so no message is silently dropped.  Readers
prune by topic through the partition folders.  Given a ``batch_id``, a write
is idempotent: it replaces the files of that batch only (dynamic partition
overwrite), so a rerun of a batch after a failure never duplicates messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.sinks.batches import BATCH, read_batches, write_batch


def write_messages(messages: DataFrame, path: str, mode: str = "append",
                   batch_id: int | None = None) -> None:
    """Append messages under ``path/topic=<topic>/`` (and ``batch_id=<n>/``)."""
    if batch_id is None:
        messages.write.mode(mode).partitionBy("topic").parquet(path)
    else:
        write_batch(messages, path, batch_id, ["topic"])


def read_messages(spark: SparkSession, path: str, schema: T.StructType,
                  topic: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Read messages back with an explicit schema (no partition type guessing):
    all of them, or those of one topic or one batch."""
    if batch_id is None:
        df = spark.read.schema(schema).parquet(path)
    else:
        df = read_batches(spark, path, schema).where(F.col(BATCH) == batch_id)
    if topic is not None:
        df = df.where(df.topic == topic)
    return df.select(*schema.fieldNames())
