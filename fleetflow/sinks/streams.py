"""Streaming file sink: Parquet files committed through the checkpoint's sink
log, so each micro-batch's output appears exactly once, across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetflow.sources.streams import trigger_options


def file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str,
              partition_by: list[str] | None = None) -> StreamingQuery:
    """Start appending a streaming DataFrame to Parquet files at ``path``."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(**trigger_options(trigger)).start(path)
