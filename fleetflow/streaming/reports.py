"""Typing the live device-report topic (Structured Streaming).

A broker may deliver a record again, and records may arrive out of order.  Each
micro-batch is checked against the offsets written before it, so the stored
table holds every (partition, offset) once.  The typed table and its quarantine
are one table partitioned by ``outcome`` (accepted or rejected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetflow.operators import messages as msg
from fleetflow.operators.reports import ingest_device_reports
from fleetflow.operators.reuse import Reused
from fleetflow.plans.reports import ACCEPTED, REJECTED, TYPED_REPORT
from fleetflow.sinks.batches import BATCH, SPAN, new_records, read_batches, write_batch
from fleetflow.sources.streams import trigger_options

POSITION = {"kafka_partition": T.IntegerType(), "kafka_offset": T.LongType()}


def device_report_ingest_stream(records: DataFrame, out: str, checkpoint: str,
                                trigger: str = "10 seconds") -> StreamingQuery:
    """Type every report into ``out/reports`` (outcome accepted or rejected)."""
    typed = ingest_device_reports(records, keep=["kafka_partition", "kafka_offset", "kafka_ts"])
    outcome = F.when(F.col(msg.REJECT).isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        with Reused() as reuse:
            new = new_records(reuse(batch), f"{out}/reports", batch_id, POSITION, "kafka_offset")
            write_batch(new, f"{out}/reports", batch_id, ["outcome", SPAN])

    return typed.withColumn("outcome", outcome).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint) \
        .trigger(**trigger_options(trigger)).start()


def ingested_reports(spark: SparkSession, out: str, outcome: str = ACCEPTED) -> DataFrame:
    """The typed (or quarantined) reports written so far."""
    return read_batches(spark, f"{out}/reports", TYPED_REPORT).where(F.col("outcome") == outcome).drop(BATCH)
