"""Spark session defaults and shared locations for fleetflow jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fleetflow job assumes.  AQE re-plans joins and shuffles from
# runtime sizes and splits skewed join partitions; UTC keeps instants stable.
# Streaming state (one small row per device, for millions of devices) lives
# in RocksDB with changelog checkpoints, so a micro-batch commits only what
# changed rather than a snapshot of every key.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fleetflow", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with fleetflow's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must name shared storage (HDFS, object store); jobs write
    their stream checkpoints and intermediate tables below it so that a lost
    executor or a restarted driver finds them again.  Only a local session
    with the setting unset (as in tests) gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="fleetflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fleetflow/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession, name: str) -> str:
    """Where a job writes its output when the caller gives no target.

    ``fleetflow.output.dir`` wins when set; otherwise a fresh folder under the
    checkpoint root is used, so a run never overwrites another run's output.
    """
    base = spark.conf.get("fleetflow.output.dir", None)
    if base:
        return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return scratch_path(spark, name)
