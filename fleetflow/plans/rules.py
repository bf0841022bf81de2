"""Jobs over the speed rule table and its change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import rules as r
from fleetflow.session import output_root
from fleetflow.sources import tables
from fleetflow.sources.jdbc import rule_table_scan

SNAPSHOT_AS_OF = "2026-03-15T00:00:00+00:00"


def readings_over_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, imei, id, speed, threshold``: distinct readings strictly above the
    threshold of their project's rule (exact id match; no rule, no row)."""
    readings = tables.readings(spark, tables_dir).select("seq", "imei", "id", "speed")
    joined = r.rule_join(readings, tables.rule_table(spark, tables_dir))
    return joined.select("seq", "imei", "id", "speed", "threshold").dropDuplicates(["seq"])


RULE_JOIN_SQL = """
SELECT DISTINCT r.seq, r.imei, r.id, r.speed, t.threshold
FROM speed_readings r JOIN event_mapping t ON r.id = t.id
WHERE r.speed IS NOT NULL AND NOT isnan(r.speed) AND r.speed > t.threshold
"""


def rule_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table as stored: ``id, threshold``."""
    return rule_table_scan(tables.rule_table(spark, tables_dir))


RULE_TABLE_SCAN_SQL = "SELECT id, threshold FROM event_mapping"


def rule_snapshot_as_of(spark: SparkSession, tables_dir: str,
                        as_of: datetime | str = SNAPSHOT_AS_OF) -> DataFrame:
    """The rule table as it stood at ``as_of``: the starting table with every
    change made at or before that instant applied in change_id order."""
    return r.rules_after(tables.rule_table(spark, tables_dir), tables.rule_changes(spark, tables_dir), as_of)


def rule_change_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``change_id, op, id, affected`` for every change of the log, applied in order."""
    return r.change_outcomes(tables.rule_table(spark, tables_dir), tables.rule_changes(spark, tables_dir))


def rule_table_sync(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Apply the whole change log to the rule table.

    Writes the updated table to ``target/rules``, the affected-row counts per
    operation to ``target/affected`` and the changes that had no effect to
    ``target/no_effect``; returns the updated table as read back.
    """
    out = target or output_root(spark, "rule-sync")
    rules, changes = tables.rule_table(spark, tables_dir), tables.rule_changes(spark, tables_dir)
    r.rules_after(rules, changes).write.parquet(f"{out}/rules")
    outcomes = r.replay_changes(rules, changes)
    outcomes.write.parquet(f"{out}/outcomes")
    done = spark.read.parquet(f"{out}/outcomes")
    r.affected_counts(done).write.parquet(f"{out}/affected")
    done.where(F.col("affected") == 0).select("change_id", "op", "id", "threshold", "changed_at") \
        .write.parquet(f"{out}/no_effect")
    return spark.read.parquet(f"{out}/rules").select("id", "threshold")
