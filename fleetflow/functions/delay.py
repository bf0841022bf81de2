"""Broker delivery delay levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay in seconds for broker delay levels 0..18 (level 0 means no delay):
# 0s 1s 5s 10s 30s 1m 2m 3m 4m 5m 6m 7m 8m 9m 10m 20m 30m 1h 2h.
DELAY_LEVEL_SECONDS = [0, 1, 5, 10, 30, 60, 120, 180, 240, 300, 360, 420, 480, 540, 600,
                       1200, 1800, 3600, 7200]
MAX_DELAY_LEVEL = len(DELAY_LEVEL_SECONDS) - 1


def clamp_delay_level(level: Column | int) -> Column:
    """A level below 0 counts as 0 and one above 18 as 18."""
    col = level if isinstance(level, Column) else F.lit(level)
    return F.least(F.greatest(col.cast("int"), F.lit(0)), F.lit(MAX_DELAY_LEVEL))


def delay_seconds(level: Column | int) -> Column:
    """Delay in seconds of a (clamped) delay level."""
    table = F.array(*[F.lit(s) for s in DELAY_LEVEL_SECONDS])
    return F.element_at(table, clamp_delay_level(level) + 1)
