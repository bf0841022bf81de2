"""Reading transforms: de-duplication, speed predicates and event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.time import epoch_millis_text_to_timestamp

DEFAULT_LOW = 60.0
DEFAULT_HIGH = 120.0


def is_number(c: Column | str) -> Column:
    """Not null and not NaN.  Spark (like SQL engines) orders NaN above every
    number, so ``NaN > 120`` is true; every speed test goes through this guard."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def band_condition(speed: Column | str = "speed", low: float = DEFAULT_LOW,
                   high: float = DEFAULT_HIGH) -> Column:
    """Outside the normal band: strictly below ``low`` or strictly above ``high``."""
    s = F.col(speed) if isinstance(speed, str) else speed
    return is_number(s) & ((s < F.lit(low)) | (s > F.lit(high)))


def over_limit_condition(speed: Column | str, limit: Column | float) -> Column:
    """Strictly above ``limit``; a null limit never qualifies."""
    s = F.col(speed) if isinstance(speed, str) else speed
    lim = limit if isinstance(limit, Column) else F.lit(float(limit))
    return is_number(s) & lim.isNotNull() & (s > lim)


def distinct_by(df: DataFrame, *cols: str) -> DataFrame:
    """One row per value of ``cols``; used where rows sharing them are copies."""
    return df.dropDuplicates(list(cols))


def speed_band_filter(readings: DataFrame, low: float = DEFAULT_LOW,
                      high: float = DEFAULT_HIGH) -> DataFrame:
    """Readings outside the band, one per ``seq``.

    The predicate runs before the de-duplication shuffle (copies share all
    values, so filtering first is equivalent) and reaches the Parquet scan.
    """
    return distinct_by(readings.where(band_condition("speed", low, high)), "seq")


def overspeed_filter(readings: DataFrame, limit: float) -> DataFrame:
    """Readings strictly above one limit, one per ``seq``."""
    return distinct_by(readings.where(over_limit_condition("speed", limit)), "seq")


def with_event_time(readings: DataFrame, time_col: str = "time",
                    out: str = "event_time") -> DataFrame:
    """Event time from the epoch-millisecond text a reading carries."""
    return readings.withColumn(out, epoch_millis_text_to_timestamp(time_col))
