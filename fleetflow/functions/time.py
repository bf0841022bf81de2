"""Time expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch milliseconds that still fits a microsecond long.
_MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def epoch_millis_text_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds carried as text (digits with an optional leading
    minus) as a UTC instant with millisecond precision; anything else is null."""
    col = F.col(c) if isinstance(c, str) else c
    millis = col.try_cast("bigint")
    ok = col.rlike(r"^-?[0-9]+$") & millis.isNotNull() & (F.abs(millis) <= _MAX_EPOCH_MILLIS)
    return F.when(ok, F.timestamp_millis(millis))


def utc_day(c: Column | str) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86_400)).cast("int"))


def utc_instant(value: datetime | str) -> Column:
    """A literal instant, independent of the session time zone.

    Accepts an aware or naive (taken as UTC) datetime, or ISO text.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))
