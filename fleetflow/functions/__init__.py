"""Column expressions shared by fleetflow operators (all JVM-side built-ins)."""

from fleetflow.functions.delay import DELAY_LEVEL_SECONDS, clamp_delay_level, delay_seconds
from fleetflow.functions.text import (
    alarm_line,
    case_class_line,
    double_text,
    has_visible_char,
    last_word,
    utf8_text,
)
from fleetflow.functions.time import epoch_millis_text_to_timestamp, utc_instant

__all__ = [
    "DELAY_LEVEL_SECONDS",
    "alarm_line",
    "case_class_line",
    "clamp_delay_level",
    "delay_seconds",
    "double_text",
    "epoch_millis_text_to_timestamp",
    "has_visible_char",
    "last_word",
    "utc_instant",
    "utf8_text",
]
