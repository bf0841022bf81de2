"""Text expressions: number rendering, UTF-8 repair, last word, record lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain_from_scientific(text: Column) -> Column:
    """Rewrite a JVM scientific rendering such as ``1.2345E7`` as ``12345000.0``.

    Used only for magnitudes the JVM prints in exponent form (>= 1e7 or < 1e-3).
    """
    sign = F.regexp_extract(text, r"^(-?)", 1)
    lead = F.regexp_extract(text, r"^-?([0-9])\.", 1)
    frac = F.regexp_extract(text, r"\.([0-9]+)E", 1)
    exp = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).cast("int")
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    digits = F.concat(lead, frac)
    n_frac = F.length(frac)
    # Positive exponent: move the point right, padding with zeros when needed.
    padded = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp - n_frac, F.lit(0))))
    positive = F.when(n_frac <= exp, F.concat(padded, F.lit(".0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."),
                 F.substring(digits, exp + 2, F.length(digits))))
    # Negative exponent: zeros between the point and the first digit.
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    return F.concat(sign, F.when(exp >= 0, positive).otherwise(negative))


def double_text(c: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it, with at least one
    digit after the point (``130.0``, ``59.9``, ``0.0``); ``NaN`` and
    ``Infinity`` keep their names; null stays null.

    The JVM's own rendering is already shortest-form for ordinary magnitudes;
    only its exponent form is rewritten as a plain decimal.
    """
    col = F.col(c) if isinstance(c, str) else c
    jvm = col.cast("string")
    return F.when(jvm.contains("E") & ~jvm.contains("Infinity"),
                  _plain_from_scientific(jvm)).otherwise(jvm)


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(col.cast("string"))


def last_word(c: Column | str) -> Column:
    """The last run of non-white-space characters, ignoring trailing white space.

    White space is space, tab, newline, carriage return, form feed and vertical
    tab.  The text is reversed so that the pattern is anchored at the start and
    runs in linear time even on very long bodies.  ``''`` and all-blank text
    give ``''``; null gives null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.reverse(F.regexp_extract(F.reverse(col), r"^[ \t\n\r\f\x0B]*([^ \t\n\r\f\x0B]+)", 1))


def has_visible_char(c: Column | str) -> Column:
    """True when the text holds at least one non-white-space character."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(r"[^ \t\n\r\f\x0B]")


def case_class_line(label: str, fields: list[Column]) -> Column:
    """``label(v1,v2,...)`` with null fields spelled ``null``, the form a Scala
    case class prints as."""
    parts = [F.coalesce(f, F.lit("null")) for f in fields]
    return F.concat(F.lit(label + "("), F.concat_ws(",", *parts), F.lit(")"))


def alarm_line(imei: Column | str = "imei", speed: Column | str = "speed",
               label: str = "alarmMessage") -> Column:
    """The printed form of an alarm, ``alarmMessage(imei,speed)``, the speed in
    shortest round-trip form and nulls spelled ``null``."""
    i = F.col(imei) if isinstance(imei, str) else imei
    return case_class_line(label, [i, double_text(speed)])
