"""Message transforms: decode, encode, route, validate, delay and filter.

All are stateless column expressions, so they run unchanged on a batch table
of stored messages and on a streaming read of a topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.delay import clamp_delay_level, delay_seconds
from fleetflow.functions.text import double_text, has_visible_char, last_word, utf8_text

ALARM_KEY = "alarmMessage: "
REJECT = "reject_reason"


# -- subscription ----------------------------------------------------------

def parse_tag_expression(expr: str | None) -> list[str] | None:
    """Tags named by a subscription expression: ``None`` for ``*`` (all),
    otherwise the ``||``-separated parts, trimmed, empty parts dropped."""
    if expr is None or expr.strip() in ("", "*"):
        return None
    return [p.strip() for p in expr.split("||") if p.strip()]


def tag_filter(messages: DataFrame, expr: str | None = "*", tag_col: str = "tag") -> DataFrame:
    """Keep messages whose tag is subscribed; ``*`` keeps all, null tags too.

    The ``IN`` list is pushed into the Parquet scan as a filter.
    """
    tags = parse_tag_expression(expr)
    if tags is None:
        return messages
    return messages.where(F.col(tag_col).isin(tags))


# -- decoding --------------------------------------------------------------

def decode_messages(messages: DataFrame, key_field: str | None = "key",
                    value_field: str | None = "value", keep: list[str] | None = None) -> DataFrame:
    """Key and body as two named text columns (UTF-8, invalid bytes replaced by
    U+FFFD); null stays null; a ``None`` field name leaves that column out."""
    cols = [F.col(c) for c in (keep or [])]
    if key_field is not None:
        cols.append(utf8_text(F.col("msg_key")).alias(key_field))
    if value_field is not None:
        cols.append(utf8_text(F.col("body")).alias(value_field))
    return messages.select(*cols)


def decode_messages_nonnull(messages: DataFrame, key_field: str = "msg_key",
                            value_field: str = "body", keep: list[str] | None = None) -> DataFrame:
    """As :func:`decode_messages`, with a null key or body becoming ``''``."""
    cols = [F.col(c) for c in (keep or [])]
    cols.append(F.coalesce(utf8_text(F.col("msg_key")), F.lit("")).alias(key_field))
    cols.append(F.coalesce(utf8_text(F.col("body")), F.lit("")).alias(value_field))
    return messages.select(*cols)


def decode_alarms(messages: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, and the ``imei`` and ``speed`` of alarm messages (``"<imei> <speed>"``).

    A body that is null, is not UTF-8 or has another form gets a ``reject_reason``.
    """
    text = F.col("body").cast("string")
    form = r"(?U)\A(\S+) ([0-9]+(?:\.[0-9]+)?)\z"
    reason = (F.when(text.isNull(), F.lit("null body"))
               .when(~F.is_valid_utf8(text), F.lit("not UTF-8"))
               .when(~text.rlike(form), F.lit("not an alarm")))
    return messages.select(*keep, F.when(reason.isNull(), F.regexp_extract(text, form, 1)).alias("imei"),
                           F.when(reason.isNull(), F.regexp_extract(text, form, 2).try_cast("double")).alias("speed"),
                           reason.alias(REJECT))


def extract_province(df: DataFrame, address_col: str = "address",
                     out_col: str = "province") -> DataFrame:
    """Reduce an address to its last white-space-separated word.

    ``''`` gives ``''``.  A null address, or a non-empty one without a visible
    character, gets a ``reject_reason`` and a null province; use
    :func:`accepted` / :func:`rejected` to split.
    """
    a = F.col(address_col)
    reason = (F.when(a.isNull(), F.lit("null address"))
               .when((F.length(a) > 0) & ~has_visible_char(a), F.lit("blank address")))
    return df.withColumn(out_col, F.when(reason.isNull(), last_word(a))).withColumn(REJECT, reason)


# -- encoding --------------------------------------------------------------

def encode_messages(df: DataFrame, key_field: str | None = "key", value_field: str | None = "value",
                    keep: list[str] | None = None) -> DataFrame:
    """Message key and body from two chosen fields: the key as text, the body as
    UTF-8 bytes.  An absent field name or a null value gives null."""
    names = set(df.columns)

    def text(field: str | None) -> Column:
        if field is None or field not in names:
            return F.lit(None).cast("string")
        return F.col(field).cast("string")

    cols = [F.col(c) for c in (keep or [])]
    return df.select(*cols, text(key_field).alias("msg_key"),
                     F.encode(text(value_field), "UTF-8").alias("body"))


def encode_alarms(df: DataFrame, imei_col: str = "imei", speed_col: str = "speed",
                  keep: list[str] | None = None) -> DataFrame:
    """Alarm messages: fixed key ``'alarmMessage: '`` and body ``imei speed``,
    the speed as its shortest round-trip decimal text."""
    cols = [F.col(c) for c in (keep if keep is not None else df.columns)]
    return df.select(*cols, F.lit(ALARM_KEY).alias("msg_key"),
                     F.concat(F.col(imei_col), F.lit(" "), double_text(speed_col)).alias("body"))


# -- routing ---------------------------------------------------------------

def route_static(df: DataFrame, topic: str, tag: str = "", topic_col: str = "topic",
                 tag_col: str = "tag") -> DataFrame:
    """Send every row to one topic and tag."""
    return df.withColumns({topic_col: F.lit(topic), tag_col: F.lit(tag)})


def route_by_field(df: DataFrame, topic_value: Column | None, default_topic: str,
                   tag_value: Column | None, default_tag: str = "",
                   topic_col: str = "topic", tag_col: str = "tag") -> DataFrame:
    """Topic and tag taken from record fields; an absent field (``None``) or a
    null value falls back to the default; ``''`` is kept."""
    def pick(value: Column | None, default: str) -> Column:
        if value is None:
            return F.lit(default)
        return F.coalesce(value.cast("string"), F.lit(default))
    return df.withColumns({topic_col: pick(topic_value, default_topic),
                           tag_col: pick(tag_value, default_tag)})


# -- validation ------------------------------------------------------------

def validate_messages(df: DataFrame) -> DataFrame:
    """Outbound check: null tag and key become ``''``; a null topic, else a null
    body, sets ``reject_reason``.  Use :func:`accepted` / :func:`rejected`."""
    reason = (F.when(F.col("topic").isNull(), F.lit("null topic"))
               .when(F.col("body").isNull(), F.lit("null body")))
    return df.withColumns({
        "tag": F.coalesce(F.col("tag"), F.lit("")),
        "msg_key": F.coalesce(F.col("msg_key"), F.lit("")),
        REJECT: reason,
    })


def require_valid(df: DataFrame) -> DataFrame:
    """Strict mode: fail the job on the first rejected row instead of setting it aside."""
    return df.where(F.when(F.col(REJECT).isNotNull(),
                           F.raise_error(F.concat(F.lit("invalid message: "), F.col(REJECT))))
                    .otherwise(F.lit(True)))


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col(REJECT).isNull()).drop(REJECT)


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.col(REJECT).isNotNull())


# -- delivery time ---------------------------------------------------------

def delay_messages(df: DataFrame, level: int | Column, as_of: Column | None = None,
                   sent_col: str = "born_ts") -> DataFrame:
    """Stamp a delay level (clamped to 0..18), derive ``deliver_at`` from the
    send time, and with ``as_of`` keep only the messages due by then."""
    lvl = clamp_delay_level(level)
    out = df.withColumns({
        "delay_level": lvl,
        "deliver_at": F.col(sent_col) + F.make_dt_interval(secs=delay_seconds(lvl)),
    })
    if as_of is not None:
        out = out.where(F.col("deliver_at") <= as_of)
    return out


def assign_event_time(df: DataFrame, source_col: str = "born_ts", out_col: str = "event_time") -> DataFrame:
    """Event time of each message is its producer timestamp, unchanged."""
    return df.withColumn(out_col, F.col(source_col))
