"""Device reports: raw JSON text of the report topic -> typed 22-field rows.

Fields are fetched by name; unknown keys are ignored.  Every field is first
parsed as text (a JSON number lands as its text), then the numeric fields are
converted with ``try_cast``, so a number sent as text (``"speed":"130.5"``) is
accepted like a JSON number.  A record that cannot be typed keeps a
``reject_reason`` instead of failing the job; the ``strict`` flag restores
fail-fast behaviour.  Everything is a JVM-side expression, identical in batch
and in Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.operators.messages import REJECT, require_valid
from fleetflow.schemas import DEVICE_REPORT_FIELDS, DEVICE_REPORT_NUMERIC

REPORT_POSITION = ["kafka_partition", "kafka_offset"]
REPORT_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]
_CORRUPT = "_corrupt_record"
_J = "_report"
_LAST = "_last"

# Every report field as text.
_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in DEVICE_REPORT_FIELDS])
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A plain decimal number, so that NaN, Infinity and suffixes such as 130d are text.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def json_object(value: Column | str, schema: T.StructType) -> Column:
    """The fields of a text that is one JSON object and nothing else, otherwise null.

    The text is parsed as the first of two elements of an array.  Anything that
    follows the object spoils the array or keeps its last element from being
    read, which a lenient parse of the object alone would not notice.
    """
    col = F.col(value) if isinstance(value, str) else value
    elements = T.ArrayType(T.StructType([*schema.fields, T.StructField(_LAST, T.StringType())]))
    parsed = F.from_json(F.concat(F.lit("["), col, F.lit(f',{{"{_LAST}":"."}}]')), elements, _STRICT_JSON)
    return F.transform(F.array(parsed), lambda e: F.when((F.size(e) == 2) & (e[1][_LAST] == "."), e[0]))[0]


def _as_sent(value: Column, name: str, text: Column) -> Column:
    """The text of a field as sent: a fraction or an exponent, which parsing rewrites (``1e3``
    becomes ``1000.0``), is looked up in the object's own text."""
    numbers = F.regexp_extract_all(value, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(numbers, lambda n: n.try_cast("double") == text.try_cast("double"))
    return F.when(text.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"), F.coalesce(F.try_element_at(same, F.lit(-1)), text)) \
        .otherwise(text)


def parse_report_json(value: Column | str) -> Column:
    """Struct of the 22 report fields as text and ``_corrupt_record``.

    Null for null, empty or blank text; ``_corrupt_record`` holds text that is
    malformed, truncated, followed by anything, or not a JSON object.
    """
    col = F.col(value) if isinstance(value, str) else value
    none = F.lit(None).cast("string")

    def fields(found: Column) -> Column:
        texts = [(_as_sent(col, f, found[f]) if isinstance(t, T.StringType) else found[f]).alias(f)
                 for f, t in DEVICE_REPORT_FIELDS]
        return F.when(found.isNotNull(), F.struct(*texts, none.alias(_CORRUPT))).otherwise(
            F.struct(*[none.alias(f) for f in _TEXT_SCHEMA.names], col.alias(_CORRUPT)))

    return F.when(F.trim(F.translate(col, "\t\r\n", "   ")) != "",
                  F.transform(F.array(json_object(col, _TEXT_SCHEMA)), fields)[0])


def is_json_object(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[_CORRUPT].isNull()


def _typed(parsed: Column, name: str, dtype: T.DataType) -> Column:
    text = parsed[name]
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    if isinstance(dtype, T.DoubleType):
        return number
    if isinstance(dtype, T.IntegerType):
        # Through double first so that 2026.7 truncates toward zero to 2026.
        return number.try_cast("int")
    return text


def report_reject_reason(parsed: Column) -> Column:
    """Why a parsed report cannot be typed, or null when it can."""
    reason = (F.when(parsed.isNull(), F.lit("empty or blank value"))
               .when(parsed[_CORRUPT].isNotNull(), F.lit("not a JSON object"))
               .when(parsed["imei"].isNull() | (parsed["imei"] == ""), F.lit("missing imei")))
    types = dict(DEVICE_REPORT_FIELDS)
    for name in DEVICE_REPORT_NUMERIC:
        reason = reason.when(_typed(parsed, name, types[name]).isNull(),
                             F.lit(f"{name} missing or not a number"))
    return reason


def _parsed_once(value_col: str) -> Column:
    """The parsed report as a generated column: filters on its fields stay
    above it instead of parsing the text again below."""
    return F.explode(F.array(parse_report_json(value_col))).alias(_J)


def ingest_device_reports(records: DataFrame, value_col: str = "value",
                          keep: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Typed reports: ``keep`` columns, the 22 fields and ``reject_reason``.

    Rejected rows have null fields and a non-null ``reject_reason``; split with
    :func:`fleetflow.operators.messages.accepted` / ``rejected``.
    """
    keep = list(REPORT_POSITION if keep is None else keep)
    parsed = F.col(_J)
    fields = [_typed(parsed, n, t).alias(n) for n, t in DEVICE_REPORT_FIELDS]
    reason = report_reject_reason(parsed)
    ok = reason.isNull()
    out = (records.select(*keep, _parsed_once(value_col))
                  .select(*keep, *[F.when(ok, f).alias(n) for f, (n, _) in zip(fields, DEVICE_REPORT_FIELDS)],
                          reason.alias(REJECT)))
    return require_valid(out) if strict else out


def json_object_fields(records: DataFrame, names: list[str], value_col: str = "value",
                       keep: list[str] | None = None) -> DataFrame:
    """Rows whose value is a JSON object, with the named fields as text.

    For jobs that need only a few fields and a looser acceptance than the
    typed report (routing, key registration).
    """
    keep = list(REPORT_POSITION if keep is None else keep)
    parsed = F.col(_J)
    return (records.select(*keep, _parsed_once(value_col))
                   .where(is_json_object(parsed))
                   .select(*keep, *[parsed[n].alias(n) for n in names]))


def distinct_reports(records: DataFrame) -> DataFrame:
    """One row per (partition, offset); rows sharing a position are copies,
    so this may run after any projection of them."""
    return records.dropDuplicates(REPORT_POSITION)
