"""Column functions that read device JSON the way the device libraries write it.

Device payloads are JSON objects whose fields may carry the wrong JSON type
(a latitude sent as text, a speed sent as ``true``) or non-standard tokens such
as ``NaN``. The rules that judge a payload depend on the *JSON kind* of each
value, so every field is decoded as a Spark ``VARIANT`` first. Everything here
is a plain ``Column`` expression evaluated inside whole-stage codegen; no
Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# Parser options matching strict JSON plus the NaN/Infinity tokens that
# Python's json module accepts and emits.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

# Kinds returned by json_kind().
INT, FLOAT, STRING, BOOL, NULL, NESTED = "int", "float", "string", "bool", "null", "nested"

# Text that Python's float() accepts: decimal numbers, nan, inf, infinity.
_NUMERIC_TEXT = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"


def payload_schema(fields: Iterable[str]) -> str:
    """DDL schema that decodes each field as a variant and keeps corrupt text."""
    cols = [f"`{f}` VARIANT" for f in dict.fromkeys(fields)]
    return ", ".join(cols + [f"`{CORRUPT}` STRING"])


def parse_payload(text: Column, fields: Iterable[str]) -> Column:
    """Struct of variant fields; null for empty text, ``_corrupt_record`` set when not an object."""
    return F.from_json(text, payload_schema(fields), JSON_OPTIONS)


def is_json_object(parsed: Column) -> Column:
    """True when the parsed text was a well-formed JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def is_one_value(text: Column) -> Column:
    """True when the text is exactly one JSON value; the parser itself ignores what follows the first."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<variant>", JSON_OPTIONS)
    return F.coalesce(F.size(values) == 1, F.lit(False))


#: Kind by the first letters of a variant's type name; any other type is nested.
_KIND_OF_TYPE = {"BIG": INT, "DEC": FLOAT, "DOU": FLOAT, "FLO": FLOAT, "STR": STRING, "BOO": BOOL, "VOI": NULL}


def json_kind(value: Column) -> Column:
    """JSON kind of a variant field: int, float, string, bool, null (JSON null) or nested; SQL null when absent.

    The type's name is looked up, not compared branch by branch: each branch would work it out anew.
    """
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_OF_TYPE.items() for x in pair])
    return F.coalesce(F.try_element_at(kinds, F.substring(F.schema_of_variant(value), 1, 3)), F.when(value.isNotNull(), F.lit(NESTED)))


def as_text(value: Column) -> Column:
    """Value as text (strings unquoted, numbers and booleans in JSON form); null for JSON null or absent."""
    return F.try_variant_get(value, "$", "string")


def is_missing_id(value: Column) -> Column:
    """An id is missing when absent, JSON null or the empty string; blanks and other types pass."""
    return F.coalesce(as_text(value) == "", F.lit(True))


def number_or_bool(value: Column, kind: Column) -> Column:
    """Double from a JSON number or boolean (true=1, false=0); null for any other kind."""
    return (
        F.when(kind.isin(INT, FLOAT), F.try_variant_get(value, "$", "double"))
        .when(kind == BOOL, F.try_variant_get(value, "$", "boolean").cast("double"))
    )


def coerced_number(value: Column, kind: Column) -> Column:
    """Double from a JSON number, a boolean or numeric text; null when absent, JSON null or non-numeric."""
    text = as_text(value)
    from_text = F.when(text.rlike(_NUMERIC_TEXT), F.trim(text).try_cast("double"))
    return F.when(kind == STRING, from_text).otherwise(number_or_bool(value, kind))


def json_number(value: Column, kind: Column) -> Column:
    """Double only from a JSON number (integer or fractional); null otherwise."""
    return F.when(kind.isin(INT, FLOAT), F.try_variant_get(value, "$", "double"))


def json_integer(value: Column, kind: Column, dtype: str = "bigint") -> Column:
    """Integer only from a JSON integer that fits ``dtype``; null otherwise."""
    return F.when(kind == INT, F.try_variant_get(value, "$", dtype))


def json_string(value: Column, kind: Column) -> Column:
    """String only from a JSON string, kept exactly as sent; null otherwise."""
    return F.when(kind == STRING, F.try_variant_get(value, "$", "string"))


def python_float_text(d: Column) -> Column:
    """Render a double the way Python's ``repr(float)`` does.

    Spark prints doubles like Java (``1.0E7``, ``1.5E-5``); Python writes
    positional digits from 1e-4 up to 1e16 and ``1e+16``-style exponents
    outside. Between 1e-3 and 1e7 both agree, which covers device readings;
    the other ranges are rewritten from the shortest decimal digits.
    """
    s = d.cast("string")
    positional = F.regexp_replace(F.regexp_replace(d.cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", ".0")
    mantissa = F.regexp_replace(F.regexp_replace(s, "E.*$", ""), r"\.0$", "")
    exp = F.regexp_extract(s, "E(-?[0-9]+)$", 1).try_cast("int")
    scientific = F.concat(mantissa, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.format_string("%02d", F.abs(exp)))
    a = F.abs(d)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(d), F.lit("nan"))
        .when(d == float("inf"), F.lit("inf"))
        .when(d == float("-inf"), F.lit("-inf"))
        .when(~s.contains("E"), s)
        .when((a >= 1e-4) & (a < 1e16), positional)
        .otherwise(scientific)
    )


def python_text(value: Column, kind: Column, number: Column | None = None, written: Column | None = None) -> Column:
    """Render a JSON value as Python prints the decoded value in a message.

    Integers as written, other numbers in shortest round-trip form, ``None`` for
    null or absent, ``True``/``False``, strings unquoted. ``number`` may pass the
    field's already-decoded double, and ``written`` its text: integers beyond 64
    bits can be told from fractions only by it.
    """
    written = F.lit(None).cast("string") if written is None else written
    num = number if number is not None else F.try_variant_get(value, "$", "double")
    return (
        F.when(kind.isNull() | (kind == NULL), F.lit("None"))
        .when(kind == INT, as_text(value))
        .when((kind == FLOAT) & written.rlike("^-?[0-9]+$"), written)
        .when(kind == FLOAT, python_float_text(num))
        .when(kind == BOOL, F.when(F.try_variant_get(value, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when(kind == STRING, as_text(value))
        .otherwise(value.cast("string"))
    )


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Timestamp from epoch milliseconds; null when outside Spark's timestamp range."""
    limit = 9_000_000_000_000_000
    return F.when(ms.between(-limit, limit), F.timestamp_millis(ms))


def timestamp_to_epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp (floor)."""
    return F.unix_millis(ts)


def utc_hour_start(ms: Column) -> Column:
    """Start of the UTC hour holding epoch milliseconds ``ms``."""
    return epoch_ms_to_timestamp(ms - F.pmod(ms, F.lit(3_600_000)))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds ``ms``; null when outside Spark's timestamp range."""
    return F.when(epoch_ms_to_timestamp(ms).isNotNull(), F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).try_cast("int")))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    sec = F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string(
        "%s %02d:%02d:%02d", day.cast("string"), (sec / 3600).cast("int"), (sec % 3600 / 60).cast("int"), (sec % 60).cast("int")
    )
