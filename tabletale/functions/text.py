"""Value text: how one cell of any Spark type becomes tidy, readable text.

Every function here returns a Spark ``Column`` built from built-in
expressions, so the work runs inside whole-stage code generation on the
executors; nothing is evaluated in Python per row.

The rules follow what a JavaScript program would print for the same value:

* null stays null, binary is dropped (null);
* integers and booleans print as digits and ``true``/``false``;
* doubles print in the shortest form that reads back to the same number,
  with plain digits from 1e-6 up to 1e21 and ``1e+21`` style outside, no
  trailing ``.0`` and ``-0`` as ``0``;
* timestamps print as UTC ISO-8601 with milliseconds (``...T00:00:07.179Z``);
* arrays, structs and maps print as compact JSON, null fields kept;
* the text is then tidied: each run of white space becomes one space, the
  ends are trimmed, empty text becomes null, and text longer than 400 code
  points is cut to the first 400 plus ``...``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters treated as white space when tidying text (JavaScript's \s set):
# tab, LF, VT, FF, CR, space, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000 and U+FEFF.
# Those beyond U+00A0 stand behind one test of their range, which letters of most scripts fail at once.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{00A0}[\\x{1680}-\\x{FEFF}&&"
    "[\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]]]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
# The same, but for single spaces between words: replacing them by a space takes time and changes nothing.
UNTIDY_RUN = f"{WHITESPACE_CLASS}(?:(?<! ){WHITESPACE_CLASS}*|{WHITESPACE_RUN})"

# Values of these types print without white space, in fewer characters than SHORT_CHARS.
SHORT_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType, T.DecimalType, T.FloatType, T.DoubleType,
    T.TimestampType, T.TimestampNTZType, T.DateType,
)
SHORT_CHARS = 100

# Longest value kept by the cleaner, in code points, before '...' is added.
MAX_VALUE_CHARS = 400

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def collapse_whitespace(text: Column) -> Column:
    """Each run of white space becomes one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(text, UNTIDY_RUN, " "))


def trim_whitespace(text: Column) -> Column:
    """Remove white space (the full class) from both ends only."""
    return F.regexp_replace(text, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def tidy(text: Column, max_chars: int = MAX_VALUE_CHARS) -> Column:
    """Collapse white space, trim, turn empty into null, then cut long text.

    Written so that the input is referenced once: the cut is a regular
    expression (``(?s)`` so that any code point counts), which keeps the
    generated code small when the input is itself a large expression.
    """
    collapsed = F.nullif(collapse_whitespace(text), F.lit(""))
    return F.regexp_replace(collapsed, f"(?s)^(.{{{max_chars}}}).+$", "$1...")


def untruncated(text: Column) -> Column:
    """The tidied text before the length cut (for length reports)."""
    return F.nullif(collapse_whitespace(text), F.lit(""))


def js_number(value: Column) -> Column:
    """Print a floating-point number the way JavaScript's String(x) does.

    The shortest round-tripping digits are found by trying 15, 16 and 17
    significant digits: the first candidate that reads back to the same
    double is the shortest, and being correctly rounded it is also the
    closest. Values from 1e-6 up to 1e21 are laid out as plain digits via an
    exact decimal cast; others keep exponent form (``1e+21``, ``1.5e-7``).
    """
    x = value.cast("double")
    c15 = F.format_string("%.14e", x)
    c16 = F.format_string("%.15e", x)
    sci = (
        F.when(c15.try_cast("double") == x, c15)
        .when(c16.try_cast("double") == x, c16)
        .otherwise(F.format_string("%.16e", x))
    )
    magnitude = F.abs(x)
    plain = F.regexp_replace(
        F.when(magnitude >= 1, sci.try_cast("decimal(38,16)").cast("string"))
        .otherwise(sci.try_cast("decimal(38,23)").cast("string")),
        r"\.?0+$",
        "",
    )
    mantissa = F.regexp_replace(F.regexp_extract(sci, r"^(-?[0-9.]+)e", 1), r"\.?0+$", "")
    exponent = F.regexp_extract(sci, r"e([+-]\d+)$", 1).cast("int")
    scientific = F.concat(
        mantissa,
        F.lit("e"),
        F.when(exponent > 0, F.lit("+")).otherwise(F.lit("-")),
        F.abs(exponent).cast("string"),
    )
    # ``sci`` sits in the first condition so that it is evaluated once and
    # shared by the branches (subexpression elimination).
    return (
        F.when(sci.isNull() | x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(x == 0, F.lit("0"))
        .when((magnitude >= 1e-6) & (magnitude < 1e21), plain)
        .otherwise(scientific)
    )


def _utc_wall_clock(value: Column) -> Column:
    """An instant as a zone-free timestamp holding its UTC wall-clock time.

    Formatting a zone-free timestamp ignores the session time zone, so ISO
    text comes out in UTC whatever the session is set to.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(value), F.expr(_EPOCH_NTZ))


def iso_time(value: Column, dtype: T.DataType) -> Column:
    """UTC ISO-8601 text with milliseconds (truncated) for a time value."""
    if isinstance(dtype, T.TimestampType):
        return F.date_format(_utc_wall_clock(value), ISO_FORMAT)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(value, ISO_FORMAT)
    if isinstance(dtype, T.DateType):
        return F.date_format(value.cast("timestamp_ntz"), ISO_FORMAT)
    # Text or other types: parse the tidied text; what does not parse is null.
    parsed = F.try_to_timestamp(tidy(value.cast("string")))
    return F.date_format(_utc_wall_clock(parsed), ISO_FORMAT)


def readable_time(iso: Column) -> Column:
    """'2024-01-01T00:00:07.179Z' reads '2024-01-01 00:00:07Z'."""
    return F.regexp_replace(F.regexp_replace(iso, "T", " "), r"\.\d+Z$", "Z")


def _has_special(dtype: T.DataType) -> bool:
    """True when Spark's own JSON writer would print a value differently."""
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.TimestampType, T.TimestampNTZType,
                          T.DateType, T.BinaryType, T.DecimalType, T.MapType)):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_special(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_special(f.dataType) for f in dtype.fields)
    return False


def _json_string(value: Column) -> Column:
    """A string as a JSON string literal (quotes and escapes included)."""
    quoted = F.to_json(F.array(value))
    return F.substring(quoted, F.lit(2), F.char_length(quoted) - 2)


def json_text(value: Column, dtype: T.DataType) -> Column:
    """Compact JSON for any value; null prints as ``null``."""
    if isinstance(dtype, (T.StructType, T.ArrayType)) and not _has_special(dtype):
        options = {"ignoreNullFields": "false"}
        return F.coalesce(F.to_json(value, options), F.lit("null"))
    if isinstance(dtype, T.StringType):
        body = _json_string(value)
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        body = js_number(value)
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                            T.BooleanType, T.DecimalType)):
        body = value.cast("string")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        body = F.concat(F.lit('"'), iso_time(value, dtype), F.lit('"'))
    elif isinstance(dtype, T.BinaryType):
        body = F.lit(None).cast("string")
    elif isinstance(dtype, T.StructType):
        parts = [
            F.concat(F.lit(json.dumps(f.name) + ":"), json_text(value.getField(f.name), f.dataType))
            for f in dtype.fields
        ]
        inner = F.concat_ws(",", *parts) if parts else F.lit("")
        body = F.when(value.isNull(), F.lit(None)).otherwise(F.concat(F.lit("{"), inner, F.lit("}")))
    elif isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        items = F.transform(value, lambda item: json_text(item, element))
        body = F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
    elif isinstance(dtype, T.MapType):
        key_type, value_type = dtype.keyType, dtype.valueType
        entries = F.transform(
            F.map_entries(value),
            lambda e: F.concat(
                _json_string(e.getField("key").cast("string")) if not isinstance(key_type, T.StringType)
                else _json_string(e.getField("key")),
                F.lit(":"),
                json_text(e.getField("value"), value_type),
            ),
        )
        body = F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))
    else:
        body = _json_string(value.cast("string"))
    return F.coalesce(body, F.lit("null"))


def raw_text(value: Column, dtype: T.DataType) -> Column:
    """Stringify a value by its type, before tidying."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.BinaryType):
        return F.lit(None).cast("string")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return js_number(value)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return iso_time(value, dtype)
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(json_text(value, dtype))
    return value.cast("string")


def value_text(value: Column, dtype: T.DataType, max_chars: int = MAX_VALUE_CHARS) -> Column:
    """The tidy text of one cell, or null when nothing readable remains."""
    text = raw_text(value, dtype)
    return text if isinstance(dtype, SHORT_TYPES) and max_chars >= SHORT_CHARS else tidy(text, max_chars)
