"""Decoding of hotel-and-weather JSON records and matching of hotel Ids.

A record is one JSON object with fifteen declared fields. Keys match exactly
(``id`` is not ``Id``), unknown keys are ignored, missing or null keys give
null, and a JSON number in a text field becomes its text. A record that is
null, is not exactly one JSON object, or holds a value of the wrong JSON type
in a declared field decodes to fifteen nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .dates import strip_ws

# The fifteen declared fields of a hotel-and-weather record, in order.
TEXT_FIELDS = ["Id", "Name", "Country", "City", "Address", "Latitude", "Longitude", "GeoHash"]
HOTEL_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("Precision", T.IntegerType()),
    ]
)
HOTEL_FIELDS = [f.name for f in HOTEL_SCHEMA.fields]
# Attributes that describe the property rather than the day's weather.
ATTRIBUTE_FIELDS = ["Name", "Country", "City", "Address", "Latitude", "Longitude", "GeoHash"]

# Strict JSON: no single quotes and no NaN or Infinity tokens or texts in
# numeric fields. Passing options also keeps Catalyst from pruning the parse
# schema, so a bad value in an unused field still voids the record.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# A sentinel object appended after the value. The JSON reader ignores text
# after the first complete value, so wrapping the record as the first element
# of an array closed by a sentinel makes trailing junk, a second value or a
# truncated record visible as a parse failure or a wrong element count. The
# line break ends an unterminated string with an illegal control character.
_SENTINEL_TAIL = "\n,{}]"
_HOTEL_SCHEMA_WITH_CORRUPT = T.StructType(
    HOTEL_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())]
)


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(_SENTINEL_TAIL))


def value_text(value: Column | str) -> Column:
    """The topic value as UTF-8 text; invalid bytes become U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("binary").cast("string"))


def line_text(line: Column | str) -> Column:
    """A line of a text file without a leading byte-order mark and surrounding white space."""
    line = F.col(line) if isinstance(line, str) else line
    return strip_ws(F.regexp_replace(line, "^\ufeff", ""))


def _parsed_array(text: Column, schema: T.StructType) -> Column:
    return F.from_json(_wrapped(text), T.ArrayType(schema), JSON_OPTIONS)


def is_one_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (null text gives false)."""
    arr = _parsed_array(text, T.StructType([]))
    return F.coalesce(arr.isNotNull() & (F.size(arr) == 2) & arr[0].isNotNull(), F.lit(False))


def _typed(text: Column) -> Column:
    return F.from_json(text, _HOTEL_SCHEMA_WITH_CORRUPT, JSON_OPTIONS)


def decode_hotel_text(text: Column) -> Column:
    """Decode JSON text into the fifteen-field struct; unreadable text gives all nulls.

    Two parses: the structure check (one JSON object and nothing else) with
    an empty schema, and the typed read, whose corrupt-record marker is set
    when a declared field holds a value of the wrong JSON type. Spark keeps
    the other fields of such a record; here the whole record is voided.
    """
    typed = _typed(text)
    ok = is_one_object(text) & typed["_corrupt_record"].isNull()
    return F.struct(*[F.when(ok, typed[name]).alias(name) for name in HOTEL_FIELDS])


def decode_hotel_value(value: Column | str) -> Column:
    """Decode a binary or text topic value into the fifteen-field struct."""
    return decode_hotel_text(value_text(value))


def decode_records(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode ``value_col`` of every row into the fifteen fields, parsing each value once.

    The parse results are computed in one projection, and the fields are
    emitted by a one-row ``inline`` generator above it. The JSON parse is not
    cheap, so Catalyst keeps the projection apart instead of repeating the
    parse for every field, and a filter on a decoded field cannot be pushed
    below the generator, where it would parse the value again for every
    condition. Filters on the ``keep`` columns still reach the scan.
    """
    keep = keep or []
    text = value_text(value_col)
    parsed = df.select(*keep, _typed(text).alias("_typed"), is_one_object(text).alias("_one_object"))
    ok = F.col("_one_object") & F.col("_typed._corrupt_record").isNull()
    fields = F.struct(*[F.when(ok, F.col("_typed")[n]).alias(n) for n in HOTEL_FIELDS])
    return parsed.select(*keep, F.inline(F.array(fields)))


def decode_failure(value: Column | str) -> Column:
    """Why a topic value fails to decode: null_value, not_json, wrong_type, or null.

    An object whose declared fields are all missing or null decodes (to an
    all-null row) and is not a failure.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = value_text(value)
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~is_one_object(text), F.lit("not_json"))
        .when(_typed(text)["_corrupt_record"].isNotNull(), F.lit("wrong_type"))
    )


def hotel_key(id_text: Column | str) -> Column:
    """The bigint a hotel Id names, or null.

    An Id names a hotel when, with surrounding white space removed, it is a
    base-10 integer with an optional sign and leading zeros allowed; ``1.0``,
    ``1e2``, ``abc`` and out-of-range values name none.
    """
    id_text = F.col(id_text) if isinstance(id_text, str) else id_text
    t = strip_ws(id_text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
