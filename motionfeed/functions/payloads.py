"""Column expressions for parsing and classifying raw JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from motionfeed.functions.times import SECOND
from motionfeed.schemas import CORRUPT_RECORD

_EXTENDED_TIME_FORMAT = "HH:mm[:ss[.SSSSSSSSS]][XXX][X]"
_BASIC_TIME_FORMAT = "HHmm[ss[.SSSSSSSSS]][X]"

# Spark's reader parses these as infinity, but only "Infinity" and "-Infinity" are valid.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")

# Timestamps are ISO 8601, in UTC unless they include an offset. Spark's lenient parsing fallback is
# disabled because it would parse "12:30" as a time on the job's run date.
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": f"[yyyy-MM-dd['T'{_EXTENDED_TIME_FORMAT}][ {_EXTENDED_TIME_FORMAT}]][yyyyMMdd'T'{_BASIC_TIME_FORMAT}]",
    "enableDateTimeParsingFallback": "false",
    "allowSingleQuotes": "false",
}


def with_corrupt_record_column(
    schema: StructType, column: str = CORRUPT_RECORD
) -> tuple[StructType, dict[str, str]]:
    """Return a schema and JSON options that capture a malformed record's raw text in ``column``.

    Parsing is permissive and never fails. The column is null for records that match the schema.
    """
    options = {
        **JSON_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": column,
    }
    if column in schema.names:
        return schema, options
    return StructType([*schema.fields, StructField(column, StringType())]), options


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only spaces, tabs and line breaks."""
    return F.ltrim(text, F.lit(" \t\r\n")) == ""


def is_json_object(text: Column) -> Column:
    """Return true for a well-formed JSON object with any keys, and false otherwise, including for null."""
    parsed = F.from_json(text, *with_corrupt_record_column(StructType()))
    return parsed.eqNullSafe(
        F.struct(F.lit(None).cast("string").alias(CORRUPT_RECORD))
    ) & ~has_unquoted_non_finite(text)


def has_unquoted_non_finite(text: Column) -> Column:
    """Return true if the text contains an unquoted NaN or infinity, which is invalid JSON.

    Spark's reader cannot accept the quoted forms without also accepting these, so the few candidates are reparsed.
    """
    is_candidate = (
        text.contains("NaN") | text.contains("Infinity") | text.contains("INF")
    )
    return is_candidate & F.try_parse_json(text).isNull()


def may_be_misparsed(text: Column, schema: StructType) -> Column:
    """Return a cheap prefilter for ``is_misparsed`` that has no false negatives."""
    is_candidate = text.contains("INF") | text.contains("+Infinity")
    has_timestamps = any(field.dataType == TimestampType() for field in schema)
    return (
        is_candidate | text.rlike(r":\s*-?\d{13}") if has_timestamps else is_candidate
    )


def is_misparsed(text: Column, field: StructField) -> Column:
    """Return true if the value of ``field`` is invalid even though Spark's reader accepts it.

    This covers nonstandard infinity literals and epoch seconds that overflow to an incorrect timestamp.
    """
    value = F.get_json_object(text, f"$['{field.name}']")
    if field.dataType == DoubleType():
        return value.isin(*_NONSTANDARD_INFINITIES)
    if field.dataType == TimestampType():
        seconds = value.try_cast("long")
        return seconds.isNotNull() & F.try_multiply(seconds, F.lit(SECOND)).isNull()
    return F.lit(False)


def was_json_object(corrupt_record: Column) -> Column:
    """Use a parsed record's corrupt-record column to check whether its raw text was a JSON object.

    The parsed fields are unreliable for this: Spark returns partial results when a nested object is malformed.
    """
    return corrupt_record.isNull() | is_json_object(corrupt_record)


def parse_variant(payload: Column) -> Column:
    """Parse text or bytes as a ``variant``, returning null for invalid UTF-8 or malformed JSON."""
    return F.try_parse_json(F.try_validate_utf8(payload.cast("string")))


def json_members(value: Column) -> Column:
    """Return the keys and values of a ``variant`` as a map, or null if it is not an object."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a ``variant``, distinguishing 64-bit integers from other numbers."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "BIGINT", "integer")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type != "VOID", "number")
        .otherwise("null")
    )
