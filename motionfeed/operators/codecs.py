"""JSON serialization and parsing of message bodies for batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from motionfeed.functions.payloads import (
    with_corrupt_record_column,
    has_unquoted_non_finite,
    is_misparsed,
    may_be_misparsed,
    decode_utf8,
    was_json_object,
)
from motionfeed.schemas import CORRUPT_RECORD

_ENCODING_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_json(df: DataFrame, output_col: str = "body") -> DataFrame:
    """Serialize each row as one compact JSON object, omitting null fields."""
    return df.select(F.to_json(F.struct("*"), _ENCODING_OPTIONS).alias(output_col))


def decode_body(df: DataFrame, column: str = "body") -> DataFrame:
    """Select only the payload column, decoded as UTF-8."""
    return df.select(decode_utf8(F.col(column)).alias(column))


def parse_json(
    df: DataFrame,
    schema: StructType,
    column: str = "body",
    output_col: str = "json",
    keep: Sequence[str] = (),
    corrupt: str = CORRUPT_RECORD,
) -> DataFrame:
    """Parse JSON text or bytes into the struct ``output_col``, passing through the ``keep`` columns.

    No rows are dropped. The struct is null if the input is not a JSON object. A type mismatch
    nulls only the affected field and stores the raw text in the ``corrupt`` field.
    """
    text = F.col(column).cast("string")
    schema, options = with_corrupt_record_column(schema, corrupt)
    parsed = F.when(~has_unquoted_non_finite(text), F.from_json(text, schema, options))
    parsed_df = df.select(
        *keep,
        parsed.alias(output_col),
        F.when(may_be_misparsed(text, schema), text).alias("_suspect")
    )
    record = F.col(output_col)
    suspect_text = F.col("_suspect")
    validated = F.when(suspect_text.isNull(), record).otherwise(
        _nullify_misparsed_fields(record, suspect_text, schema, corrupt)
    )
    return parsed_df.select(
        *keep, F.when(was_json_object(record[corrupt]), validated).alias(output_col)
    )


def _nullify_misparsed_fields(
    record: Column, text: Column, schema: StructType, corrupt: str
) -> Column:
    """Treat invalid values that Spark's JSON parser accepted as type mismatches."""
    misparsed = {field.name: is_misparsed(text, field) for field in schema}
    # Access fields by position, since keys may differ only in case.
    values = record.cast(
        StructType(
            [
                StructField(str(index), field.dataType)
                for index, field in enumerate(schema)
            ]
        )
    )
    fields = {
        name: F.when(misparsed[name], None).otherwise(values[str(index)])
        for index, name in enumerate(misparsed)
    }
    fields[corrupt] = F.when(reduce(or_, misparsed.values()), text).otherwise(
        record[corrupt]
    )
    return F.struct(*[value.alias(name) for name, value in fields.items()])
