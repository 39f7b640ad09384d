"""Recursive readers for directories of JSON Lines files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from motionfeed.functions.payloads import is_blank
from motionfeed.operators.codecs import parse_json
from motionfeed.schemas import CORRUPT_RECORD
from motionfeed.session import session_settings
from motionfeed.sources.tables import file_stream, rate_limit_options

# JSON keys that differ only in case are different fields. Spark needs this setting to keep both.
CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    corrupt: str = CORRUPT_RECORD,
) -> DataFrame:
    """Read JSON Lines in batch, keeping the raw text of malformed records in the ``corrupt`` column.

    If no schema is given, it is inferred from all lines, which requires an extra scan of the files.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    return _parse_records(
        lines_df,
        infer_schema(spark, path) if schema is None else _as_struct(schema),
        corrupt,
    )


def stream_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
    corrupt: str = CORRUPT_RECORD,
) -> DataFrame:
    """Stream JSON Lines files as they arrive in a directory, at most ``max_files`` per micro-batch."""
    if schema is None:
        raise ValueError("a file stream needs a declared schema")
    lines_df = (
        file_stream(spark)
        .options(**rate_limit_options(max_files))
        .text(path, recursiveFileLookup=True)
    )
    return _parse_records(lines_df, _as_struct(schema), corrupt)


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a schema covering every JSON object in the files, with fields in code-point order.

    Mixed integer and fractional values widen to double; other type conflicts become string. Spark's
    built-in JSON inference ignores empty strings and empty objects, so it would lose those values.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        F.col("value").rlike(r"^\s*\{")
    )
    with session_settings(
        spark, CASE_SENSITIVE | {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        variant_ddl = lines_df.agg(
            F.schema_of_variant_agg(F.try_parse_json("value"))
        ).first()[0]
    # Replace OBJECT with STRUCT to make the variant schema valid DDL, leaving quoted field names unchanged.
    merged_type = DataType.fromDDL(
        re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_ddl)
    )
    return (
        _to_readable_type(merged_type)
        if isinstance(merged_type, StructType)
        else StructType()
    )


def _to_readable_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            names = sorted(data_type.names)
            return StructType(
                [
                    StructField(name, _to_readable_type(data_type[name].dataType))
                    for name in names
                ]
            )
        case ArrayType():
            return ArrayType(_to_readable_type(data_type.elementType))
        case DecimalType():
            return DoubleType()
        case VariantType() | NullType():
            return StringType()
    return data_type


def _parse_records(lines_df: DataFrame, schema: StructType, corrupt: str) -> DataFrame:
    """Parse lines with the same rules as messages. Lines that are not JSON objects keep only their raw text."""
    parsed_df = parse_json(
        lines_df.filter(~is_blank(F.col("value"))),
        schema,
        "value",
        keep=["value"],
        corrupt=corrupt,
    )
    corrupt_text = F.when(F.col("json").isNull(), F.col("value")).otherwise(
        F.col("json")[corrupt]
    )
    return (
        parsed_df.select("json.*", corrupt_text.alias("_text"))
        .withColumn(corrupt, F.col("_text"))
        .drop("_text")
    )


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
