"""Schema inference and schema drift detection for JSON records."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionfeed.functions.payloads import (
    is_blank,
    json_members,
    json_type,
    parse_variant,
)
from motionfeed.operators.joins import join_per_key
from motionfeed.schemas import CORRUPT_RECORD, MESSAGE_RECORD_SCHEMA
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import materialize

# JSON types that convert losslessly to each Spark type, with the narrowest Spark type first.
_COMPATIBLE_JSON_TYPES = {
    "string": ["string"],
    "bigint": ["integer"],
    "double": ["integer", "number"],
    "boolean": ["boolean"],
    "struct": ["object"],
    "array": ["array"],
}


def _group_by_structure(
    records: DataFrame, variant: Column, *aggregates: Column
) -> DataFrame:
    """Count records per distinct schema, keeping the ``members`` of one sample record.

    Feeds have few distinct schemas, so only a few records need to be exploded into fields.
    """
    by_schema = records.withColumn("record", variant).groupBy(
        F.schema_of_variant("record")
    )
    sample = F.any_value(F.col("record"))
    return by_schema.agg(
        json_members(sample).alias("members"),
        F.count("*").alias("records"),
        *aggregates,
    )


def infer_fields(lines: DataFrame, column: str) -> DataFrame:
    """List each ``field_path`` in the JSON lines with its inferred ``data_type`` and non-null line count.

    A field is traversed recursively, to any depth, as long as all its non-null values are objects.
    Lines that are not JSON objects are counted under ``_corrupt_record``.
    """
    schema_samples = _group_by_structure(
        lines.filter(~is_blank(F.col(column))), parse_variant(F.col(column))
    )
    corrupt_record = F.create_map(F.lit(CORRUPT_RECORD), F.lit("").cast("variant"))
    objects = schema_samples.withColumns(
        {
            "members": F.coalesce("members", corrupt_record),
            "field_path": F.lit(None).cast("string"),
        }
    )
    types_by_depth = []
    while not types_by_depth or not objects.isEmpty():
        members = objects.select("field_path", "records", F.explode("members"))
        fields = materialize(
            members.withColumn("field_path", F.concat_ws(".", "field_path", "key")),
            "fields",
        )
        types_by_depth.append(_resolve_field_types(fields))
        structs = types_by_depth[-1].filter(F.col("data_type") == "struct")
        objects = join_per_key(fields, structs, ["field_path"], "semi")
        objects = objects.withColumn("members", json_members(F.col("value")))
    return reduce(DataFrame.unionByName, types_by_depth)


def _resolve_field_types(fields: DataFrame) -> DataFrame:
    """Resolve each field to the narrowest type that fits all its non-null values, falling back to ``string``."""
    value_type = F.col("json_type")
    candidates = [
        F.when(F.bool_and(value_type.isin("null", *json_types)), name)
        for name, json_types in _COMPATIBLE_JSON_TYPES.items()
    ]
    return (
        fields.withColumn("json_type", json_type(F.col("value")))
        .groupBy("field_path")
        .agg(
            F.coalesce(*candidates, F.lit("string")).alias("data_type"),
            F.sum(F.when(value_type != "null", F.col("records")).otherwise(0)).alias(
                "filled_lines"
            ),
        )
    )


def detect_schema_drift(
    messages: DataFrame, schema: StructType = MESSAGE_RECORD_SCHEMA
) -> DataFrame:
    """Count messages per field and JSON type, with first-seen and last-seen timestamps.

    ``status`` flags fields that parsing with ``schema`` would silently drop (``undeclared``), or would
    set to null or cast (``wrong_type``). Fields nested in declared structs are also reported.
    """
    structs = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, StructType)
    }
    time_range = [
        F.min("enqueued_time").alias("first_seen"),
        F.max("enqueued_time").alias("last_seen"),
    ]
    metric_columns = ["records", "first_seen", "last_seen"]
    schema_samples = _group_by_structure(
        messages, parse_variant(F.col("body")), *time_range
    )
    fields = schema_samples.select(*metric_columns, F.explode("members"))
    key, value = F.col("key"), F.col("value")
    nested = F.transform(
        F.map_entries(F.when(key.isin(*structs), json_members(value))),
        lambda entry: entry.withField("key", F.concat(key, F.lit("."), entry["key"])),
    )
    top_level = F.array(F.struct(key, value))
    flattened = fields.select(
        *metric_columns, F.inline(F.coalesce(F.concat(top_level, nested), top_level))
    )
    field_stats = flattened.groupBy(
        key.alias("field_path"), json_type(value).alias("json_type")
    ).agg(
        F.sum("records").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return field_stats.select(
        "field_path",
        "json_type",
        _drift_status(schema, structs).alias("status"),
        "messages",
        "first_seen",
        "last_seen",
    )


def _drift_status(schema: StructType, structs: dict[str, StructType]) -> Column:
    declared_types = {field.name: field.dataType for field in schema}
    declared_types |= {
        f"{name}.{field.name}": field.dataType
        for name, struct in structs.items()
        for field in struct
    }
    status_cases = []
    for path, data_type in declared_types.items():
        compatible_types = _COMPATIBLE_JSON_TYPES[
            data_type.simpleString().partition("<")[0]
        ]
        status = F.when(
            F.col("json_type").isin("null", *compatible_types), "ok"
        ).otherwise("wrong_type")
        status_cases.append(F.when(F.col("field_path") == path, status))
    return F.coalesce(*status_cases, F.lit("undeclared"))


def infer_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the geolocated files awaiting publication."""
    return infer_fields(
        read_dataset(spark, data_dir, "geo_lines", spread=True), "line_text"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the captured topic and the declared message schema."""
    return detect_schema_drift(
        read_dataset(spark, data_dir, "topic_messages", spread=True)
    )
