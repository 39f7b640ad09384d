"""Rescuing what the declared schema loses: undeclared keys, and readings in rejected messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionfeed.functions.payloads import json_members, parse_variant
from motionfeed.functions.rows import all_not_null
from motionfeed.operators.readings import decode_messages, flatten_records
from motionfeed.plans.validate import REQUIRED_KEYS, check_messages
from motionfeed.schemas import MESSAGE_POSITION, MESSAGE_RECORD_SCHEMA, READING_COLUMNS
from motionfeed.sinks.tables import sink_table
from motionfeed.sources.datasets import read_dataset, stream_dataset
from motionfeed.workspace import Workspace

_ZONED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# Convert a timestamp parsed from a string to the epoch unit that each field expects.
_EPOCH_CONVERTERS = {
    "Arrival_Time": F.unix_millis,
    "Creation_Time": lambda timestamp: F.try_multiply(
        F.unix_micros(timestamp), F.lit(1000)
    ),
}


def decode_with_extras(messages: DataFrame) -> DataFrame:
    """Decode messages with their positions, keeping all undeclared fields as JSON in ``extra_fields``.

    If new firmware starts sending a field, its history is already in the table by the time it is declared.
    """
    readings = decode_messages(messages, keep=[*MESSAGE_POSITION, "body"])
    extra_fields = F.to_json(
        _extract_undeclared_fields(F.col("members"), MESSAGE_RECORD_SCHEMA)
    ).alias("extra_fields")
    parsed = readings.withColumn("members", json_members(parse_variant(F.col("body"))))
    return parsed.select(*MESSAGE_POSITION, *READING_COLUMNS, extra_fields)


def _extract_undeclared_fields(members: Column, schema: StructType) -> Column:
    """Return the object's fields that are not in ``schema`` as a ``variant``, or null if there are none."""
    extra_fields = F.map_filter(members, lambda key, _: ~key.isin(schema.names))
    for field in schema:
        if isinstance(field.dataType, StructType):
            nested = F.create_map(
                F.lit(field.name),
                _extract_undeclared_fields(
                    json_members(members[field.name]), field.dataType
                ),
            )
            extra_fields = F.map_concat(
                extra_fields, F.map_filter(nested, lambda _, value: value.isNotNull())
            )
    return F.to_variant_object(
        F.get(
            F.filter(F.array(extra_fields), lambda field_map: F.size(field_map) > 0), 0
        )
    )


def repair_messages(dead_letters: DataFrame) -> DataFrame:
    """Parse dead-letter messages leniently and return the complete readings they contain.

    An array is exploded into records numbered by ``record_no``. Keys are case-insensitive,
    numbers may be quoted, and timestamps may be ISO 8601 strings with an offset. Any other value
    that cannot be cast becomes null. Truncated JSON is not recovered.
    """
    metadata_columns = [*MESSAGE_POSITION, "reason"]
    parsed = dead_letters.select(
        *metadata_columns, parse_variant(F.col("body")).alias("parsed")
    )
    elements = F.coalesce(
        F.try_variant_get("parsed", "$", "array<variant>"), F.array("parsed")
    )
    records = (
        parsed.select(
            *metadata_columns,
            F.posexplode(F.transform(elements, json_members)).alias(
                "record_no", "members"
            ),
        )
        .withColumn("json", _parse_leniently(F.col("members"), MESSAGE_RECORD_SCHEMA))
        .filter(all_not_null(*[f"json.{key}" for key in REQUIRED_KEYS]))
    )
    return flatten_records(records, keep=[*MESSAGE_POSITION, "record_no", "reason"])


def _parse_leniently(members: Column, schema: StructType) -> Column:
    def get_field_value(name: str) -> Column:
        case_insensitive_matches = F.map_values(
            F.map_filter(members, lambda key, _: F.lower(key) == name.lower())
        )
        return F.coalesce(members[name], F.get(case_insensitive_matches, 0))

    fields = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            value = _parse_leniently(
                json_members(get_field_value(field.name)), field.dataType
            )
        else:
            text = get_field_value(field.name).try_cast("string")
            value = text.try_cast(field.dataType)
            if field.name in _EPOCH_CONVERTERS:
                value = F.coalesce(
                    value,
                    _EPOCH_CONVERTERS[field.name](
                        F.try_to_timestamp(text, F.lit(_ZONED_TIME_FORMAT))
                    ),
                )
        fields.append(value.alias(field.name))
    return F.struct(fields)


def consume_keeping_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured topic into a flat table that also keeps each message's undeclared fields."""
    workspace = Workspace(spark, "extra_fields")
    messages = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    return sink_table(
        decode_with_extras(messages),
        workspace.path("readings"),
        workspace.stream("consumer"),
    ).finish()


def repair_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from the messages of the captured topic that fail validation."""
    checked = check_messages(
        read_dataset(spark, data_dir, "topic_messages", spread=True)
    )
    return repair_messages(checked.filter(all_not_null("reason")))
