"""Conversions between reading schemas. All are shuffle-free and support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionfeed.functions.payloads import is_blank
from motionfeed.functions.times import (
    epoch_millis_to_timestamp,
    epoch_nanos_to_timestamp,
    from_instant,
)
from motionfeed.operators.codecs import encode_json, parse_json
from motionfeed.operators.projections import (
    drop_columns,
    evaluate_once,
    flatten_struct,
    project,
    rename_columns,
)
from motionfeed.schemas import (
    ARCHIVED_READING_SCHEMA,
    CORRUPT_RECORD,
    MESSAGE_RECORD_SCHEMA,
    READING_COLUMNS,
    SENSOR_RECORD_SCHEMA,
)

# Maps sensor JSON keys to column names, where the two differ.
SENSOR_COLUMNS = {
    "Recorded_At": "recorded_at",
    "Device": "device",
    "Index": "user_id",
    "Model": "model",
    "User": "user_name",
}

# Maps each column of the stored table to its field path in the message body.
MESSAGE_PATHS = {
    "arrival_time": "Arrival_Time",
    "creation_time": "Creation_Time",
    "device": "Device",
    "reading_index": "Index",
    "model": "Model",
    "user_name": "User",
    "gt": "gt",
    "x": "x",
    "y": "y",
    "z": "z",
    "id": "id",
    "country": "geolocation.country",
    "city": "geolocation.city",
    "postal_code": "geolocation.PostalCode",
    "state_province": "geolocation.StateProvince",
}


def clean_sensor_records(records: DataFrame) -> DataFrame:
    """Rename parsed sensor fields to their stored column names, and drop the corrupt-record column."""
    renamed = rename_columns(drop_columns(records, CORRUPT_RECORD), SENSOR_COLUMNS)
    return renamed.withColumn("recorded_at", from_instant(F.col("recorded_at")))


def parse_sensor_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each non-blank ``line_text`` into the ``json`` struct."""
    non_blank_lines = lines.filter(~is_blank(F.col("line_text")))
    return evaluate_once(
        parse_json(non_blank_lines, SENSOR_RECORD_SCHEMA, "line_text", keep=keep),
        "json",
    )


def clean_sensor_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and clean captured lines using the same rules as the file stream."""
    return clean_sensor_records(parse_sensor_lines(lines, keep).select(*keep, "json.*"))


def flatten_records(
    parsed: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten the parsed message struct ``json`` into the stored table's columns."""
    fields = {name: F.col(f"json.{path}") for name, path in MESSAGE_PATHS.items()}
    fields["arrival_time"] = epoch_millis_to_timestamp(fields["arrival_time"])
    fields["creation_time"] = epoch_nanos_to_timestamp(fields["creation_time"])
    return parsed.select(*keep, *[fields[name].alias(name) for name in columns])


def decode_messages(
    messages: DataFrame,
    columns: Sequence[str] = READING_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode each message body into one flat row. All decoded fields are null if the body is not a JSON object.

    Only the keys needed for ``columns`` are parsed. ``keep`` lists message columns to pass through.
    """
    required_keys = {MESSAGE_PATHS[name].partition(".")[0] for name in columns}
    schema = StructType(
        [field for field in MESSAGE_RECORD_SCHEMA if field.name in required_keys]
    )
    return flatten_records(
        evaluate_once(parse_json(messages, schema, keep=keep), "json"), columns, keep
    )


def flatten_archive(archive: DataFrame, exact_times: bool = False) -> DataFrame:
    """Flatten archived readings, using the consumer's timestamp precision or, with ``exact_times``, full precision."""
    geo_paths = [
        f"geolocation.{name}"
        for name in ARCHIVED_READING_SCHEMA["geolocation"].dataType.names
    ]
    timestamps = {
        "arrival_time": epoch_millis_to_timestamp(
            F.col("arrival_ms"), keep_millis=exact_times
        ),
        "creation_time": epoch_nanos_to_timestamp(
            F.col("creation_ns"), exact=exact_times
        ),
    }
    return (
        flatten_struct(archive, geo_paths)
        .withColumns(timestamps)
        .select(*READING_COLUMNS)
    )


def encode_archive(archive: DataFrame) -> DataFrame:
    """Serialize archived readings as message bodies that the consumer can decode losslessly."""
    field_mapping = {
        "Arrival_Time": "arrival_ms",
        "Creation_Time": "creation_ns",
        "Device": "device",
        "Index": "reading_index",
        "Model": "model",
        "User": "user_name",
        "geolocation": F.col("geolocation").cast(
            MESSAGE_RECORD_SCHEMA["geolocation"].dataType
        ),
        "gt": "gt",
        "id": "id",
        "x": "x",
        "y": "y",
        "z": "z",
    }
    return encode_json(project(archive, field_mapping))
