"""Schemas for each stage of the pipeline, from gateway to warehouse.

Every field is nullable. Timestamps are stored as ``timestamp_ntz`` in UTC.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TEXT = StringType()
_INTEGER = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CORRUPT_RECORD = "_corrupt_record"

# The declared fields of a line in a sensor file.
SENSOR_RECORD_SCHEMA = _struct(
    Recorded_At=TimestampType(),
    Device=_TEXT,
    Index=_INTEGER,
    Model=_TEXT,
    User=_TEXT,
    gt=_TEXT,
    x=_DOUBLE,
    y=_DOUBLE,
    z=_DOUBLE,
)

# The declared fields of a message body, in serialization order.
MESSAGE_RECORD_SCHEMA = _struct(
    Arrival_Time=_INTEGER,
    Creation_Time=_INTEGER,
    Device=_TEXT,
    Index=_INTEGER,
    Model=_TEXT,
    User=_TEXT,
    geolocation=_struct(
        PostalCode=_TEXT, StateProvince=_TEXT, city=_TEXT, country=_TEXT
    ),
    gt=_TEXT,
    id=_TEXT,
    x=_DOUBLE,
    y=_DOUBLE,
    z=_DOUBLE,
)

# A row of the stored table and of the warehouse.
READING_SCHEMA = _struct(
    arrival_time=_TIME,
    creation_time=_TIME,
    device=_TEXT,
    reading_index=_INTEGER,
    model=_TEXT,
    user_name=_TEXT,
    gt=_TEXT,
    x=_DOUBLE,
    y=_DOUBLE,
    z=_DOUBLE,
    id=_TEXT,
    country=_TEXT,
    city=_TEXT,
    postal_code=_TEXT,
    state_province=_TEXT,
)
READING_COLUMNS = tuple(READING_SCHEMA.names)
AXES = ("x", "y", "z")

# A reading in the gateway archive: typed, but still nested and with epoch timestamps.
ARCHIVED_READING_SCHEMA = _struct(
    arrival_ms=_INTEGER,
    creation_ns=_INTEGER,
    device=_TEXT,
    reading_index=_INTEGER,
    model=_TEXT,
    user_name=_TEXT,
    gt=_TEXT,
    x=_DOUBLE,
    y=_DOUBLE,
    z=_DOUBLE,
    geolocation=_struct(
        postal_code=_TEXT, state_province=_TEXT, city=_TEXT, country=_TEXT
    ),
    id=_TEXT,
)

# The broker-independent message envelope that a subscriber receives.
MESSAGE_SCHEMA = _struct(
    partition_id=_INTEGER,
    sequence_number=_INTEGER,
    byte_offset=_INTEGER,
    enqueued_time=_TIME,
    body=BinaryType(),
)
MESSAGE_POSITION = ("partition_id", "sequence_number")
ENQUEUE_ORDER = ("enqueued_time", *MESSAGE_POSITION)

# One line of a landed file.
LINE_SCHEMA = _struct(
    file_name=_TEXT, line_no=_INTEGER, landed_at=_TIME, line_text=_TEXT
)
LINE_POSITION = ("file_name", "line_no")

# The starting position of a named subscription.
SUBSCRIPTION_SCHEMA = _struct(
    subscription_name=_TEXT,
    start_offset=_TEXT,
    seq_no=_INTEGER,
    enqueued_time=_TIME,
    is_inclusive=BooleanType(),
)
