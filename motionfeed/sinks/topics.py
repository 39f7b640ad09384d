"""Streaming sinks for message topics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionfeed.functions.times import from_instant
from motionfeed.schemas import MESSAGE_SCHEMA
from motionfeed.session import redact_credentials
from motionfeed.sinks.batches import BatchTable, batch_number, for_each_batch
from motionfeed.sources.tables import FILE_FORMATS
from motionfeed.sources.topics import FolderTopic, Topic
from motionfeed.storage import Folder
from motionfeed.streaming.control import StreamSettings, start_stream

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


class EndOffsetTracker:
    """Tracks the end offsets of a file-based topic across commits. See ``get_end_offsets``."""

    def __init__(self, spark: SparkSession, topic: FolderTopic):
        self._table = BatchTable(
            spark, topic.path, MESSAGE_SCHEMA, topic.fmt, topic.options
        )
        self._ends: dict[int, int] = {}
        self._last_read = -1

    def current(self) -> dict[int, int]:
        """Return the current end offsets. A full scan is needed only on first use or after a missed commit."""
        latest_commit = self._table.last_number()
        if latest_commit != self._last_read:
            is_consecutive = self._ends and latest_commit == self._last_read + 1
            self._ends.update(
                get_end_offsets(
                    self._table.read_last_commit()
                    if is_consecutive
                    else self._table.read()
                )
            )
            self._last_read = latest_commit
        return dict(self._ends)


def sink_messages(
    df: DataFrame,
    topic: Topic,
    settings: StreamSettings,
    offset_tracker: EndOffsetTracker | None = None,
) -> StreamingQuery:
    """Publish each row's ``body`` as a message without a key.

    Delivery is exactly-once for folder topics and at-least-once for brokers. Sequence numbers are contiguous
    within each partition of a folder topic. Only a run's first batch scans the whole topic for end offsets,
    and sharing the topic's ``offset_tracker`` between runs avoids repeating that scan.
    """
    body = F.col("body").cast("binary")
    if not isinstance(topic, FolderTopic):
        redact_credentials(df.sparkSession)
        payloads = df.select(body.alias(topic.payload_column))
        options = topic.connector_options()
        return start_stream(
            payloads,
            lambda writer: writer.format(topic.fmt).options(**options),
            settings,
        )
    if topic.fmt not in FILE_FORMATS:
        return for_each_batch(
            df.select(body.alias("body")), partial(_append_to_table, topic), settings
        )

    table = BatchTable(
        df.sparkSession, topic.path, MESSAGE_SCHEMA, topic.fmt, topic.options
    )
    offset_tracker = offset_tracker or EndOffsetTracker(df.sparkSession, topic)

    def publish(batch: DataFrame, token: str) -> None:
        table.append(
            _with_positions(batch, offset_tracker.current()),
            token,
            topic.segment_messages,
        )

    return for_each_batch(df.select(body.alias("body")), publish, settings)


def sink_mirror(
    messages: DataFrame, mirror: FolderTopic, settings: StreamSettings
) -> StreamingQuery:
    """Copy messages to a table exactly once, preserving their positions, enqueue times and payloads."""
    if mirror.fmt not in FILE_FORMATS:
        options = {
            **mirror.options,
            "path": mirror.path,
            "maxRecordsPerFile": mirror.segment_messages or 0,
        }
        return start_stream(
            messages,
            lambda writer: writer.format(mirror.fmt).options(**options),
            settings,
        )
    table = BatchTable(
        messages.sparkSession, mirror.path, MESSAGE_SCHEMA, mirror.fmt, mirror.options
    )
    return for_each_batch(
        messages, partial(table.append, max_file_rows=mirror.segment_messages), settings
    )


def _append_to_table(topic: FolderTopic, bodies: DataFrame, token: str) -> None:
    """Publish to a format with a transaction log. Formats supporting the ``txn`` options skip replayed batches."""
    spark = bodies.sparkSession
    exists = Folder(spark, topic.path).last_name("*") is not None
    messages = _with_positions(
        bodies, get_end_offsets(topic.read(spark)) if exists else {}
    ).select(*MESSAGE_SCHEMA.names)
    txn_options = {
        "txnAppId": token.rpartition(".")[0],
        "txnVersion": batch_number(token),
    }
    writer = messages.write.options(
        **topic.options, **txn_options, maxRecordsPerFile=topic.segment_messages or 0
    )
    writer.save(topic.path, topic.fmt, mode="append")


def get_end_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the next sequence number of each topic partition. There is one partition per write task."""
    return dict(
        messages.groupBy("partition_id").agg(F.max("sequence_number") + 1).collect()
    )


def lookup_end_offset(partition: Column, end_offsets: Mapping[int, int]) -> Column:
    """Look up a partition in the result of ``get_end_offsets``, defaulting to 0 for an empty partition."""
    offset_array = F.lit(
        [end_offsets.get(index, 0) for index in range(max(end_offsets, default=0) + 1)]
    )
    return F.coalesce(F.get(offset_array, partition.cast("int")), F.lit(0))


def _with_positions(bodies: DataFrame, end_offsets: Mapping[int, int]) -> DataFrame:
    """Assign positions without a shuffle: each Spark partition appends to the topic partition with the same ID."""
    row_index = F.monotonically_increasing_id() % 2**_ROW_BITS
    messages = bodies.withColumns(
        {
            "partition_id": F.spark_partition_id().cast("long"),
            "sequence_number": row_index
            + lookup_end_offset(F.spark_partition_id(), end_offsets),
            "enqueued_time": from_instant(F.current_timestamp()),
        }
    )
    return messages.withColumn("byte_offset", F.col("sequence_number"))
