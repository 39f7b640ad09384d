"""Streaming sources for message topics.

Each topic type translates a start position and rate limit into connector options, and normalizes
the connector's rows to ``schemas.MESSAGE_SCHEMA``, so jobs stay broker-agnostic.
Options often contain credentials; they are passed to Spark and never printed or logged.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.times import MILLISECOND, from_instant
from motionfeed.schemas import MESSAGE_SCHEMA
from motionfeed.session import redact_credentials
from motionfeed.sources.positions import EARLIEST, StartPosition
from motionfeed.sources.tables import (
    FILE_FORMATS,
    file_stream,
    rate_limit_options,
    streamable_path,
)
from motionfeed.storage import Folder

DEFAULT_MAX_EVENTS = 100


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a table in any format, for deployments without a broker and for replaying captures.

    Producers write at most ``segment_messages`` messages per file; None means unlimited. Streams read
    whole files, so rate limiting first counts the messages in existing files. Set ``measured`` to skip
    that scan if the caller has just counted them.
    """

    path: str
    segment_messages: int | None = DEFAULT_MAX_EVENTS
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    measured: bool = field(default=False, compare=False)

    def stream(
        self, spark: SparkSession, start: StartPosition, max_events: int | None
    ) -> DataFrame:
        options = {
            **self.options,
            **rate_limit_options(
                max_events and self._files_per_batch(spark, max_events)
            ),
        }
        if self.fmt not in FILE_FORMATS:
            return spark.readStream.load(self.path, self.fmt, **options)
        path = streamable_path(spark, self.path)
        return file_stream(spark).load(
            path, self.fmt, MESSAGE_SCHEMA, recursiveFileLookup=True, **options
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        if self.fmt not in FILE_FORMATS:
            return spark.read.load(self.path, self.fmt, **self.options)
        return spark.read.load(
            self.path,
            self.fmt,
            MESSAGE_SCHEMA,
            recursiveFileLookup=True,
            **self.options,
        )

    def partitions(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).select("partition_id").distinct()

    def sizes(self, spark: SparkSession) -> tuple[int, int]:
        """Return the total message count and the maximum message count per file."""
        file_counts_df = self.read(spark).groupBy("_metadata.file_path").count()
        return tuple(
            file_counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )

    def _files_per_batch(self, spark: SparkSession, max_events: int) -> int:
        max_per_file = max(
            self.segment_messages or 1, 0 if self.measured else self.sizes(spark)[1]
        )
        if max_per_file > max_events:
            raise ValueError(
                f"the files of {self.path} may hold more than {max_events} messages each: {max_per_file}"
            )
        return max_events // max_per_file


@dataclass(frozen=True)
class BrokerTopic(ABC):
    """A topic accessed through the Spark connector ``fmt``, which expects payloads in ``payload_column``.

    The ``partitions`` option gives the topic's partition count and is not passed to the connector.
    """

    options: Mapping[str, str] = field(repr=False)

    fmt: ClassVar[str]
    payload_column: ClassVar[str]

    @abstractmethod
    def source_options(
        self, start: StartPosition, max_events: int | None
    ) -> dict[str, str]:
        """Return connector options to begin reading at or slightly before ``start``."""

    @staticmethod
    @abstractmethod
    def to_messages(records_df: DataFrame) -> DataFrame:
        """Convert the connector's rows to ``schemas.MESSAGE_SCHEMA``."""

    def stream(
        self, spark: SparkSession, start: StartPosition, max_events: int | None
    ) -> DataFrame:
        redact_credentials(spark)
        reader = spark.readStream.format(self.fmt).options(
            **self.source_options(start, max_events)
        )
        return self.to_messages(reader.load())

    def partitions(self, spark: SparkSession) -> DataFrame:
        return spark.range(self.partition_count()).toDF("partition_id")

    def partition_count(self) -> int:
        if "partitions" not in self.options:
            raise ValueError(
                "this needs the number of the topic's partitions, in the option 'partitions'"
            )
        return int(self.options["partitions"])

    def connector_options(self) -> dict[str, str]:
        return {
            key: value for key, value in self.options.items() if key != "partitions"
        }


class KafkaTopic(BrokerTopic):
    """A topic accessed through Spark's ``kafka`` connector. ``options`` specifies the servers and ``topic``."""

    fmt = "kafka"
    payload_column = "value"

    def source_options(
        self, start: StartPosition, max_events: int | None
    ) -> dict[str, str]:
        options = {
            "subscribe" if key == "topic" else key: value
            for key, value in self.connector_options().items()
        }
        if start.column == "enqueued_time":
            options["startingTimestamp"] = str(max(0, start.least // MILLISECOND))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        elif start.by_partition or start.least > 0:
            # The connector requires an offset for every partition; -2 means earliest.
            offsets = (
                dict.fromkeys(
                    map(str, range(self.partition_count())), start.least or -2
                )
                | start.by_partition
            )
            options["startingOffsets"] = json.dumps({options["subscribe"]: offsets})
        else:
            options.setdefault("startingOffsets", "earliest")
        if max_events is not None:
            options["maxOffsetsPerTrigger"] = str(max_events)
        return options

    @staticmethod
    def to_messages(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, using the offset as both ``sequence_number`` and ``byte_offset``."""
        return records_df.select(
            F.col("partition").cast("long").alias("partition_id"),
            F.col("offset").alias("sequence_number"),
            F.col("offset").alias("byte_offset"),
            from_instant(F.col("timestamp")).alias("enqueued_time"),
            F.col("value").alias("body"),
        )


class EventHubsTopic(BrokerTopic):
    """A topic behind the ``eventhubs`` connector. ``options`` holds its connection string and ``eventhubs.name``."""

    fmt = "eventhubs"
    payload_column = "body"

    def source_options(
        self, start: StartPosition, max_events: int | None
    ) -> dict[str, str]:
        # The connector's JSON position format, with sentinel values marking fields as unset.
        defaults = {
            "offset": None,
            "seqNo": -1,
            "enqueuedTime": None,
            "isInclusive": True,
        }
        position = dict(defaults)
        if start.column == "enqueued_time":
            # The broker treats the start time as exclusive, so request one millisecond earlier.
            start_time = datetime(1970, 1, 1) + timedelta(
                microseconds=start.least - MILLISECOND
            )
            position["enqueuedTime"] = (
                f"{start_time.isoformat(timespec='microseconds')}Z"
            )
        elif start.least <= 0:
            position["offset"] = "-1"
        elif start.column == "sequence_number":
            position["seqNo"] = start.least
        else:
            position["offset"] = str(start.least)
        options = {
            **self.connector_options(),
            "eventhubs.startingPosition": json.dumps(position),
        }
        partition_positions = {
            json.dumps(
                {"ehName": options["eventhubs.name"], "partitionId": int(partition)}
            ): defaults
            | {"seqNo": seq}
            for partition, seq in start.by_partition.items()
        }
        if partition_positions:
            options["eventhubs.startingPositions"] = json.dumps(partition_positions)
        if max_events is not None:
            options["maxEventsPerTrigger"] = str(max_events)
        return options

    @staticmethod
    def to_messages(records_df: DataFrame) -> DataFrame:
        return records_df.select(
            F.col("partition").cast("long").alias("partition_id"),
            F.col("sequenceNumber").alias("sequence_number"),
            F.col("offset").try_cast("long").alias("byte_offset"),
            from_instant(F.col("enqueuedTime")).alias("enqueued_time"),
            "body",
        )


Topic = FolderTopic | BrokerTopic


def open_topic(fmt: str, options: Mapping[str, str]) -> Topic:
    """Return the broker topic for ``fmt``, or a ``FolderTopic`` from ``path`` and optional ``segment_messages``."""
    for topic_cls in (KafkaTopic, EventHubsTopic):
        if fmt == topic_cls.fmt:
            return topic_cls(options)
    opts = dict(options)
    return FolderTopic(
        opts.pop("path"),
        int(opts.pop("segment_messages", DEFAULT_MAX_EVENTS)),
        fmt,
        opts,
    )


def stream_messages(
    spark: SparkSession,
    topic: Topic,
    start: StartPosition = EARLIEST,
    max_events: int | None = None,
) -> DataFrame:
    """Stream a topic's messages from ``start``, at most ``max_events`` per micro-batch."""
    return topic.stream(spark, start, max_events).filter(start.delivers())


def subscribe(
    spark: SparkSession,
    topic: Topic,
    checkpoint: str,
    start: StartPosition = EARLIEST,
    max_events: int | None = DEFAULT_MAX_EVENTS,
) -> DataFrame:
    """Stream a topic for the query that will use ``checkpoint``.

    ``start`` applies only to a new subscription. It is persisted with the checkpoint, so restarting
    with a different position neither skips nor duplicates messages.
    """
    position_json = Folder(spark, checkpoint).remember(
        "start_position.json", json.dumps(asdict(start))
    )
    return stream_messages(
        spark, topic, StartPosition(**json.loads(position_json)), max_events
    )
