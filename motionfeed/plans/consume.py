"""Consume topic messages and decode them into the flat readings table."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.operators.codecs import decode_body
from motionfeed.operators.readings import decode_messages
from motionfeed.schemas import MESSAGE_POSITION
from motionfeed.sinks.batches import sink_numbered_batches
from motionfeed.sinks.tables import sink_table
from motionfeed.sinks.views import sink_view
from motionfeed.sources.datasets import read_dataset, stream_dataset
from motionfeed.sources.positions import EARLIEST, StartPosition
from motionfeed.sources.replay import PacedTopic, open_captured_topic
from motionfeed.sources.topics import DEFAULT_MAX_EVENTS, Topic, subscribe
from motionfeed.streaming.control import (
    LiveTable,
    StreamSettings,
    active_streams,
    stop_streams,
)
from motionfeed.workspace import Workspace

log = logging.getLogger(__name__)


def consume_activity(
    spark: SparkSession,
    topic: Topic,
    dest: str,
    settings: StreamSettings,
    fmt: str = "parquet",
    start: StartPosition = EARLIEST,
    max_events: int | None = DEFAULT_MAX_EVENTS,
    keep: Sequence[str] = (),
) -> LiveTable:
    """Start a stream that appends one flattened reading per message to the table at ``dest``.

    The query is stateless and needs no shuffle. A malformed message produces a row of nulls. ``keep``
    lists the message columns, such as the position, to store with each reading.
    """
    messages = subscribe(spark, topic, settings.checkpoint, start, max_events)
    return sink_table(decode_messages(messages, keep=keep), dest, settings, fmt)


def consume_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the captured topic from the earliest offset and return the readings table."""
    workspace = Workspace(spark, "consume")
    topic, max_events = open_captured_topic(spark, data_dir, workspace.path("topic"))
    settings = workspace.stream("consumer")
    return consume_activity(
        spark, topic, workspace.path("readings"), settings, max_events=max_events
    ).finish()


def consume_rate_limited(
    spark: SparkSession, data_dir: str, max_events: int | None = None
) -> DataFrame:
    """Consume the captured topic in rate-limited micro-batches, recording each message's batch number.

    Order is preserved within each partition. ``max_events`` defaults to a tenth of the backlog,
    with a minimum of 100.
    """
    workspace = Workspace(spark, "rate_limited")
    captured = read_dataset(spark, data_dir, "topic_messages")
    max_events = max_events or max(DEFAULT_MAX_EVENTS, math.ceil(captured.count() / 10))
    backlog = PacedTopic(captured, workspace.path("topic"), max_events)
    settings = workspace.stream("consumer", trigger=None)
    messages = subscribe(spark, backlog.topic, settings.checkpoint, max_events=None)
    body_sizes = messages.select(
        *MESSAGE_POSITION, F.octet_length("body").cast("long").alias("body_bytes")
    )
    with sink_numbered_batches(
        body_sizes, workspace.path("deliveries"), settings
    ) as deliveries:
        backlog.feed(deliveries.query)
    return deliveries.read()


def decode_message_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured payloads as text into a live view, then stop its query while another stays active."""
    workspace = Workspace(spark, "watch")
    messages = stream_dataset(spark, data_dir, "topic_messages")
    with (
        sink_view(
            messages.select(*MESSAGE_POSITION),
            workspace.stream("positions", trigger=None),
        ),
        sink_view(
            decode_body(messages), workspace.stream("bodies", trigger=None)
        ) as bodies,
    ):
        bodies.query.processAllAvailable()
        stop_streams(spark, bodies.query.name)
        log.info(
            "stopped %s; still running: %s", bodies.query.name, active_streams(spark)
        )
    return bodies.read()
