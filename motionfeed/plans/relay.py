"""Low-latency relay that decodes and flattens messages from one topic to another."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motionfeed.operators.codecs import encode_json, parse_json
from motionfeed.operators.readings import flatten_records
from motionfeed.schemas import MESSAGE_RECORD_SCHEMA, READING_SCHEMA, READING_COLUMNS
from motionfeed.sinks.topics import sink_messages
from motionfeed.sources.replay import open_captured_topic
from motionfeed.sources.topics import FolderTopic, KafkaTopic, Topic, stream_messages
from motionfeed.streaming.control import StreamSettings, drain
from motionfeed.workspace import Workspace


def flatten_bodies(messages: DataFrame) -> DataFrame:
    """Rewrite each message body as a flat reading. Uses only projections, as continuous processing requires."""
    return encode_json(flatten_records(parse_json(messages, MESSAGE_RECORD_SCHEMA)))


def relay_settings(
    source: Topic,
    target: Topic,
    settings: StreamSettings,
    interval: str,
    in_batches: bool = False,
) -> StreamSettings:
    """Return settings that checkpoint every ``interval``, in micro-batch mode if ``in_batches``, else continuous."""
    if in_batches:
        return replace(settings, trigger=interval, continuous=None)
    if not (isinstance(source, KafkaTopic) and isinstance(target, KafkaTopic)):
        raise ValueError(
            "Spark runs record by record only between kafka topics; ask for batches instead"
        )
    return replace(settings, trigger=None, continuous=interval)


def relay_topic(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    settings: StreamSettings,
    interval: str = "1 second",
    batch_events: int | None = None,
) -> StreamingQuery:
    """Start relaying ``source`` to ``target`` in continuous mode, checkpointing every ``interval``.

    If ``batch_events`` is set, run a micro-batch of at most that many messages every ``interval`` instead.
    """
    settings = relay_settings(
        source, target, settings, interval, in_batches=batch_events is not None
    )
    return sink_messages(
        flatten_bodies(stream_messages(spark, source, max_events=batch_events)),
        target,
        settings,
    )


def relay_topic_continuously(
    spark: SparkSession, data_dir: str, batch_events: int = 500_000
) -> DataFrame:
    """Relay the captured topic to a new topic and return the relayed readings.

    The capture is a file source, which does not support continuous processing, so this uses one-second micro-batches.
    """
    workspace = Workspace(spark, "relay")
    source, _ = open_captured_topic(
        spark, data_dir, workspace.path("topic"), batch_events
    )
    target = FolderTopic(workspace.path("flat_topic"), segment_messages=None)
    drain(
        relay_topic(
            spark, source, target, workspace.stream("relay"), batch_events=batch_events
        )
    )
    return parse_json(target.read(spark), READING_SCHEMA).select(
        *[f"json.{name}" for name in READING_COLUMNS]
    )
