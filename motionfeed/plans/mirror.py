"""Mirror a topic to a table that persists beyond the broker's retention period and can be consumed as a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionfeed.operators.readings import decode_messages
from motionfeed.schemas import MESSAGE_POSITION
from motionfeed.sinks.tables import sink_table
from motionfeed.sinks.topics import sink_mirror
from motionfeed.sources.replay import open_captured_topic
from motionfeed.sources.topics import DEFAULT_MAX_EVENTS, FolderTopic, Topic, subscribe
from motionfeed.streaming.control import StreamSettings, drain
from motionfeed.workspace import Workspace


def mirror_topic(
    spark: SparkSession,
    source: Topic,
    mirror: FolderTopic,
    settings: StreamSettings,
    max_events: int | None = DEFAULT_MAX_EVENTS,
) -> StreamingQuery:
    """Start copying a topic byte for byte. A restart resumes from the checkpoint."""
    return sink_mirror(
        subscribe(spark, source, settings.checkpoint, max_events=max_events),
        mirror,
        settings,
    )


def mirror_topic_for_replay(
    spark: SparkSession, data_dir: str, fmt: str = "orc"
) -> DataFrame:
    """Mirror the captured topic, consume only the mirror and return metadata for each delivered message."""
    workspace = Workspace(spark, "mirror")
    source, max_events = open_captured_topic(spark, data_dir, workspace.path("topic"))
    mirror = FolderTopic(workspace.path("mirror"), source.segment_messages, fmt)
    consumer_settings = workspace.stream("consumer")
    drain(mirror_topic(spark, source, mirror, workspace.stream("mirror"), max_events))
    messages = subscribe(
        spark, mirror, consumer_settings.checkpoint, max_events=max_events
    )
    metadata_columns = [
        *MESSAGE_POSITION,
        "byte_offset",
        "enqueued_time",
        "body_sha256",
    ]
    readings = decode_messages(
        messages.withColumn("body_sha256", F.sha2("body", 256)),
        ["id", "creation_time"],
        keep=metadata_columns,
    )
    return sink_table(
        readings.select(*metadata_columns, "id", "creation_time"),
        workspace.path("delivered"),
        consumer_settings,
    ).finish()
