"""Stage JSON files as message bodies and publish them to a topic."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from motionfeed.functions.payloads import with_corrupt_record_column, decode_utf8
from motionfeed.operators.codecs import decode_body, encode_json
from motionfeed.schemas import CORRUPT_RECORD
from motionfeed.session import session_settings, task_slots
from motionfeed.sinks.tables import overwrite_table
from motionfeed.sinks.topics import EndOffsetTracker, lookup_end_offset, sink_messages
from motionfeed.sources.files import CASE_SENSITIVE, infer_schema, read_json
from motionfeed.sources.replay import land_dataset
from motionfeed.sources.tables import read_table, stream_table
from motionfeed.sources.topics import FolderTopic, Topic
from motionfeed.storage import Folder
from motionfeed.streaming.control import StreamSettings, drain
from motionfeed.workspace import Workspace

STAGED_BODY_SCHEMA = StructType().add("body", "string")


def stage_bodies(
    spark: SparkSession,
    src: str,
    staging: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
) -> None:
    """Overwrite the staging table with one compact JSON body per record in the files under ``src``.

    The schema is inferred from all lines to preserve unexpected keys; pass ``schema`` to skip that scan.
    A line that is not a JSON object is wrapped under ``_corrupt_record``.
    """
    read_schema, _ = with_corrupt_record_column(
        infer_schema(spark, src) if schema is None else schema
    )
    with session_settings(spark, CASE_SENSITIVE):
        # Capture malformed lines in a separate column, since a valid record may have its own _corrupt_record key.
        records = read_json(
            spark,
            src,
            StructType(sorted(read_schema, key=lambda field: field.name)),
            corrupt="_faulty_line",
        )
        wrapped = records.withColumn(
            CORRUPT_RECORD,
            F.coalesce("_faulty_line", F.col(CORRUPT_RECORD).cast("string")),
        )
        overwrite_table(encode_json(wrapped.drop("_faulty_line")), staging, fmt)


def publish_staged(
    spark: SparkSession,
    staging: str,
    topic: Topic,
    settings: StreamSettings,
    fmt: str = "parquet",
    max_files: int | None = 1,
    replay: bool = False,
    ends: EndOffsetTracker | None = None,
) -> StreamingQuery:
    """Start publishing the staging table to a topic. A restart publishes only new rows.

    ``replay`` republishes everything by starting a new checkpoint generation, which later runs
    resume from. The previous generation and the topic's existing messages are left unchanged.
    Consecutive runs can share the ``ends`` tracker to avoid rereading the topic's end offsets.
    """
    checkpoint = Folder(spark, settings.checkpoint).open_generation(new=replay)
    bodies = stream_table(spark, staging, fmt, max_files, schema=STAGED_BODY_SCHEMA)
    return sink_messages(bodies, topic, replace(settings, checkpoint=checkpoint), ends)


def publish_activity(
    spark: SparkSession,
    src: str,
    staging: str,
    topic: Topic,
    settings: StreamSettings,
    fmt: str = "parquet",
    max_files: int | None = 1,
) -> None:
    """Stage the JSON files in ``src``, publish all of them and stop.

    Restaging causes every body to be published again. To resume a run, use ``publish_staged``.
    """
    stage_bodies(spark, src, staging, fmt)
    drain(publish_staged(spark, staging, topic, settings, fmt, max_files))


def stage_json_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ``geo_lines`` dataset, stage it and return the staging table."""
    workspace = Workspace(spark, "stage")
    landing_path = land_dataset(spark, data_dir, "geo_lines", workspace.path("landing"))
    stage_bodies(spark, landing_path, workspace.path("staging"))
    return read_table(spark, workspace.path("staging"), schema=STAGED_BODY_SCHEMA)


def publish_readings_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ``geo_lines`` dataset, publish it to a new topic and return the message bodies."""
    workspace = Workspace(spark, "publish")
    landing_path = land_dataset(spark, data_dir, "geo_lines", workspace.path("landing"))
    topic = FolderTopic(workspace.path("topic"), segment_messages=None)
    settings = workspace.stream("publisher", trigger=None)
    publish_activity(
        spark,
        landing_path,
        workspace.path("staging"),
        topic,
        settings,
        max_files=task_slots(spark),
    )
    return decode_body(topic.read(spark))


def republish_after_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, restart and replay, then return the topic's message count per body after each run."""
    workspace = Workspace(spark, "republish")
    staging = workspace.path("staging")
    settings = workspace.stream("publisher")
    stage_bodies(
        spark,
        land_dataset(spark, data_dir, "geo_lines", workspace.path("landing")),
        staging,
    )
    topic = FolderTopic(workspace.path("topic"), segment_messages=None)

    offset_tracker = EndOffsetTracker(spark, topic)
    count_exprs = []
    for run_label in ("after_first", "after_restart"):
        drain(
            publish_staged(
                spark,
                staging,
                topic,
                settings,
                max_files=task_slots(spark),
                ends=offset_tracker,
            )
        )
        end_offset = lookup_end_offset(F.col("partition_id"), offset_tracker.current())
        count_exprs.append(
            F.count_if(F.col("sequence_number") < end_offset).alias(run_label)
        )
    drain(
        publish_staged(
            spark,
            staging,
            topic,
            settings,
            max_files=task_slots(spark),
            replay=True,
            ends=offset_tracker,
        )
    )
    count_exprs.append(F.count("*").alias("after_reset"))
    return (
        topic.read(spark)
        .groupBy(decode_utf8(F.col("body")).alias("body"))
        .agg(*count_exprs)
    )
