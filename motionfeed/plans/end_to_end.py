"""End-to-end pipelines that load the warehouse from files or from a topic."""

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from motionfeed.operators.codecs import decode_body
from motionfeed.operators.readings import decode_messages
from motionfeed.plans.consume import consume_activity
from motionfeed.plans.export import export_table, create_warehouse_copy
from motionfeed.plans.publish import publish_activity
from motionfeed.session import task_slots
from motionfeed.sinks.views import sink_view
from motionfeed.sinks.warehouse import Warehouse, open_warehouse
from motionfeed.sources.datasets import read_dataset
from motionfeed.sources.replay import (
    backlog_batch_size,
    open_captured_topic,
    land_dataset,
    segment_size,
)
from motionfeed.sources.topics import (
    DEFAULT_MAX_EVENTS,
    FolderTopic,
    Topic,
    stream_messages,
)
from motionfeed.streaming.control import StreamSettings
from motionfeed.workspace import Workspace

_PREVIEW_DECODERS = {"bodies": decode_body, "readings": decode_messages}


def consume_and_export(
    spark: SparkSession,
    topic: Topic,
    table: str,
    warehouse: Warehouse,
    consumer: StreamSettings,
    fmt: str = "parquet",
    max_events: int | None = DEFAULT_MAX_EVENTS,
    preview: str | None = None,
) -> None:
    """Drain the topic into the readings table, stop the stream, then append that table to the warehouse.

    If ``preview`` is set, the live views ``<preview>_bodies`` and ``<preview>_readings`` expose the
    messages during the run. Each view reads the topic independently.
    """
    with ExitStack() as stack:
        stack.enter_context(
            consume_activity(spark, topic, table, consumer, fmt, max_events=max_events)
        )
        if preview:
            messages = stream_messages(spark, topic, max_events=max_events)
            for view, decode in _PREVIEW_DECODERS.items():
                checkpoint = f"{consumer.checkpoint}/previews/{view}"
                preview_settings = replace(
                    consumer, checkpoint=checkpoint, name=f"{preview}_{view}"
                )
                stack.enter_context(sink_view(decode(messages), preview_settings))
    export_table(spark, table, warehouse, fmt)


def publish_consume_and_export(
    spark: SparkSession,
    src: str,
    staging: str,
    topic: Topic,
    table: str,
    warehouse: Warehouse,
    publisher: StreamSettings,
    consumer: StreamSettings,
    fmt: str = "parquet",
    max_files: int | None = 1,
    max_events: int | None = DEFAULT_MAX_EVENTS,
) -> None:
    """Load JSON files into the warehouse via the staging table, topic and readings table, in sequence."""
    publish_activity(spark, src, staging, topic, publisher, fmt, max_files)
    consume_and_export(spark, topic, table, warehouse, consumer, fmt, max_events)


def topic_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the captured topic, export it to a copy of the warehouse and return the result."""
    workspace = Workspace(spark, "topic_to_warehouse")
    topic, max_events = open_captured_topic(spark, data_dir, workspace.path("topic"))
    warehouse = create_warehouse_copy(spark, data_dir, workspace)
    consume_and_export(
        spark,
        topic,
        workspace.path("readings"),
        warehouse,
        workspace.stream("consumer"),
        max_events=max_events,
    )
    return warehouse.read()


def files_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ``geo_lines`` dataset, load it into a new warehouse table and return the result."""
    workspace = Workspace(spark, "files_to_warehouse")
    max_events = backlog_batch_size(
        spark, read_dataset(spark, data_dir, "geo_lines").count()
    )
    warehouse = open_warehouse(
        spark, "readings", "parquet", {"path": workspace.path("warehouse")}
    )
    publish_consume_and_export(
        spark,
        src=land_dataset(spark, data_dir, "geo_lines", workspace.path("landing")),
        staging=workspace.path("staging"),
        topic=FolderTopic(workspace.path("topic"), segment_size(spark, max_events)),
        table=workspace.path("readings"),
        warehouse=warehouse,
        publisher=workspace.stream("publisher"),
        consumer=workspace.stream("consumer"),
        max_files=task_slots(spark),
        max_events=max_events,
    )
    return warehouse.read()
