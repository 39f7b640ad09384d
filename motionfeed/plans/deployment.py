"""Run file ingestion and topic consumers concurrently from a single config file."""

import json
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import replace
from functools import reduce
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.config import Deployment
from motionfeed.operators.codecs import decode_body
from motionfeed.operators.joins import join_null_safe
from motionfeed.operators.readings import decode_messages
from motionfeed.plans.ingest import stream_sensor_files
from motionfeed.session import task_slots
from motionfeed.sinks.tables import sink_table
from motionfeed.sinks.views import sink_view
from motionfeed.sources.replay import open_captured_topic, land_dataset
from motionfeed.sources.topics import open_topic, subscribe
from motionfeed.storage import Folder
from motionfeed.streaming.control import LiveTable
from motionfeed.workspace import Workspace

_POLL_INTERVAL_SECONDS = 1


def run_streams(
    spark: SparkSession, deployment: Deployment, keep_running: bool = False
) -> dict[str, LiveTable]:
    """Run the configured streams until all have caught up, and return their tables and views by name.

    Previews are live views named ``STREAM_rows`` or ``STREAM_bodies``. With ``keep_running``, streams run
    for as long as their triggers allow. In both modes, a failure in any stream stops all of them.
    """
    with ExitStack() as stack:
        tables = {
            table.query.name: stack.enter_context(table)
            for table in _start_streams(spark, deployment)
        }
        while keep_running and not all(
            [
                table.query.awaitTermination(_POLL_INTERVAL_SECONDS)
                for table in tables.values()
            ]
        ):
            pass
    return tables


def _start_streams(spark: SparkSession, deployment: Deployment) -> Iterator[LiveTable]:
    for name in deployment.streams:
        plan = deployment.plan(name)
        settings = deployment.stream(name)
        if plan.source is None:
            continue
        if plan.source == "files":
            outputs = {
                "rows": stream_sensor_files(
                    spark, deployment.sensor_files, plan.max_files
                )
            }
        else:
            topic = open_topic(deployment.topic.format, deployment.topic.options)
            messages = subscribe(
                spark, topic, settings.checkpoint, plan.start, plan.max_events
            )
            outputs = {
                "rows": decode_messages(messages),
                "bodies": decode_body(messages),
            }
        yield sink_table(outputs["rows"], plan.table, settings, deployment.table_format)
        for view in plan.previews:
            preview_settings = replace(
                settings,
                checkpoint=f"{settings.checkpoint}/previews/{view}",
                name=f"{name}_{view}",
            )
            yield sink_view(outputs[view], preview_settings)


def run_configured_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``replay.toml`` streams on the captured lines and topic, and return row counts per stream and device."""
    workspace = Workspace(spark, "deployment")
    topic, max_events = open_captured_topic(spark, data_dir, workspace.path("topic"))
    template_vars = {
        name: workspace.path(name)
        for name in ("checkpoints", "files", "loader", "catchup")
    } | {
        "landing": land_dataset(
            spark, data_dir, "sensor_lines", workspace.path("landing")
        ),
        "topic": topic.path,
        "segment_messages": topic.segment_messages,
        "max_files": task_slots(spark),
        "max_events": max_events,
    }
    template = Template(
        Path(__file__).with_name("replay.toml").read_text(encoding="utf-8")
    )
    config_text = template.substitute(
        {
            name: json.dumps(value, ensure_ascii=False)
            for name, value in template_vars.items()
        }
    )
    deployment = Deployment.parse(
        Folder(spark, workspace.path("settings")).remember("site.toml", config_text)
    )
    tables = run_streams(spark, deployment)
    return reduce(
        DataFrame.union,
        [
            _build_stream_report(name, tables[name], tables.get(f"{name}_rows"))
            for name in deployment.streams
        ],
    )


def _build_stream_report(
    name: str, table: LiveTable, preview: LiveTable | None
) -> DataFrame:
    readings = table.read().withColumnRenamed("recorded_at", "creation_time")
    device_stats = readings.groupBy(F.lit(name).alias("stream_name"), "device").agg(
        F.count("*").alias("row_count"), F.max("creation_time").alias("last_measured")
    )
    if preview is None:
        return device_stats.withColumn("preview_rows", F.lit(None).cast("long"))
    preview_counts = (
        preview.read().groupBy("device").agg(F.count("*").alias("preview_rows"))
    )
    return join_null_safe(device_stats, preview_counts, ["device"], "left")
