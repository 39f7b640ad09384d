"""Streaming upserts that keep the latest row per reading id across replays and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.rows import all_not_null
from motionfeed.operators.ordering import latest_version
from motionfeed.operators.readings import decode_messages
from motionfeed.schemas import READING_SCHEMA, READING_COLUMNS
from motionfeed.sinks.batches import cached, for_each_batch
from motionfeed.sinks.upserts import UpsertTable, sink_upserts
from motionfeed.sources.datasets import stream_dataset
from motionfeed.sources.tables import stream_table
from motionfeed.storage import Folder
from motionfeed.streaming.control import ONCE, LiveTable, StreamSettings
from motionfeed.workspace import Workspace


def upsert_messages(
    messages: DataFrame, history: DataFrame, dest: str, settings: StreamSettings
) -> LiveTable:
    """Start upserting messages into a table seeded with the latest rows of ``history`` (batch or streaming).

    The row with the latest arrival time is kept for each id, regardless of message order. ``outcome``
    records whether the topic ``inserted`` or ``updated`` a row, or left it ``unchanged``.

    A multi-batch stream keeps the latest version of each id in Spark's state store, so a micro-batch looks up
    only its own ids and never reads the table. The "once" trigger runs a single batch, which is joined with the
    table instead of loading all rows into state. A checkpoint always reuses the strategy of its first run.
    """
    stored = (
        history if history.isStreaming else _stream_history_snapshot(history, settings)
    ).withColumn("is_sent", F.lit(False))
    readings = stored.unionByName(
        decode_messages(messages).withColumn("is_sent", F.lit(True))
    ).filter(all_not_null("id"))
    versions = readings.withColumn("is_new", F.col("is_sent"))
    checkpoint = Folder(messages.sparkSession, settings.checkpoint)
    lookup_strategy = (
        "table" if settings.trigger == ONCE and not checkpoint.has("state") else "state"
    )
    if checkpoint.remember("lookup", lookup_strategy) == "table":
        return _merge_by_join(versions, dest, settings)
    return sink_upserts(_select_latest_versions(versions), dest, ["id"], settings)


def _select_latest_versions(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("id").agg(
        latest_version("is_sent").alias("row"), F.min("is_new").alias("is_new")
    )
    outcome = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("row.is_sent"), "updated")
        .otherwise("unchanged")
    )
    return latest.select(
        *[f"row.{name}" for name in READING_COLUMNS], outcome.alias("outcome")
    )


def _merge_by_join(
    versions: DataFrame, dest: str, settings: StreamSettings
) -> LiveTable:
    """Union each micro-batch with the existing rows for its ids and upsert the latest versions."""
    table = UpsertTable(
        versions.sparkSession, dest, _select_latest_versions(versions).schema, ["id"]
    )
    source_flags = {
        "is_sent": F.col("outcome") != "unchanged",
        "is_new": F.col("outcome") == "inserted",
    }

    def merge_batch(batch: DataFrame, token: str) -> None:
        if not table.has_commits():
            table.upsert(_select_latest_versions(batch), token)
            return
        with cached(batch):
            existing = (
                table.read()
                .join(batch.select("id"), "id", "semi")
                .withColumns(source_flags)
                .drop("outcome")
            )
            table.upsert(_select_latest_versions(batch.unionByName(existing)), token)

    return LiveTable(for_each_batch(versions, merge_batch, settings), table.read)


def _stream_history_snapshot(history: DataFrame, settings: StreamSettings) -> DataFrame:
    checkpoint = Folder(history.sparkSession, settings.checkpoint)
    if not checkpoint.has("history"):
        checkpoint.publish("history", history.write.parquet)
    return stream_table(
        history.sparkSession, checkpoint.child("history"), schema=READING_SCHEMA
    )


def upsert_topic_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the captured topic into the stored readings and return one row per id."""
    workspace = Workspace(spark, "upsert")
    messages = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    history = stream_dataset(spark, data_dir, "readings", spread=True)
    return upsert_messages(
        messages, history, workspace.path("current"), workspace.stream("upsert", ONCE)
    ).finish()
