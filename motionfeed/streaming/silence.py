"""Inactivity alerts for devices that have stopped sending.

Timeouts use broker time rather than wall-clock time: stream time is the maximum enqueue time seen
so far. Messages may arrive out of order, and a late message that fills a gap retracts its alert.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionfeed.functions.rows import all_not_null
from motionfeed.functions.times import floor_to, from_micros, to_micros
from motionfeed.operators.readings import decode_messages
from motionfeed.sinks.batches import for_each_batch
from motionfeed.sinks.upserts import TOMBSTONE_COLUMN, UpsertTable
from motionfeed.sources.datasets import stream_dataset
from motionfeed.streaming.control import LiveTable, StreamSettings
from motionfeed.workspace import Workspace


def alert_on_silence(
    messages: DataFrame,
    dest: str,
    settings: StreamSettings,
    timeout: timedelta = timedelta(hours=24),
) -> LiveTable:
    """Start a stream that alerts when a device sends no messages for longer than ``timeout``.

    State holds the first and last enqueue time per device and time bucket. Buckets are ``timeout`` wide,
    so no reportable gap fits inside one. After each batch these spans are checked against stream time:
    a message from any device can trigger an alert, and the inactive device's next message sets ``resumed_at``.
    """
    spark = messages.sparkSession
    timeout_micros = timeout // timedelta(microseconds=1)
    enqueued_micros = to_micros(F.col("enqueued_time"))
    readings = decode_messages(messages, ["device"], keep=["enqueued_time"])
    buckets = readings.groupBy(
        floor_to(enqueued_micros, timeout_micros).alias("slot"), "device"
    )
    changed_spans = buckets.agg(
        F.min(enqueued_micros).alias("first"), F.max(enqueued_micros).alias("last")
    )
    spans = UpsertTable(
        spark, f"{settings.checkpoint}/spans", changed_spans.schema, ["slot", "device"]
    )
    alert_schema = (
        _find_silences(spans.read(), 0, timeout_micros)
        .withColumn(TOMBSTONE_COLUMN, F.lit(False))
        .schema
    )
    alerts = UpsertTable(spark, dest, alert_schema, ["device", "last_heard"])

    def update_alerts(batch: DataFrame, token: str) -> None:
        spans.upsert(batch, token)
        all_spans = spans.read()
        alerts.revise(
            alerts.read(),
            _find_silences(
                all_spans, all_spans.agg(F.max("last")).first()[0], timeout_micros
            ),
            token,
        )

    return LiveTable(
        for_each_batch(changed_spans, update_alerts, settings, mode="update"),
        alerts.read,
    )


def _find_silences(
    spans: DataFrame, stream_time: int | None, timeout_micros: int
) -> DataFrame:
    next_start = F.lead("first").over(Window.partitionBy("device").orderBy("slot"))
    gaps = spans.filter(all_not_null("device")).withColumn("resumed", next_start)
    return gaps.filter(
        F.coalesce("resumed", F.lit(stream_time)) - F.col("last") > timeout_micros
    ).select(
        "device",
        from_micros(F.col("last")).alias("last_heard"),
        from_micros(F.col("last") + timeout_micros).alias("alert_at"),
        from_micros(F.col("resumed")).alias("resumed_at"),
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured topic and return an alert for every inactivity gap longer than 24 hours."""
    workspace = Workspace(spark, "silence_alerts")
    messages = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    return alert_on_silence(
        messages, workspace.path("alerts"), workspace.stream("silence_alerts")
    ).finish()
