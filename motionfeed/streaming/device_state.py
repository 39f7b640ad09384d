"""A live table of each device's latest reading."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.rows import all_not_null
from motionfeed.operators.readings import decode_messages
from motionfeed.schemas import ENQUEUE_ORDER
from motionfeed.sinks.upserts import sink_upserts
from motionfeed.sources.datasets import stream_dataset
from motionfeed.streaming.control import LiveTable, StreamSettings
from motionfeed.workspace import Workspace

_DETAIL_COLUMNS = ("user_name", "gt", "x", "y", "z", "country", "city")


def upsert_latest_readings(
    messages: DataFrame,
    dest: str,
    settings: StreamSettings,
    max_clock_lead: timedelta = timedelta(hours=24),
) -> LiveTable:
    """Start a stream that upserts each device's latest reading by event time, with its message count.

    A late message never overwrites a newer reading. Messages timestamped more than ``max_clock_lead``
    after their enqueue time are ignored, since they would remain the latest until real time caught up.
    """
    readings = decode_messages(
        messages, ["device", "creation_time", *_DETAIL_COLUMNS], keep=ENQUEUE_ORDER
    )
    has_valid_time = F.col("creation_time") - F.col("enqueued_time") <= F.lit(
        max_clock_lead
    )
    latest = F.max(F.struct("creation_time", *ENQUEUE_ORDER, *_DETAIL_COLUMNS))
    device_state = (
        readings.filter(all_not_null("device") & has_valid_time)
        .groupBy("device")
        .agg(
            *[latest[name].alias(name) for name in ("creation_time", *_DETAIL_COLUMNS)],
            F.count("*").alias("messages")
        )
    )
    return sink_upserts(device_state, dest, ["device"], settings)


def stream_latest_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured topic and return the final state of each device."""
    workspace = Workspace(spark, "device_state")
    messages = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    return upsert_latest_readings(
        messages, workspace.path("devices"), workspace.stream("device_state")
    ).finish()
