"""Running totals per activity.

Both jobs are streaming aggregations, which partially aggregate rows before the shuffle. Each
micro-batch reads and writes only the groups or hours that it changed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.motion import magnitude
from motionfeed.functions.times import from_instant
from motionfeed.operators.readings import clean_sensor_lines, decode_messages
from motionfeed.sinks.batches import (
    cached,
    for_each_batch,
    sink_split,
    affected_periods_filter,
)
from motionfeed.sinks.tables import sink_table
from motionfeed.sinks.upserts import UpsertTable, sink_upserts
from motionfeed.sources.datasets import stream_dataset
from motionfeed.sources.tables import stream_table
from motionfeed.streaming.control import LiveTable, StreamSettings
from motionfeed.streaming.state import hour_start_micros, with_event_time
from motionfeed.workspace import Workspace

# A message is on time if the delay from event time to enqueue time is within these bounds.
_EARLIEST = timedelta(minutes=-1)
_LATEST = timedelta(minutes=10)
_HOURLY_KEYS = ("hour_start", "country", "gt")
_HOURLY_INPUT_COLUMNS = ("creation_time", "device", "gt", "x", "y", "z", "country")


def track_activity_totals(
    readings: DataFrame, dest: str, settings: StreamSettings
) -> LiveTable:
    """Start a stream that aggregates cleaned sensor readings by device model and activity."""
    totals = readings.groupBy("model", "gt").agg(
        F.count("*").alias("row_count"),
        F.avg(magnitude()).alias("mean_magnitude"),
        F.max("recorded_at").alias("last_recorded"),
    )
    return sink_upserts(totals, dest, ["model", "gt"], settings)


def _is_on_time() -> Column:
    delay = F.col("enqueued_time") - F.col("creation_time")
    return F.coalesce(delay.between(F.lit(_EARLIEST), F.lit(_LATEST)), F.lit(False))


def track_hourly_activity(
    messages: DataFrame,
    dest: str,
    settings: StreamSettings,
    max_lag: timedelta | None = None,
) -> LiveTable:
    """Start ``aggregate_hourly_activity`` on a topic's on-time messages, dropping the rest."""
    on_time_readings = decode_messages(
        messages, _HOURLY_INPUT_COLUMNS, keep=["enqueued_time"]
    ).filter(_is_on_time())
    return aggregate_hourly_activity(on_time_readings, dest, settings, max_lag)


def aggregate_hourly_activity(
    on_time_readings: DataFrame,
    dest: str,
    settings: StreamSettings,
    max_lag: timedelta | None = None,
) -> LiveTable:
    """Start a stream that counts on-time readings and exact distinct devices by event hour, country and activity.

    The state key includes the device, which avoids storing large sets and distributes a skewed country
    across all tasks. If ``max_lag`` (the maximum lag between partitions) is set, an hour's state
    is evicted once no more on-time messages can arrive for it.
    """
    per_device = (
        with_event_time(
            on_time_readings, None if max_lag is None else max_lag + _LATEST - _EARLIEST
        )
        .groupBy(F.window("measured", "1 hour"), "country", "gt", "device")
        .agg(
            F.count("*").alias("rows"),
            F.count(magnitude()).alias("finite"),
            F.sum(magnitude()).alias("total"),
        )
        .withColumn("hour_start", from_instant(F.col("window.start")))
        .withColumn("hour", hour_start_micros("hour_start"))
        .drop("window")
    )
    spark = on_time_readings.sparkSession
    device_keys = ["hour", "country", "gt", "device"]
    device_table = UpsertTable(
        spark, f"{settings.checkpoint}/device_hours", per_device.schema, device_keys
    )
    hourly_table = UpsertTable(
        spark, dest, _roll_up_device_hours(per_device).schema, _HOURLY_KEYS
    )

    def refresh_changed_hours(batch: DataFrame, token: str) -> None:
        with cached(batch):
            device_table.upsert(batch.sortWithinPartitions("hour"), token)
            hourly_table.upsert(
                _roll_up_device_hours(
                    device_table.read(affected_periods_filter(batch, "hour"))
                ),
                token,
            )

    return LiveTable(
        for_each_batch(per_device, refresh_changed_hours, settings, mode="update"),
        hourly_table.read,
    )


def _roll_up_device_hours(device_hours: DataFrame) -> DataFrame:
    return device_hours.groupBy(*_HOURLY_KEYS).agg(
        F.sum("rows").alias("row_count"),
        F.count("device").alias("devices"),
        F.try_divide(F.sum("total"), F.sum("finite")).alias("mean_magnitude"),
    )


def quarantine_late_messages(
    messages: DataFrame, dest: str, settings: StreamSettings
) -> LiveTable:
    """Start a stream that quarantines the raw messages that ``track_hourly_activity`` filters out."""
    decoded = decode_messages(messages, ["creation_time"], keep=messages.columns)
    return sink_table(decoded.filter(~_is_on_time()), dest, settings)


def split_by_lateness(
    messages: DataFrame, on_time_dest: str, late_dest: str, settings: StreamSettings
) -> list[LiveTable]:
    """Start a stream that routes on-time readings and raw late messages to two tables, returned in that order.

    This lets a job that needs both outputs read and parse the topic only once.
    """
    decoded = decode_messages(messages, _HOURLY_INPUT_COLUMNS, keep=messages.columns)
    branches = {
        on_time_dest: lambda batch: batch.filter(_is_on_time()).select(
            *_HOURLY_INPUT_COLUMNS
        ),
        late_dest: lambda batch: batch.filter(~_is_on_time()).select(
            *messages.columns, "creation_time"
        ),
    }
    return sink_split(
        decoded.withColumn("body", F.when(~_is_on_time(), F.col("body"))),
        branches,
        settings,
    )


def stream_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured sensor lines and return the final totals."""
    workspace = Workspace(spark, "activity_totals")
    readings = clean_sensor_lines(
        stream_dataset(spark, data_dir, "sensor_lines", spread=True)
    )
    return track_activity_totals(
        readings, workspace.path("totals"), workspace.stream("totals")
    ).finish()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured topic, quarantine late messages and return the hourly aggregates."""
    workspace = Workspace(spark, "hourly_activity")
    messages = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    on_time_table, _ = split_by_lateness(
        messages,
        workspace.path("on_time"),
        workspace.path("late"),
        workspace.stream("lateness"),
    )
    readings = stream_table(
        spark, workspace.path("on_time"), schema=on_time_table.finish().schema
    )
    return aggregate_hourly_activity(
        readings, workspace.path("hours"), workspace.stream("hourly_activity")
    ).finish()
