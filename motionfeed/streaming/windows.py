"""Event-time windows and sessions over each device's readings.

Readings can arrive days late and device clocks can be off by years, so by default there is no watermark:
state never expires and every reading is included, regardless of arrival order. If clocks are reliable,
set ``allowed_lateness`` to bound the state.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.analytics.motion import filter_motion_samples
from motionfeed.functions.motion import RECORDING_GAP, magnitude
from motionfeed.functions.rows import all_not_null
from motionfeed.functions.times import from_instant, from_micros
from motionfeed.operators.timeline import merge_spans
from motionfeed.sinks.upserts import sink_upserts
from motionfeed.sources.datasets import stream_dataset
from motionfeed.streaming.control import LiveTable, StreamSettings
from motionfeed.streaming.state import with_event_time
from motionfeed.workspace import Workspace


def track_sliding_motion(
    readings: DataFrame,
    dest: str,
    settings: StreamSettings,
    allowed_lateness: timedelta | None = None,
) -> LiveTable:
    """Start a stream that aggregates each device's motion magnitude over 30-second windows with a 10-second slide."""
    samples = with_event_time(
        filter_motion_samples(readings).withColumn("magnitude", magnitude()),
        allowed_lateness,
    )
    magnitude_col = F.col("magnitude")
    windows = samples.groupBy(
        "device", F.window("measured", "30 seconds", "10 seconds")
    ).agg(
        from_instant(F.col("window.start")).alias("window_start"),
        F.count("*").alias("samples"),
        F.sqrt(F.avg(magnitude_col * magnitude_col)).alias("rms_magnitude"),
        F.max(magnitude_col).alias("max_magnitude"),
    )
    return sink_upserts(
        windows.drop("window"), dest, ["device", "window_start"], settings
    )


def track_device_sessions(
    readings: DataFrame,
    dest: str,
    settings: StreamSettings,
    allowed_lateness: timedelta | None = None,
) -> LiveTable:
    """Start a stream that sessionizes each device's readings with a 30-second inactivity gap.

    State has one row per device and 30-second tumbling window, which is too short to contain a session gap.
    This distributes a high-volume device across all tasks, whereas a session window would use only one. Windows
    are merged into sessions on read, so a late reading that bridges two sessions requires no retraction.
    """
    events = with_event_time(
        readings.filter(all_not_null("device", "creation_time")), allowed_lateness
    )
    slots = events.groupBy(
        "device", F.window("measured", f"{RECORDING_GAP} microseconds").alias("slot")
    ).agg(
        F.unix_micros(F.min("measured")).alias("first"),
        F.unix_micros(F.max("measured")).alias("last"),
        F.count("*").alias("samples"),
        F.collect_set("gt").alias("labels"),
    )
    return sink_upserts(slots, dest, ["device", "slot"], settings).viewed(
        _merge_sessions
    )


def _merge_sessions(slots: DataFrame) -> DataFrame:
    def merge_labels(labels_col: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(labels_col)))

    return merge_spans(
        slots, ["device"], [], RECORDING_GAP, {"samples": F.sum, "labels": merge_labels}
    ).select(
        "device",
        from_micros(F.col("first")).alias("session_start"),
        from_micros(F.col("last")).alias("session_end"),
        "samples",
        F.size("labels").cast("long").alias("activities"),
    )


def stream_sliding_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored readings and return the final sliding-window aggregates."""
    workspace = Workspace(spark, "sliding_motion")
    readings = stream_dataset(spark, data_dir, "readings")
    return track_sliding_motion(
        readings, workspace.path("windows"), workspace.stream("sliding_motion")
    ).finish()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored readings and return the final sessions."""
    workspace = Workspace(spark, "device_sessions")
    readings = stream_dataset(spark, data_dir, "readings")
    return track_device_sessions(
        readings, workspace.path("slots"), workspace.stream("device_sessions")
    ).finish()
