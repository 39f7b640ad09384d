"""Shared helpers for stateful streaming jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionfeed.functions.times import HOUR, floor_to, to_instant, to_micros


def with_event_time(
    readings: DataFrame, allowed_lateness: timedelta | None
) -> DataFrame:
    """Add the event-time column ``measured`` from ``creation_time``, with an optional watermark.

    The watermark trails the maximum event time by ``allowed_lateness``; older state is evicted and
    older readings are dropped. If it is None, state is unbounded and no readings are dropped.
    """
    events = readings.withColumn("measured", to_instant(F.col("creation_time")))
    if allowed_lateness is None:
        return events
    return events.withWatermark(
        "measured", f"{allowed_lateness // timedelta(milliseconds=1)} milliseconds"
    )


def hour_start_micros(time_col: str) -> Column:
    """Truncate a timestamp to the hour as epoch microseconds.

    Unlike the timestamp itself, this value supports Parquet predicate pushdown.
    """
    return floor_to(to_micros(F.col(time_col)), HOUR)
