"""Delivery delay, late-arriving data and device clock skew analysis."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionfeed.functions.rows import all_not_null
from motionfeed.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    from_micros,
    interval_micros,
    to_micros,
)
from motionfeed.operators.joins import LookupTable
from motionfeed.operators.percentiles import exact_percentiles
from motionfeed.operators.running import with_prefix_max
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import materialize

ALLOWED_LATENESS_SECONDS = (0, 10, 60, 600, 3600, 86400)
_CLOCK_TOLERANCE = MINUTE
_MAX_DELAY = 60 * DAY
_MIN_VALID_GATEWAY_TIME = 365 * DAY


def _delay() -> Column:
    return interval_micros(F.col("arrival_time") - F.col("creation_time")).alias(
        "delay"
    )


def delay_percentiles(
    readings: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of the creation-to-arrival delay per device model, in microseconds."""
    timestamped = readings.filter(all_not_null("arrival_time", "creation_time"))
    # Wrap the model in a struct so that a null model still matches as a join key.
    delays = timestamped.select(F.struct("model").alias("key"), _delay())
    slow_counts = delays.groupBy("key").agg(
        F.count_if(F.col("delay") > MINUTE).alias("over_one_minute")
    )
    stats = exact_percentiles(delays, "key", "delay", percents).join(slow_counts, "key")
    percentile_cols = [
        F.col(f"p{percent}").alias(f"p{percent}_us") for percent in percents
    ]
    return stats.select(
        "key.model",
        F.col("total").alias("row_count"),
        *percentile_cols,
        "over_one_minute",
    )


def _device_delays(readings: DataFrame) -> DataFrame:
    """Return each device's delays, deduplicating retries of the same reading."""
    samples = (
        readings.select("device", "arrival_time", "creation_time").dropna().distinct()
    )
    return materialize(samples.select("device", _delay()), "delays")


def _build_clock_lookup(delays: DataFrame) -> LookupTable:
    median = F.col("p50")
    state = (
        F.when(median < -_CLOCK_TOLERANCE, "fast")
        .when(median > _CLOCK_TOLERANCE, "slow")
        .otherwise("ok")
    )
    clock_stats = exact_percentiles(delays, "device", "delay", [50]).select(
        "device",
        F.col("total").alias("samples"),
        median.alias("median_lag_us"),
        state.alias("clock_state"),
    )
    return LookupTable(clock_stats, ["device"], weight="samples")


def clock_skew(readings: DataFrame) -> DataFrame:
    """Classify each device's clock by median delay, and count outliers more than an hour from the median."""
    delays = _device_delays(readings)
    clock_lookup = _build_clock_lookup(delays)
    outlier_count = F.count_if(F.abs(F.col("delay") - F.col("median_lag_us")) > HOUR)
    return (
        clock_lookup.attach(delays)
        .groupBy(clock_lookup.table.columns)
        .agg(outlier_count.alias("stray_samples"))
    )


def correct_clocks(readings: DataFrame) -> DataFrame:
    """Add ``corrected_time``, the creation time aligned to the gateway clock, and ``clock_status``.

    Device clocks can jump, so readings are segmented by hour of device time, and each segment's offset is
    its minimum delay. A clock that is months off may restart, so its segments are further split into
    ten-minute arrival buckets.

    - ``ok``: the reading's delay or its segment's offset is within tolerance, so the time is unchanged.
    - ``corrected``: the time was shifted by the offset.
    - ``uncertain``: the time is unchanged, but may be wrong. A slow clock looks like a late upload, so it is
      corrected only if another recording has the same offset. No time is shifted further from its arrival.
    - ``unknown``: the device or a timestamp is null, or the gateway's own clock was unset.
    """
    delay, offset = _delay(), F.col("_offset")
    arrival_us = to_micros(F.col("arrival_time"))
    creation_us = to_micros(F.col("creation_time"))
    is_valid = all_not_null("device", "creation_time") & (
        arrival_us >= _MIN_VALID_GATEWAY_TIME
    )
    arrival_slot = F.when(
        F.abs(delay) > _MAX_DELAY, floor_to(arrival_us, 10 * MINUTE)
    ).otherwise(0)
    segment_key = F.struct(
        "device",
        floor_to(creation_us, HOUR).alias("hour"),
        arrival_slot.alias("arrival_slot"),
    )
    segmented = readings.withColumn("_stretch", F.when(is_valid, segment_key))
    segments = segmented.filter(is_valid).groupBy("_stretch")
    segments = segments.agg(F.min(delay).alias("_offset"), F.count("*").alias("_rows"))

    device_window = Window.partitionBy("_stretch.device").orderBy("_stretch")
    hour = F.col("_stretch.hour")
    is_certain = (offset < 0) | (offset > _MAX_DELAY)
    for lag in (-2, -1, 1, 2):
        is_nonadjacent = F.abs(F.lag(hour, lag).over(device_window) - hour) > HOUR
        is_certain |= is_nonadjacent & (
            F.abs(F.lag(offset, lag).over(device_window) - offset) <= _CLOCK_TOLERANCE
        )
    offset_lookup = LookupTable(
        segments.withColumn("_is_certain", is_certain), ["_stretch"], weight="_rows"
    )

    status = (
        F.when(offset.isNull(), "unknown")
        .when(F.least(F.abs(delay), F.abs(offset)) <= _CLOCK_TOLERANCE, "ok")
        .when(F.col("_is_certain") & (delay - offset < F.abs(delay)), "corrected")
        .otherwise("uncertain")
    )
    corrected_time = F.when(
        status == "corrected", from_micros(creation_us + offset)
    ).otherwise(F.col("creation_time"))
    with_offsets = offset_lookup.attach(segmented, how="left")
    return with_offsets.select(
        *readings.columns,
        corrected_time.alias("corrected_time"),
        status.alias("clock_status"),
    )


def count_late_readings(
    readings: DataFrame, allowances: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the readings that a watermark would drop, for each allowed lateness in seconds.

    The watermark tracks the maximum creation time seen before a reading arrived. Readings from clocks
    more than a minute fast are excluded, since a single one would make all other readings late.
    """
    arrival = F.col("arrival_time")
    creation = F.col("creation_time")
    valid = readings.filter(
        creation <= arrival + F.lit(timedelta(microseconds=_CLOCK_TOLERANCE))
    )
    latest = (
        valid.groupBy(arrival)
        .agg(F.max(creation).alias("newest"))
        .withColumn("position", to_micros(arrival))
    )
    watermarks = with_prefix_max(
        materialize(latest, "arrivals"), [], "position", "newest", "front"
    ).select(arrival, "front")

    # Adaptive query execution handles the join skew when a burst of readings shares an arrival time.
    lateness = valid.join(watermarks, "arrival_time").select(
        "device", (F.col("front") - creation).alias("behind")
    )
    late_cols = {seconds: f"late_{seconds}" for seconds in allowances}
    per_device = lateness.groupBy("device").agg(
        F.count("*").alias("rows"),
        *[
            F.count_if(F.col("behind") > timedelta(seconds=seconds)).alias(name)
            for seconds, name in late_cols.items()
        ],
    )
    reports = [
        F.struct(
            F.lit(seconds).cast("long").alias("allowance_seconds"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(name), F.lit(0)).alias("late_rows"),
            F.count(F.when(F.col(name) > 0, F.col("device"))).alias("late_devices"),
            F.try_divide(F.sum(name), F.sum("rows")).alias("late_share"),
        )
        for seconds, name in late_cols.items()
    ]
    return per_device.agg(F.array(reports).alias("reports")).select(F.inline("reports"))


def delivery_delay_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median, 95th and 99th percentile of each device model's delivery delay."""
    return delay_percentiles(read_dataset(spark, data_dir, "readings"))


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the devices whose clocks run more than a minute fast or slow."""
    return clock_skew(read_dataset(spark, data_dir, "readings"))


def correct_device_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings with their creation times aligned to the gateway clock."""
    return correct_clocks(read_dataset(spark, data_dir, "readings"))


def lateness_by_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stored readings each watermark threshold would have dropped."""
    return count_late_readings(read_dataset(spark, data_dir, "readings"))
