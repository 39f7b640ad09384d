"""Per-device quality checks: sampling rates, lost samples and frozen sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.motion import RECORDING_GAP, is_finite
from motionfeed.functions.rows import all_of, all_not_null
from motionfeed.functions.times import SECOND, from_micros, to_micros
from motionfeed.operators.percentiles import exact_percentiles
from motionfeed.operators.timeline import find_runs, with_previous
from motionfeed.schemas import AXES
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import materialize


def sampling_rates(readings: DataFrame) -> DataFrame:
    """Compute each device's observed sampling rate from the median interval within its recordings.

    The median is robust to lost samples. ``jitter_us`` is the interquartile range of the intervals.
    """
    timestamps = (
        readings.select("device", to_micros(F.col("creation_time")).alias("time"))
        .dropna()
        .distinct()
    )
    lagged = with_previous(timestamps, ["device"], "time", [], RECORDING_GAP).filter(
        all_not_null("previous")
    )
    intervals = lagged.select(
        "device", (F.col("time") - F.col("previous.time")).alias("step")
    )
    return exact_percentiles(
        materialize(intervals, "intervals"), "device", "step", [25, 50, 75]
    ).select(
        "device",
        F.col("total").alias("intervals"),
        F.col("p50").alias("median_interval_us"),
        (F.col("p75") - F.col("p25")).alias("jitter_us"),
        (SECOND / F.col("p50")).alias("rate_hz"),
    )


def lost_samples(readings: DataFrame) -> DataFrame:
    """Count each device's lost samples from gaps in ``reading_index`` within its recordings.

    A recording ends when the index decreases or the device has no readings for over 30 seconds.
    """
    received = (
        readings.select("device", "creation_time", "reading_index").dropna().distinct()
    )
    samples = received.withColumn("time", to_micros(F.col("creation_time")))
    index = F.col("reading_index")
    previous_index = F.col("previous.reading_index")
    lost_count = F.when(index > previous_index, index - previous_index - 1).otherwise(0)
    return (
        with_previous(samples, ["device"], "time", ["reading_index"], RECORDING_GAP)
        .groupBy("device")
        .agg(
            F.count("*").alias("received"),
            F.count_if(previous_index.isNull() | (index < previous_index)).alias(
                "recordings"
            ),
            F.count_if(lost_count > 0).alias("gaps"),
            F.sum(lost_count).alias("lost"),
            F.max(lost_count).alias("longest_gap"),
        )
        .withColumn(
            "loss_rate",
            F.col("lost") / (F.col("lost").cast("double") + F.col("received")),
        )
    )


def frozen_runs(readings: DataFrame, min_samples: int = 5) -> DataFrame:
    """Find runs of at least ``min_samples`` consecutive samples in which a device reports the same x, y and z."""
    valid_readings = readings.filter(
        all_not_null("device", "creation_time")
        & all_of(is_finite(F.col(axis)) for axis in AXES)
    )
    samples = (
        valid_readings.groupBy(
            "device", to_micros(F.col("creation_time")).alias("time")
        )
        .agg(F.min(F.struct(*AXES)).alias("axes"))
        .select("device", "time", "axes.*")
    )
    return find_runs(
        samples, ["device"], "time", AXES, RECORDING_GAP, min_samples=min_samples
    ).select(
        "device",
        from_micros(F.col("first")).alias("run_start"),
        from_micros(F.col("last")).alias("run_end"),
        "samples",
        # A run may mix 0.0 and -0.0. Adding zero normalizes both to 0.0.
        *[(F.col(axis) + 0).alias(axis) for axis in AXES],
    )


def device_sampling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's sampling rate and jitter from the stored readings."""
    return sampling_rates(read_dataset(spark, data_dir, "readings"))


def lost_samples_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples missing from the stored table, per device."""
    return lost_samples(read_dataset(spark, data_dir, "readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frozen sensors in the stored table."""
    return frozen_runs(read_dataset(spark, data_dir, "readings"))
