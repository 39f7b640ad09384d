"""Per-device motion time series: windowed features, one-second resampling and spike detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionfeed.functions.motion import magnitude, snap_to_zero
from motionfeed.functions.rows import all_not_null
from motionfeed.functions.times import SECOND, floor_to, from_micros, to_micros
from motionfeed.operators.timeline import with_previous, with_trailing_stats
from motionfeed.schemas import AXES
from motionfeed.sources.datasets import read_dataset

# Input, key and feature columns for motion windows.
SAMPLE_COLUMNS = ("device", "creation_time", "gt", *AXES)
WINDOW_KEY = ("device", "window_start")
SIGNALS = (*AXES, "magnitude")
WINDOW_STATISTICS = tuple(
    f"{statistic}_{signal}" for statistic in ("mean", "std") for signal in SIGNALS
)

WINDOW_LENGTH = "5 seconds"
MIN_WINDOW_SAMPLES = 8


def filter_motion_samples(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a device, a creation time and a finite magnitude."""
    return readings.filter(
        all_not_null("device", "creation_time") & magnitude().isNotNull()
    )


def window_start() -> Column:
    return F.window("creation_time", WINDOW_LENGTH)["start"].alias("window_start")


def motion_windows(readings: DataFrame) -> DataFrame:
    """Aggregate each device's readings into five-second windows, keeping those with at least eight distinct readings.

    Returns each window's most frequent label and the mean and standard deviation of each axis and the magnitude.
    """
    deduped_samples = (
        filter_motion_samples(readings)
        .select(*SAMPLE_COLUMNS)
        .distinct()
        .withColumn("magnitude", magnitude())
    )
    # Aggregate by label and then pool the results, because a mode aggregate would not use whole-stage codegen.
    label_stats = deduped_samples.groupBy("device", window_start(), "gt").agg(
        F.count("*").alias("samples"),
        *[
            F.struct(F.avg(signal).alias("mean"), F.var_pop(signal).alias("var")).alias(
                signal
            )
            for signal in SIGNALS
        ],
    )
    sample_count = F.col("samples")
    key_window = Window.partitionBy(*WINDOW_KEY)
    pooled_means = {
        f"mean_{signal}": F.sum(sample_count * F.col(signal)["mean"]).over(key_window)
        / F.sum(sample_count).over(key_window)
        for signal in SIGNALS
    }

    def compute_pooled_std(signal: str) -> Column:
        mean_diff = F.col(signal)["mean"] - F.col(f"mean_{signal}")
        return F.sqrt(
            F.sum(sample_count * (F.col(signal)["var"] + mean_diff * mean_diff))
            / F.sum(sample_count)
        )

    return (
        label_stats.withColumns(pooled_means)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum(sample_count).alias("samples"),
            F.min(F.when(all_not_null("gt"), F.struct(-sample_count, "gt")))[
                "gt"
            ].alias("gt"),
            *[snap_to_zero(F.max(name)).alias(name) for name in pooled_means],
            *[
                snap_to_zero(compute_pooled_std(signal)).alias(f"std_{signal}")
                for signal in SIGNALS
            ],
        )
        .filter(sample_count >= MIN_WINDOW_SAMPLES)
    )


def resample(readings: DataFrame, max_gap_seconds: int = 10) -> DataFrame:
    """Compute each device's mean magnitude per second, linearly interpolating across short gaps.

    Interpolated rows have ``samples`` set to 0. Gaps longer than ``max_gap_seconds`` are not filled.
    """
    deduped_samples = (
        filter_motion_samples(readings)
        .select("device", "creation_time", *AXES)
        .distinct()
    )
    per_second_stats = deduped_samples.groupBy(
        "device", floor_to(to_micros(F.col("creation_time")), SECOND).alias("time")
    ).agg(F.count("*").alias("samples"), F.avg(magnitude()).alias("magnitude"))
    time = F.col("time")
    value = F.col("magnitude")
    second = F.col("second")
    previous = F.col("previous")
    time_grid = F.sequence(
        F.coalesce(previous["time"] + SECOND, time), time, F.lit(SECOND)
    )
    elapsed_fraction = (second - previous["time"]) / (time - previous["time"])
    interpolated = (
        previous["magnitude"] + (value - previous["magnitude"]) * elapsed_fraction
    )
    return (
        with_previous(
            per_second_stats,
            ["device"],
            "time",
            ["magnitude"],
            max_gap_seconds * SECOND,
        )
        .withColumn("second", F.explode(time_grid))
        .select(
            "device",
            from_micros(second).alias("second_start"),
            F.when(second == time, F.col("samples")).otherwise(0).alias("samples"),
            F.when(second == time, value).otherwise(interpolated).alias("magnitude"),
        )
    )


def find_spikes(
    readings: DataFrame,
    lookback_seconds: int = 10,
    min_samples: int = 10,
    z_threshold: float = 5,
    min_deviation: float = 5,
) -> DataFrame:
    """Find readings whose magnitude is an outlier relative to the device's trailing mean.

    A spike differs from the mean by more than both ``z_threshold`` standard deviations and ``min_deviation`` m/s^2.
    """
    grouped_samples = filter_motion_samples(readings).groupBy(
        "device", to_micros(F.col("creation_time")).alias("time")
    )
    samples = grouped_samples.agg(F.max(magnitude()).alias("magnitude"))
    trailing_stats = F.col("history")
    deviation = F.abs(F.col("magnitude") - trailing_stats["mean"])
    return (
        with_trailing_stats(
            samples, ["device"], "time", "magnitude", lookback_seconds * SECOND
        )
        .filter(
            (trailing_stats["samples"] >= min_samples)
            & (deviation > z_threshold * trailing_stats["std"])
            & (deviation > min_deviation)
        )
        .select(
            "device",
            from_micros(F.col("time")).alias("creation_time"),
            "magnitude",
            trailing_stats["samples"].alias("history_samples"),
            snap_to_zero(trailing_stats["mean"]).alias("history_mean"),
            snap_to_zero(trailing_stats["std"]).alias("history_std"),
        )
    )


def motion_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute motion features over five-second windows of the stored readings."""
    return motion_windows(read_dataset(spark, data_dir, "readings"))


def resample_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's stored readings to one-second intervals."""
    return resample(read_dataset(spark, data_dir, "readings"))


def motion_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect acceleration spikes in the stored readings."""
    return find_spikes(read_dataset(spark, data_dir, "readings"))
