"""Device calibration against gravity, the only acceleration that a device at rest should measure.

Outliers are removed by sigma clipping: each pass drops magnitudes that are more than three
standard deviations from the mean of the remaining samples.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.motion import GRAVITY, magnitude, snap_to_zero
from motionfeed.operators.joins import LookupTable
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import materialize

RESTING_ACTIVITIES = ("sitting", "standing")
MAX_PASSES = 10
MAX_SAMPLES_IN_ROW = 200_000


def rest_baselines(
    readings: DataFrame, max_samples_in_row: int = MAX_SAMPLES_IN_ROW
) -> DataFrame:
    """Compute each device's sigma-clipped mean and standard deviation at rest, and its ``gain`` relative to gravity.

    Devices with at most ``max_samples_in_row`` resting readings are clipped in an array column after a
    single shuffle. Readings for higher-volume devices stay distributed and require one scan per pass.
    """
    resting_samples = (
        readings.filter(F.col("gt").isin(*RESTING_ACTIVITIES))
        .select("device", magnitude().alias("magnitude"))
        .dropna()
    )
    sample_counts = LookupTable(
        resting_samples.groupBy("device").agg(F.count("*").alias("samples")),
        ["device"],
        weight="samples",
    )
    samples_with_counts = sample_counts.attach(resting_samples)
    is_high_volume = F.col("samples") > max_samples_in_row
    clipped_stats = _sigma_clip_in_arrays(samples_with_counts.filter(~is_high_volume))
    if not sample_counts.table.filter(is_high_volume).isEmpty():
        clipped_stats = clipped_stats.unionByName(
            _sigma_clip_by_scans(
                samples_with_counts.filter(is_high_volume).drop("samples")
            )
        )
    return clipped_stats.select(
        "device",
        "samples",
        "kept",
        F.col("passes").alias("rounds"),
        snap_to_zero(F.col("mean")).alias("rest_mean"),
        snap_to_zero(F.col("std")).alias("rest_std"),
        (F.col("mean") / GRAVITY).alias("gain"),
    )


def _clipping_threshold(std: Column) -> Column:
    """Return the maximum allowed distance from the mean. The tolerance avoids clipping zero-variance sensors."""
    return 3 * std + 0.001


def _sigma_clip_in_arrays(resting_samples: DataFrame) -> DataFrame:
    """Collect each device's magnitudes into an array and sigma-clip it until convergence or ``MAX_PASSES``."""

    def clip_once(state: Column, _: Column) -> Column:
        values = state["values"]
        inliers = _with_moments(
            values,
            lambda mean, std: F.filter(
                values, lambda v: F.abs(v - mean) <= _clipping_threshold(std)
            ),
        )
        next_state = _clipping_state(inliers, F.size(values), state["tried"] + 1)
        return F.when(F.size(values) == state["size_before"], state).otherwise(
            next_state
        )

    initial_state = _clipping_state(F.collect_list("magnitude"), F.lit(0), F.lit(0))
    device_states = resting_samples.groupBy("device", "samples").agg(
        initial_state.alias("state")
    )
    final_state = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_PASSES)), F.col("state"), clip_once
    )
    inlier_count = F.size("values")
    return device_states.select(
        "device", "samples", F.inline(F.array(final_state))
    ).select(
        "device",
        "samples",
        inlier_count.cast("long").alias("kept"),
        (F.col("tried") - (inlier_count == F.col("size_before")).cast("int")).alias(
            "passes"
        ),
        _with_moments(F.col("values"), lambda mean, std: mean).alias("mean"),
        _with_moments(F.col("values"), lambda mean, std: std).alias("std"),
    )


def _clipping_state(
    values: Column, previous_size: Column, attempted_passes: Column
) -> Column:
    return F.struct(
        values.alias("values"),
        previous_size.alias("size_before"),
        attempted_passes.alias("tried"),
    )


def _with_moments(values: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func`` to an array's mean and standard deviation, binding each so that it is evaluated only once."""

    def with_average(
        term: Callable[[Column], Column], callback: Callable[[Column], Column]
    ) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + term(value))
        return F.transform(F.array(total / F.size(values)), callback)[0]

    def with_variance(mean: Column) -> Column:
        return with_average(
            lambda value: (value - mean) ** 2,
            lambda variance: func(mean, F.sqrt(variance)),
        )

    return with_average(lambda value: value, with_variance)


def _sigma_clip_by_scans(resting_samples: DataFrame) -> DataFrame:
    """Sigma-clip each device's magnitudes using one distributed scan per pass.

    Inliers lie in an interval that narrows with each pass, so the state tracks its bounds instead of the values.
    """
    resting_samples = materialize(resting_samples, "resting")
    agg_exprs = [
        F.count("*").alias("kept"),
        F.avg("magnitude").alias("mean"),
        F.stddev_pop("magnitude").alias("std"),
    ]
    mean = F.col("mean")
    threshold = _clipping_threshold(F.col("std"))
    inlier_count = F.col("kept")
    initial_columns = {
        "samples": inlier_count,
        "passes": F.lit(0),
        "low": F.lit(0.0),
        "high": F.lit(float("inf")),
    }
    state = LookupTable(
        resting_samples.groupBy("device").agg(*agg_exprs).withColumns(initial_columns),
        ["device"],
        weight="samples",
    )

    states = [state.table]
    while len(states) <= MAX_PASSES and not state.is_empty():
        clipped_stats = (
            state.attach(resting_samples)
            .withColumns(
                {
                    "low": F.greatest("low", mean - threshold),
                    "high": F.least("high", mean + threshold),
                }
            )
            .filter(F.col("magnitude").between(F.col("low"), F.col("high")))
            .groupBy("device", "samples", "low", "high", inlier_count.alias("before"))
            .agg(*agg_exprs, F.lit(len(states)).alias("passes"))
        )
        state = LookupTable(
            clipped_stats.filter(inlier_count < F.col("before")).drop("before"),
            ["device"],
            weight="samples",
        )
        states.append(state.table)
    latest_state = F.max(F.struct("passes", "samples", "kept", "mean", "std")).alias(
        "last"
    )
    return (
        reduce(DataFrame.unionByName, states)
        .groupBy("device")
        .agg(latest_state)
        .select("device", "last.*")
    )


def robust_device_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate every device from its stored sitting and standing readings."""
    return rest_baselines(read_dataset(spark, data_dir, "readings"))
