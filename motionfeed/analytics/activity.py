"""Activity analytics: per-user summaries, continuous bouts and transitions between activities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionfeed.functions.motion import RECORDING_GAP, magnitude
from motionfeed.functions.rows import all_not_null
from motionfeed.functions.times import from_micros, to_micros
from motionfeed.operators.timeline import find_runs, with_previous
from motionfeed.sources.datasets import read_dataset


def summarize_activities(readings: DataFrame) -> DataFrame:
    """Aggregate readings by user and activity.

    Returns reading, device and active day counts, the share of the user's readings, and mean and max magnitude.
    """
    # Pre-aggregate by device and day to reduce the input to the two distinct counts.
    daily_device_stats = (
        readings.filter(all_not_null("user_name"))
        .groupBy(
            "user_name",
            "gt",
            "device",
            F.col("creation_time").cast("date").alias("day"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count(magnitude()).alias("measured"),
            F.sum(magnitude()).alias("total"),
            F.max(magnitude()).alias("peak"),
        )
    )
    return daily_device_stats.groupBy("user_name", "gt").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("device").alias("devices"),
        F.count_distinct("day").alias("active_days"),
        (
            F.sum("rows") / F.sum(F.sum("rows")).over(Window.partitionBy("user_name"))
        ).alias("user_share"),
        F.try_divide(F.sum("total"), F.sum("measured")).alias("mean_magnitude"),
        F.max("peak").alias("max_magnitude"),
    )


def _deduplicate_labels(readings: DataFrame) -> DataFrame:
    """Return one label per device and ``time``.

    Keeps the latest arrival so that corrections take precedence. Ties are broken by the smallest label.
    """
    arrival_time = F.col("arrival_time")
    sort_key = F.struct(
        arrival_time.isNull(), F.col("creation_time") - arrival_time, "gt"
    )
    return (
        readings.filter(all_not_null("device", "creation_time", "gt"))
        .groupBy("device", to_micros(F.col("creation_time")).alias("time"))
        .agg(F.min(sort_key)["gt"].alias("gt"))
    )


def find_bouts(readings: DataFrame) -> DataFrame:
    """Group each device's labelled readings into bouts: consecutive runs of one activity within a recording."""
    return find_runs(
        _deduplicate_labels(readings), ["device"], "time", ["gt"], RECORDING_GAP
    ).select(
        "device",
        from_micros(F.col("first")).alias("bout_start"),
        from_micros(F.col("last")).alias("bout_end"),
        "gt",
        "samples",
        (F.col("last") - F.col("first")).alias("duration_us"),
    )


def count_transitions(readings: DataFrame) -> DataFrame:
    """Count activity transitions within recordings and compute their probability given the previous activity."""
    labels = with_previous(
        _deduplicate_labels(readings), ["device"], "time", ["gt"], RECORDING_GAP
    )
    transition_counts = (
        labels.filter(F.col("previous.gt") != F.col("gt"))
        .groupBy(F.col("previous.gt").alias("from_gt"), F.col("gt").alias("to_gt"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("device").alias("devices"),
        )
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_gt"))
    return transition_counts.withColumn(
        "probability", F.col("transitions") / total_outgoing
    )


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored readings per user and activity."""
    return summarize_activities(read_dataset(spark, data_dir, "readings"))


def activity_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bouts of activity in the stored readings."""
    return find_bouts(read_dataset(spark, data_dir, "readings"))


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the activity transitions in the stored readings."""
    return count_transitions(read_dataset(spark, data_dir, "readings"))
