"""Distribution drift between live sensor values and stored historical readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionfeed.functions.motion import is_finite, snap_to_zero
from motionfeed.operators.readings import decode_messages
from motionfeed.schemas import AXES
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import materialize

_SOURCES = ("stored", "topic")


def compute_distribution_shift(
    stored_readings: DataFrame, topic_readings: DataFrame
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance for each device model and axis.

    Distinct values are range-partitioned evenly. Cumulative counts are computed within each partition and
    offset by the totals of the preceding partitions, so no single task sorts all values of a common model.
    """
    grouped_samples = (
        _unpivot_axes(stored_readings, "stored")
        .union(_unpivot_axes(topic_readings, "topic"))
        .groupBy("model", "axis", "value")
    )
    counts = grouped_samples.agg(
        *[F.count_if(F.col("side") == source).alias(source) for source in _SOURCES]
    )
    # Wrap the join key in a struct so that rows with a null model still match.
    counts = counts.select(F.struct("model", "axis").alias("key"), "value", *_SOURCES)
    partitioned_counts = counts.repartitionByRange("key", "value").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_counts = materialize(partitioned_counts, "values")

    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned_counts.groupBy("key", "range").agg(
        *[F.sum(source).alias(source) for source in _SOURCES]
    )
    partition_totals = partition_totals.select(
        "key",
        "range",
        *[
            F.coalesce(F.sum(source).over(preceding_window), F.lit(0)).alias(
                f"{source}_before"
            )
            for source in _SOURCES
        ],
        *[
            F.sum(source).over(key_window).alias(f"{source}_samples")
            for source in _SOURCES
        ],
    )
    cumulative_window = Window.partitionBy("key", "range").orderBy("value")
    cdfs = [
        F.try_divide(
            F.col(f"{source}_before") + F.sum(source).over(cumulative_window),
            f"{source}_samples",
        )
        for source in _SOURCES
    ]
    cdf_diffs = partitioned_counts.join(partition_totals, ["key", "range"]).withColumn(
        "gap", F.abs(cdfs[0] - cdfs[1])
    )
    distances = cdf_diffs.groupBy("key", "stored_samples", "topic_samples").agg(
        F.max("gap").alias("gap")
    )
    return distances.select(
        "key.*",
        "stored_samples",
        "topic_samples",
        snap_to_zero(F.col("gap")).alias("distance"),
    )


def _unpivot_axes(readings: DataFrame, source: str) -> DataFrame:
    axis_values = readings.unpivot("model", list(AXES), "axis", "value")
    return axis_values.filter(is_finite(F.col("value"))).withColumn(
        "side", F.lit(source)
    )


def motion_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sensor value distributions between the captured topic messages and the stored readings."""
    messages = read_dataset(spark, data_dir, "topic_messages", spread=True)
    stored_readings = read_dataset(spark, data_dir, "readings", spread=True)
    return compute_distribution_shift(
        stored_readings, decode_messages(messages, ["model", *AXES])
    )
