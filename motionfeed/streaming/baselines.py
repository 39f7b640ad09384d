"""Outlier alerts for streaming readings, using baselines per device model and activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.motion import magnitude
from motionfeed.operators.joins import LookupTable
from motionfeed.operators.readings import decode_messages
from motionfeed.schemas import AXES, MESSAGE_POSITION
from motionfeed.sinks.tables import sink_table
from motionfeed.sources.datasets import read_dataset, stream_dataset
from motionfeed.streaming.control import LiveTable, StreamSettings
from motionfeed.workspace import Workspace

_BASELINE_KEYS = ("model", "gt")
# Tolerance that prevents zero-variance baselines from alerting on negligible differences.
_MARGIN = 0.001


def compute_motion_baselines(
    history_df: DataFrame, min_samples: int = 30
) -> LookupTable:
    """Precompute magnitude mean and standard deviation per model and activity with at least ``min_samples`` rows."""
    baselines_df = (
        history_df.select(*_BASELINE_KEYS, magnitude().alias("magnitude"))
        .dropna()
        .groupBy(*_BASELINE_KEYS)
        .agg(
            F.count("*").alias("samples"),
            F.avg("magnitude").alias("baseline_mean"),
            F.stddev_pop("magnitude").alias("baseline_std"),
        )
    )
    return LookupTable(
        baselines_df.filter(F.col("samples") >= min_samples),
        _BASELINE_KEYS,
        weight="samples",
    )


def alert_on_outliers(
    messages_df: DataFrame,
    baselines: LookupTable,
    output_path: str,
    settings: StreamSettings,
    z_threshold: float = 4,
) -> LiveTable:
    """Start a stream that appends an alert for each reading over ``z_threshold`` standard deviations from baseline."""
    readings_df = decode_messages(
        messages_df, ["device", *_BASELINE_KEYS, *AXES], keep=MESSAGE_POSITION
    )
    enriched_df = baselines.attach(readings_df.withColumn("magnitude", magnitude()))
    is_outlier = (
        F.abs(F.col("magnitude") - F.col("baseline_mean"))
        > z_threshold * F.col("baseline_std") + _MARGIN
    )
    columns = [
        *MESSAGE_POSITION,
        "device",
        *_BASELINE_KEYS,
        "magnitude",
        "baseline_mean",
        "baseline_std",
    ]
    return sink_table(
        enriched_df.filter(is_outlier).select(columns), output_path, settings
    )


def stream_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier alerts for the captured topic, using baselines computed from the stored readings."""
    workspace = Workspace(spark, "baseline_alerts")
    baselines = compute_motion_baselines(read_dataset(spark, data_dir, "readings"))
    df = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    return alert_on_outliers(
        df, baselines, workspace.path("alerts"), workspace.stream("baseline_alerts")
    ).finish()
