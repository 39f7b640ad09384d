"""Bounded-memory heavy hitter detection for the topic's devices, users and cities.

Each field has a Misra-Gries summary, into which the exact counts of every batch are merged as in
Agarwal et al., "Mergeable Summaries" (PODS 2012). With k counters over n messages, counts are never
overestimated and are underestimated by at most n / (k + 1), regardless of order or batch size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionfeed.functions.rows import all_not_null
from motionfeed.operators.readings import decode_messages
from motionfeed.sinks.batches import BatchTable, for_each_batch
from motionfeed.sources.datasets import stream_dataset
from motionfeed.streaming.control import LiveTable, StreamSettings
from motionfeed.workspace import Workspace

TRACKED_FIELDS = ["device", "user_name", "city"]

# The row with a null field_value holds the field's exact total message count.
_SUMMARY_SCHEMA = (
    StructType()
    .add("field_name", "string")
    .add("field_value", "string")
    .add("messages", "long")
)


def track_heavy_hitters(
    messages: DataFrame,
    dest: str,
    settings: StreamSettings,
    min_share: float = 0.01,
    num_counters: int = 499,
) -> LiveTable:
    """Start a stream that tracks values found in at least ``min_share`` of the messages where their field is set.

    There are no false negatives. Values up to 1 / (``num_counters`` + 1) below ``min_share`` may be
    reported as false positives.
    """
    max_error = 1 / (num_counters + 1)
    if max_error >= min_share:
        raise ValueError(
            f"{num_counters} counters are too few to find a share of {min_share}"
        )
    summaries = BatchTable(messages.sparkSession, dest, _SUMMARY_SCHEMA)

    def merge_batch(batch: DataFrame, token: str) -> None:
        summaries.append(
            _prune_counters(
                _to_field_counts(batch).unionByName(summaries.read_last_commit()),
                num_counters,
            ),
            token,
        )

    def select_heavy_hitters(summary: DataFrame) -> DataFrame:
        estimate = F.col("messages")
        total = F.max("messages").over(Window.partitionBy("field_name"))
        flagged = summary.withColumn(
            "is_heavy",
            all_not_null("field_value") & (estimate / total + max_error >= min_share),
        )
        return flagged.filter("is_heavy").select(
            "field_name", "field_value", estimate.alias("approx_messages")
        )

    query = for_each_batch(
        decode_messages(messages, TRACKED_FIELDS), merge_batch, settings
    )
    return LiveTable(query, summaries.read_last_commit).viewed(select_heavy_hitters)


def _to_field_counts(readings: DataFrame) -> DataFrame:
    values = readings.unpivot([], TRACKED_FIELDS, "field_name", "value").filter(
        all_not_null("value")
    )
    value_and_total_keys = F.explode(F.array("value", F.lit(None))).alias("field_value")
    return values.select("field_name", value_and_total_keys, F.lit(1).alias("messages"))


def _prune_counters(counts: DataFrame, num_counters: int) -> DataFrame:
    """Keep each field's total and its top ``num_counters`` counts, each reduced by the largest evicted count.

    Spark applies the top-k limit within each task before shuffling by field.
    """
    by_field = Window.partitionBy("field_name")
    cutoff_rank = num_counters + 2
    top_counts = (
        counts.groupBy("field_name", "field_value")
        .agg(F.sum("messages").alias("messages"))
        .withColumn(
            "place",
            F.row_number().over(
                by_field.orderBy(F.desc("messages"), F.asc_nulls_first("field_value"))
            ),
        )
        .filter(F.col("place") <= cutoff_rank)
    )
    decrement = F.max(
        F.when(F.col("place") == cutoff_rank, F.col("messages")).otherwise(0)
    ).over(by_field)
    adjusted = top_counts.withColumn(
        "messages",
        F.col("messages") - F.when(all_not_null("field_value"), decrement).otherwise(0),
    )
    return adjusted.filter(F.col("messages") > 0)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured topic and return the senders estimated to account for at least 1% of its messages."""
    workspace = Workspace(spark, "heavy_senders")
    messages = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    return track_heavy_hitters(
        messages, workspace.path("summaries"), workspace.stream("heavy_senders")
    ).finish()
