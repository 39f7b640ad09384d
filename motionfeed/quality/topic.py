"""Topic health checks based on message sequence numbers and timestamps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionfeed.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    from_micros,
    to_micros,
)
from motionfeed.operators.readings import decode_messages
from motionfeed.operators.timeline import merge_spans
from motionfeed.sources.datasets import read_dataset

_BLOCK_BITS = 16


def sequence_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing sequence numbers in each topic partition.

    Consecutive messages are compared within blocks of sequence numbers. Only each block's first and
    last message are compared across blocks, so no task sorts a whole partition.
    """
    message = F.struct("sequence_number", "enqueued_time")
    block = F.shiftright("sequence_number", _BLOCK_BITS)
    gap_size = F.col("next.sequence_number") - F.col("sequence_number") - 1
    is_boundary = F.col("next").isNull() | F.col("opens")
    in_block = Window.partitionBy("partition_id", block).orderBy("sequence_number")
    # Gaps within a block stay partitioned by block, since there can be any number of them.
    across_blocks = Window.partitionBy(
        "partition_id", F.when(~is_boundary, block)
    ).orderBy("sequence_number")
    return (
        messages.withColumns(
            {
                "next": F.lead(message).over(in_block),
                "opens": F.row_number().over(in_block) == 1,
            }
        )
        .filter(is_boundary | (gap_size > 0))
        .withColumn("next", F.coalesce("next", F.lead(message).over(across_blocks)))
        .filter(gap_size > 0)
        .select(
            "partition_id",
            (F.col("sequence_number") + 1).alias("first_missing"),
            (F.col("next.sequence_number") - 1).alias("last_missing"),
            gap_size.alias("missing_messages"),
            F.col("enqueued_time").alias("enqueued_before"),
            F.col("next.enqueued_time").alias("enqueued_after"),
        )
    )


def hourly_throughput(messages: DataFrame) -> DataFrame:
    """Compute each partition's hourly volume, peak messages per second and share of the hour's messages."""
    per_second = messages.groupBy(
        "partition_id", F.window("enqueued_time", "1 second")["start"].alias("second")
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("body_bytes"),
    )
    hourly = per_second.groupBy(
        "partition_id", F.window("second", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.sum("messages").alias("messages"),
        F.sum("body_bytes").alias("body_bytes"),
        F.max("messages").alias("peak_per_second"),
    )
    return hourly.withColumn(
        "hour_share",
        F.col("messages") / F.sum("messages").over(Window.partitionBy("hour_start")),
    )


def find_outages(
    messages: DataFrame, min_gap: int = 5 * MINUTE, expected_delay: int = MINUTE
) -> DataFrame:
    """Find periods in which the broker enqueued nothing while gateways had pending readings.

    To exclude idle periods, a gap longer than ``min_gap`` is an outage only if it delayed a message
    that reached its gateway during the gap, at least ``expected_delay`` before the gap ended.
    ``cleared_at`` is when the last delayed message was enqueued. Durations are in microseconds.
    """
    enqueued_us = to_micros(F.col("enqueued_time"))
    buckets = messages.groupBy(floor_to(enqueued_us, min_gap))
    spans = buckets.agg(
        F.min(enqueued_us).alias("first"), F.max(enqueued_us).alias("last")
    )
    gap_start = F.col("last")
    gap_end = F.col("next_first")
    arrival_us = to_micros(F.col("arrival_time"))
    # Use the hour as the join key so each message is compared only with the few gaps overlapping its hour.
    gaps = merge_spans(spans, [], [], min_gap, {}, width=DAY).select(
        gap_start,
        gap_end,
        F.explode(F.sequence(floor_to(gap_start, HOUR), gap_end, F.lit(HOUR))).alias(
            "hour"
        ),
    )
    delayed_messages = (
        decode_messages(messages, ["arrival_time", "device"], keep=["enqueued_time"])
        .filter(enqueued_us - arrival_us >= expected_delay)
        .withColumn("hour", floor_to(arrival_us, HOUR))
    )
    return (
        delayed_messages.join(gaps, "hour")
        .filter(
            arrival_us.between(gap_start, gap_end - expected_delay)
            & (enqueued_us >= gap_end)
        )
        .groupBy(
            from_micros(gap_start).alias("outage_start"),
            from_micros(gap_end).alias("outage_end"),
        )
        .agg(
            F.count("*").alias("held_messages"),
            F.count_distinct("device").alias("held_devices"),
            F.max("enqueued_time").alias("cleared_at"),
        )
    )


def topic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in the captured topic and count the messages that each one delayed."""
    return find_outages(read_dataset(spark, data_dir, "topic_messages"))


def topic_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages that are missing from the captured topic."""
    return sequence_gaps(read_dataset(spark, data_dir, "topic_messages"))


def topic_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the captured topic's hourly throughput, for sizing rate limits."""
    return hourly_throughput(read_dataset(spark, data_dir, "topic_messages"))
