"""Run named subscriptions from their start positions and compute delivery metrics for each."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.times import to_micros
from motionfeed.sinks.batches import sink_batches
from motionfeed.sources.datasets import dataset_path, read_dataset
from motionfeed.sources.positions import EARLIEST, StartPosition, start_position
from motionfeed.sources.topics import FolderTopic, Topic, stream_messages
from motionfeed.storage import Folder
from motionfeed.streaming.control import StreamSettings
from motionfeed.workspace import Workspace

# Maps each position column to sorted (inclusive lower bound, subscription name) pairs.
StartPositionIndex = dict[str | None, list[tuple[int, str]]]


def subscription_start(subscription: Row) -> StartPosition:
    """Return the start position of a ``schemas.SUBSCRIPTION_SCHEMA`` row, inclusive by default."""
    return start_position(
        offset=subscription.start_offset,
        time=subscription.enqueued_time,
        sequence_number=subscription.seq_no,
        inclusive=subscription.is_inclusive is not False,
    )


def run_subscriptions(
    spark: SparkSession,
    topic: Topic,
    start_positions: Mapping[str, StartPosition],
    dest: str,
    settings: StreamSettings,
    max_events: int | None = None,
) -> DataFrame:
    """Consume all available messages and return cumulative delivery metrics per subscription and partition.

    Subscriptions added in the same run form a group, which shares one checkpoint and reads the topic
    once from its earliest start position. Positions are persisted, so existing subscriptions resume in
    later runs regardless of ``start_positions``.
    """
    group_metrics = []
    for group, members in _register_groups(
        Folder(spark, f"{settings.checkpoint}/groups"), start_positions
    ).items():
        position_index = _index_start_positions(members)
        min_starts = [
            StartPosition(column, entries[0][0])
            for column, entries in position_index.items()
        ]
        messages = stream_messages(
            spark,
            topic,
            min_starts[0] if len(min_starts) == 1 else EARLIEST,
            max_events,
        )
        filtered = messages.filter(
            reduce(
                operator.or_, [start.delivers() for start in min_starts], F.lit(False)
            )
        )
        group_settings = replace(settings, checkpoint=f"{settings.checkpoint}/{group}")
        deliveries = sink_batches(
            filtered,
            f"{dest}/{group}",
            group_settings,
            partial(_count_deliveries, position_index),
        ).finish()
        placeholders = topic.partitions(spark).withColumn(
            "subscription_name", F.explode(_array_literal(members, "string"))
        )
        group_metrics.append(
            deliveries.unionByName(placeholders, allowMissingColumns=True)
        )
    return (
        reduce(DataFrame.unionByName, group_metrics)
        .groupBy("subscription_name", "partition_id")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("body_bytes").alias("body_bytes"),
            F.min("first_sequence").alias("first_sequence"),
            F.max("last_sequence").alias("last_sequence"),
        )
        .fillna(0, ["messages", "body_bytes"])
    )


def _register_groups(
    folder: Folder, start_positions: Mapping[str, StartPosition]
) -> dict[str, dict[str, StartPosition]]:
    """Persist any unregistered subscriptions as a new group and return all groups."""
    groups = {}
    for group in folder.generations():
        groups[group] = {
            name: StartPosition(**start)
            for name, start in json.loads(folder.read_text(group)).items()
        }
    unregistered = {
        name: start
        for name, start in start_positions.items()
        if not any(name in members for members in groups.values())
    }
    if unregistered or not groups:
        group = folder.next_generation()
        folder.write_text(
            group,
            json.dumps({name: asdict(start) for name, start in unregistered.items()}),
        )
        groups[group] = unregistered
    return groups


def _index_start_positions(
    start_positions: Mapping[str, StartPosition],
) -> StartPositionIndex:
    """Build a sorted index per position column, skipping subscriptions that start above the int64 range."""
    position_index = {}
    for name, start in start_positions.items():
        if start.least < 2**63:
            position_index.setdefault(start.column, []).append(
                (max(start.least, -(2**63)), name)
            )
    return {column: sorted(entries) for column, entries in position_index.items()}


def _count_deliveries(ladders: StartPositionIndex, batch: DataFrame) -> DataFrame:
    """Aggregate messages by how many start positions they satisfy, then explode to the matching subscriptions."""
    metrics = {
        "messages": F.count("*"),
        "body_bytes": F.sum(F.octet_length("body")),
        "first_sequence": F.min("sequence_number"),
        "last_sequence": F.max("sequence_number"),
    }
    match_counts = []
    subscribers = [_array_literal([], "string")]
    for column, entries in ladders.items():
        lower_bounds, names = zip(*entries)
        position = (
            to_micros(F.col(column))
            if column == "enqueued_time"
            else F.col(column) if column else F.lit(0)
        )
        match_counts.append(
            _count_at_most(lower_bounds, position).alias(f"by_{column}")
        )
        subscribers.append(F.slice(_array_literal(names, "string"), 1, f"by_{column}"))
    aggregated = batch.groupBy("partition_id", *match_counts).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return aggregated.select(
        F.explode(F.concat(*subscribers)).alias("subscription_name"),
        "partition_id",
        *metrics,
    )


def _count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count elements <= ``value`` by binary search, so per-message cost is logarithmic in the subscription count."""

    def search_step(count: Column, step: Column) -> Column:
        return F.when(
            F.get(_array_literal(sorted_values, "long"), count + step - 1) <= value,
            count + step,
        ).otherwise(count)

    steps = [2**power for power in reversed(range(len(sorted_values).bit_length()))]
    return F.aggregate(_array_literal(steps, "int"), F.lit(0), search_step)


def _array_literal(values: Iterable, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def consume_from_start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured subscriptions on the captured topic and report their deliveries per partition."""
    subscriptions = read_dataset(spark, data_dir, "start_positions").collect()
    start_positions = {
        subscription.subscription_name: subscription_start(subscription)
        for subscription in subscriptions
    }
    workspace = Workspace(spark, "subscriptions")
    topic = FolderTopic(dataset_path(data_dir, "topic_messages"), segment_messages=None)
    return run_subscriptions(
        spark,
        topic,
        start_positions,
        workspace.path("deliveries"),
        workspace.stream("subscriptions"),
    )
