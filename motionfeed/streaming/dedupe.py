"""Streaming deduplication of readings repeated by retries or republishing."""

from pyspark.sql import DataFrame, SparkSession

from motionfeed.functions.rows import all_null
from motionfeed.operators.joins import join_null_safe
from motionfeed.operators.readings import decode_messages
from motionfeed.schemas import READING_COLUMNS
from motionfeed.sinks.batches import (
    SMALL_PAGE_OPTIONS,
    BatchTable,
    cached,
    for_each_batch,
    affected_periods_filter,
)
from motionfeed.sources.datasets import stream_dataset
from motionfeed.streaming.control import LiveTable, StreamSettings
from motionfeed.streaming.state import hour_start_micros
from motionfeed.workspace import Workspace


def store_distinct_readings(
    messages: DataFrame, dest: str, settings: StreamSettings
) -> LiveTable:
    """Start a stream that appends each distinct decoded reading in the micro-batch where it first appears.

    Duplicates can arrive arbitrarily far apart, so deduplicating in the state store would need unbounded
    state. Because duplicates share a creation time, the table stores ``creation_hour`` and each batch is
    anti-joined against only the affected hours. Duplicates within a batch are collapsed before the
    shuffle, so a retry storm does not cause skew.
    """
    readings = decode_messages(messages).withColumn(
        "creation_hour", hour_start_micros("creation_time")
    )
    table = BatchTable(
        messages.sparkSession, dest, readings.schema, options=SMALL_PAGE_OPTIONS
    )

    def append_new_readings(batch: DataFrame, token: str) -> None:
        with cached(batch):
            existing = table.read().filter(
                affected_periods_filter(batch, "creation_hour")
            )
            new_rows = join_null_safe(
                batch.filter(~all_null(*READING_COLUMNS)).distinct(),
                existing,
                batch.columns,
                "anti",
            )
            table.append(new_rows.sortWithinPartitions("creation_hour"), token)

    query = for_each_batch(readings, append_new_readings, settings)
    return LiveTable(query, lambda: table.read().drop("creation_hour"))


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured topic and return the deduplicated readings."""
    workspace = Workspace(spark, "dedupe")
    messages = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    return store_distinct_readings(
        messages, workspace.path("readings"), workspace.stream("dedupe")
    ).finish()
