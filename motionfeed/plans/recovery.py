"""Recover the consumer after a crash or checkpoint loss, with simulations of both failures."""

import logging
import math
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.operators.readings import decode_messages
from motionfeed.plans.consume import consume_activity
from motionfeed.schemas import MESSAGE_SCHEMA, MESSAGE_POSITION
from motionfeed.sinks.tables import sink_table
from motionfeed.sources.datasets import read_dataset
from motionfeed.sources.positions import StartPosition
from motionfeed.sources.replay import PacedTopic, open_captured_topic
from motionfeed.sources.tables import read_table
from motionfeed.sources.topics import (
    DEFAULT_MAX_EVENTS,
    Topic,
    stream_messages,
    subscribe,
)
from motionfeed.streaming.control import StreamSettings, batch_progress
from motionfeed.workspace import Workspace

log = logging.getLogger(__name__)


def position_after(df: DataFrame) -> StartPosition:
    """Return the position after each partition's last message in ``df``. Other partitions start at the beginning."""
    last_offsets = dict(df.groupBy("partition_id").max("sequence_number").collect())
    if list(last_offsets) == [None]:
        raise ValueError("the rows were stored without the positions of their messages")
    # Backfilled rows have no message position.
    last_offsets.pop(None, None)
    return StartPosition(
        by_partition={
            str(partition): offset + 1 for partition, offset in last_offsets.items()
        }
    )


def resubscribe(
    spark: SparkSession,
    topic: Topic,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_events: int | None = DEFAULT_MAX_EVENTS,
) -> DataFrame:
    """Subscribe with a new checkpoint, resuming after the last message positions stored in ``table``.

    Append the new messages to that table with ``sink_table(..., takes_over=True)``.
    """
    return subscribe(
        spark,
        topic,
        checkpoint,
        position_after(read_table(spark, table, fmt, MESSAGE_SCHEMA)),
        max_events,
    )


def recover_lost_checkpoint(
    spark: SparkSession, data_dir: str, lost_at: str = "2025-04-03"
) -> DataFrame:
    """Consume the captured topic up to ``lost_at``, then resume from the table's offsets, tagging rows with ``run_no``."""
    workspace = Workspace(spark, "lost_checkpoint")
    dest = workspace.path("readings")
    recovery_settings = workspace.stream("replacement")
    topic, max_events = open_captured_topic(spark, data_dir, workspace.path("topic"))

    def decode_with_run_no(messages: DataFrame, run_no: int) -> DataFrame:
        return decode_messages(
            messages.withColumn("run_no", F.lit(run_no)),
            keep=[*MESSAGE_POSITION, "run_no"],
        )

    cutoff = position_after(
        topic.read(spark).filter(
            F.col("enqueued_time") < F.lit(lost_at).cast("timestamp_ntz")
        )
    )
    before_cutoff = stream_messages(spark, topic, max_events=max_events).filter(
        ~cutoff.delivers()
    )
    sink_table(
        decode_with_run_no(before_cutoff, 1), dest, workspace.stream("lost")
    ).finish()
    remaining_messages = resubscribe(
        spark, topic, dest, recovery_settings.checkpoint, max_events=max_events
    )
    return sink_table(
        decode_with_run_no(remaining_messages, 2),
        dest,
        recovery_settings,
        takes_over=True,
    ).finish()


def consume_resume_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a mid-batch failure into the captured topic's consumer, restart it and return its table.

    Each reading retains its message position, so lost or duplicate messages can be detected.
    """
    workspace = Workspace(spark, "recovery_drill")
    dest = workspace.path("readings")
    settings = workspace.stream("consumer")
    captured = read_dataset(spark, data_dir, "topic_messages")
    message_count, last_position = captured.agg(
        F.count("*"), F.max(F.array("sequence_number", "partition_id"))
    ).first()
    backlog = PacedTopic(
        captured, workspace.path("topic"), max(1, math.ceil(message_count / 2))
    )
    _consume_until_failure(
        spark, backlog, last_position, dest, replace(settings, trigger=None)
    )
    return consume_activity(
        spark, backlog.topic, dest, settings, max_events=None, keep=MESSAGE_POSITION
    ).finish()


def _consume_until_failure(
    spark: SparkSession,
    backlog: PacedTopic,
    last_position: list,
    dest: str,
    settings: StreamSettings,
) -> None:
    """Fail on the last message, when earlier batches are committed and the final batch is partially written."""
    is_not_last = F.array("sequence_number", "partition_id") != F.lit(last_position)
    messages = subscribe(spark, backlog.topic, settings.checkpoint, max_events=None)
    failing_stream = messages.filter(
        F.assert_true(is_not_last, "deliberate failure of a drill").isNull()
    )
    table = sink_table(
        decode_messages(failing_stream, keep=MESSAGE_POSITION), dest, settings
    )
    try:
        with table:
            backlog.feed(table.query)
    except StreamingQueryException as exc:
        committed_batches = len(batch_progress(table.query))
        cause = str(exc).splitlines()[0]
        log.warning(
            "%s failed after %d committed batches: %s",
            settings.name,
            committed_batches,
            cause,
        )
