"""Replay captured lines and messages, unmodified, as input for streaming jobs."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionfeed.operators.running import with_prefix_sum
from motionfeed.session import task_slots
from motionfeed.sources.datasets import dataset_path, read_dataset
from motionfeed.sources.topics import DEFAULT_MAX_EVENTS, FolderTopic
from motionfeed.storage import Folder

# Each micro-batch is split into one file per task, subject to these bounds on messages per file.
_MIN_SEGMENT_MESSAGES = 2_000
_MAX_SEGMENT_MESSAGES = 1_000_000


def land_lines(lines_df: DataFrame, landing_dir: str) -> str:
    """Append ``line_text`` values to the landing directory as new JSON Lines files and return its path."""
    lines_df.select("line_text").write.mode("append").text(landing_dir)
    return landing_dir


def land_dataset(
    spark: SparkSession, data_dir: str, name: str, landing_dir: str
) -> str:
    """Write all lines of a captured table to the landing directory."""
    return land_lines(read_dataset(spark, data_dir, name, spread=True), landing_dir)


def backlog_batch_size(spark: SparkSession, message_count: int) -> int:
    """Return a message limit sized to process a backlog in two micro-batches, or more if it is large."""
    num_slots = task_slots(spark)
    messages_per_task = min(
        math.ceil(message_count / (2 * num_slots)), _MAX_SEGMENT_MESSAGES
    )
    return max(DEFAULT_MAX_EVENTS, messages_per_task * num_slots)


def segment_size(spark: SparkSession, max_events: int) -> int:
    """Return the number of messages per file that lets a micro-batch of ``max_events`` be read in parallel."""
    num_files = max(1, min(task_slots(spark), max_events // _MIN_SEGMENT_MESSAGES))
    return min(max_events // num_files, _MAX_SEGMENT_MESSAGES)


def open_captured_topic(
    spark: SparkSession, data_dir: str, scratch_dir: str, max_events: int | None = None
) -> tuple[FolderTopic, int]:
    """Return a topic of the captured messages and a per-batch message limit, sized to the backlog by default.

    The capture is read in place unless a file exceeds the limit, in which case it is rewritten as smaller files.
    """
    captured_topic = FolderTopic(dataset_path(data_dir, "topic_messages"))
    total_messages, max_per_file = captured_topic.sizes(spark)
    max_events = max_events or backlog_batch_size(spark, total_messages)
    if max_per_file <= max_events:
        return (
            FolderTopic(captured_topic.path, max(max_per_file, 1), measured=True),
            max_events,
        )
    topic = FolderTopic(scratch_dir, segment_size(spark, max_events), measured=True)
    captured_topic.read(spark).write.option(
        "maxRecordsPerFile", topic.segment_messages
    ).parquet(scratch_dir)
    return topic, max_events


class PacedTopic:
    """A backlog staged in directories of at most ``max_events`` messages, published to ``topic`` one at a time.

    File sources do not guarantee ordering, so this is needed to preserve message order within each partition.
    """

    def __init__(self, messages: DataFrame, path: str, max_events: int):
        self._waiting, self._released = (
            Folder(messages.sparkSession, f"{path}/{name}")
            for name in ("waiting", "out")
        )
        self._released.create()
        self.topic = FolderTopic(self._released.path, segment_messages=None)
        counts_df = messages.groupBy("sequence_number").count()
        prefix_sums_df = with_prefix_sum(
            counts_df, [], "sequence_number", "count", "earlier"
        )
        row_num = F.col("earlier") + F.row_number().over(
            Window.partitionBy("sequence_number").orderBy("partition_id")
        )
        batch_id = F.lpad(
            F.floor((row_num - 1) / max_events).cast("string"), 19, "0"
        ).alias("turn")
        batched_df = messages.join(prefix_sums_df, "sequence_number").select(
            *messages.columns, batch_id
        )
        batched_df.write.partitionBy("turn").parquet(self._waiting.path)

    def feed(self, query: StreamingQuery) -> None:
        """Publish each staged directory with a single rename and wait for it to be processed as one micro-batch."""
        for batch_dir in self._waiting.names("turn=*"):
            self._released.move_in(self._waiting.child(batch_dir), batch_dir)
            # Wait twice: the first call may return based on a file listing taken just before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
