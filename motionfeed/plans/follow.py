"""Incrementally replicate a table to a downstream copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionfeed.schemas import READING_SCHEMA
from motionfeed.session import task_slots
from motionfeed.sinks.batches import sink_numbered_batches
from motionfeed.sinks.tables import append_table
from motionfeed.sources.datasets import read_dataset
from motionfeed.sources.tables import stream_table
from motionfeed.streaming.control import LiveTable, StreamSettings, batch_progress
from motionfeed.workspace import Workspace


def replicate_table(
    spark: SparkSession,
    src: str,
    dest: str,
    settings: StreamSettings,
    fmt: str = "parquet",
    max_files: int | None = 1,
    schema: StructType | None = None,
) -> LiveTable:
    """Start replicating a table's existing rows and later appends, tagging each row with its ``batch_no``."""
    return sink_numbered_batches(
        stream_table(spark, src, fmt, max_files, schema=schema), dest, settings
    )


def follow_table_appends(
    spark: SparkSession, data_dir: str, appended_from: str = "2025-03-17"
) -> DataFrame:
    """Replicate the readings table while appending the rows that arrived at or after ``appended_from``.

    The ``phase`` column is ``replay`` for rows from the initial load and ``follow`` for rows
    appended while the stream was running.
    """
    workspace = Workspace(spark, "follow")
    source_path = workspace.path("source")
    settings = workspace.stream("follower", trigger=None)
    readings = read_dataset(spark, data_dir, "readings", spread=True)
    is_new = F.coalesce(
        F.col("arrival_time") >= F.lit(appended_from).cast("timestamp_ntz"),
        F.lit(False),
    )

    append_table(readings.filter(~is_new), source_path)
    with replicate_table(
        spark,
        source_path,
        workspace.path("copy"),
        settings,
        max_files=task_slots(spark),
        schema=READING_SCHEMA,
    ) as replica:
        replica.query.processAllAvailable()
        last_replay_batch_no = max(
            (batch.batch_no for batch in batch_progress(replica.query)), default=-1
        )
        append_table(readings.filter(is_new), source_path)
    phase = F.when(F.col("batch_no") <= last_replay_batch_no, "replay").otherwise(
        "follow"
    )
    return replica.read().withColumn("phase", phase).drop("batch_no")
