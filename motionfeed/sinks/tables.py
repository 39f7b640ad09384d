"""Batch and streaming writers for path-based tables."""

from pyspark.sql import DataFrame, SparkSession

from motionfeed.sinks.batches import COMMIT_COLUMN, BatchTable, for_each_batch
from motionfeed.sources.tables import FILE_FORMATS, read_table
from motionfeed.storage import Folder
from motionfeed.streaming.control import LiveTable, StreamSettings, start_stream

# The directory in which Spark's streaming file sink logs its committed batches.
_STREAM_METADATA_DIR = "_spark_metadata"


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a table. Use ``VersionedTable`` if it must stay readable during the write."""
    df.write.format(fmt).mode("overwrite").save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append a batch to a table, creating it if needed. Tables written by ``sink_table`` get a new commit."""
    folder = Folder(df.sparkSession, path)
    if folder.has(_STREAM_METADATA_DIR):
        raise ValueError(
            f"{path} belongs to a file stream, whose readers would not see appended rows"
        )
    if folder.last_name(f"{COMMIT_COLUMN}=*"):
        BatchTable(df.sparkSession, path, df.schema, fmt).append(df)
    else:
        df.write.format(fmt).mode("append").save(path)


def sink_table(
    df: DataFrame,
    path: str,
    settings: StreamSettings,
    fmt: str = "parquet",
    takes_over: bool = False,
) -> LiveTable:
    """Append a stream to a table, exactly once. Readers see committed batches only.

    A table written from another checkpoint is rejected unless ``takes_over`` is set.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    if fmt not in FILE_FORMATS or folder.has(_STREAM_METADATA_DIR):
        return _sink_natively(df, path, settings, fmt)
    if _has_non_commit_files(folder):
        raise ValueError(
            f"{path} holds files that were not written in commits, and cannot take a stream"
        )
    table = BatchTable(spark, path, df.schema, fmt)
    if (
        not takes_over
        and table.last_number("*.*") >= 0
        and _is_new_checkpoint(spark, settings)
    ):
        raise ValueError(
            f"{path} was filled from another checkpoint, and a new one would repeat its rows"
        )
    return LiveTable(for_each_batch(df, table.append, settings), table.read)


def sink_parquet(df: DataFrame, path: str, settings: StreamSettings) -> LiveTable:
    """Append a stream to a flat folder of Parquet files. The stream must be the only writer."""
    return _sink_natively(df, path, settings, "parquet")


def _sink_natively(
    df: DataFrame, path: str, settings: StreamSettings, fmt: str
) -> LiveTable:
    spark = df.sparkSession
    if Folder(spark, path).last_name(
        f"{_STREAM_METADATA_DIR}/*"
    ) and _is_new_checkpoint(spark, settings):
        raise ValueError(
            f"{path} was filled from another checkpoint, and would skip a new one's first batches"
        )
    query = start_stream(
        df, lambda writer: writer.format(fmt).option("path", path), settings
    )
    return LiveTable(query, lambda: read_table(spark, path, fmt, df.schema))


def _is_new_checkpoint(spark: SparkSession, settings: StreamSettings) -> bool:
    return not Folder(spark, settings.checkpoint).has("offsets")


def _has_non_commit_files(folder: Folder) -> bool:
    return folder.listing("[^_.]*")[0] > folder.listing(f"{COMMIT_COLUMN}=*")[0]
