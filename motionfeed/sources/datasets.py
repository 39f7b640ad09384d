"""Readers for the tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from motionfeed import schemas
from motionfeed.session import task_slots
from motionfeed.sources.tables import read_table, stream_table
from motionfeed.storage import Folder

TABLES = {
    "sensor_lines": schemas.LINE_SCHEMA,
    "geo_lines": schemas.LINE_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "start_positions": schemas.SUBSCRIPTION_SCHEMA,
    "readings": schemas.READING_SCHEMA,
    "warehouse_readings": schemas.READING_SCHEMA,
    "archived_readings": schemas.ARCHIVED_READING_SCHEMA,
}

_BATCH_BYTES_PER_TASK = 128 * 2**20
_MIN_SPLIT_BYTES = 4 * 2**20


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table in batch. Set ``spread`` to repartition a small table before costly per-row work like parsing."""
    path = dataset_path(data_dir, name)
    df = read_table(spark, path, schema=TABLES[name])
    return _repartition_if_small(df, path) if spread else df


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Stream a table in place, in micro-batches sized to the cluster. Event-time order is not guaranteed."""
    path = dataset_path(data_dir, name)
    df = stream_table(
        spark,
        path,
        max_bytes=task_slots(spark) * _BATCH_BYTES_PER_TASK,
        schema=TABLES[name],
    )
    return _repartition_if_small(df, path) if spread else df


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table only if it has so few input splits that most cores would be idle."""
    num_slots = task_slots(df.sparkSession)
    num_splits = Folder(df.sparkSession, path).size() // _MIN_SPLIT_BYTES + 1
    # Hash-partition on the leading columns (a position or timestamp) to avoid the sort that round-robin requires.
    return (
        df.repartition(num_slots, *df.columns[:2]) if num_splits < num_slots / 2 else df
    )
