"""Jobs that process the nested readings archived by the gateways."""

from pyspark.sql import DataFrame, SparkSession

from motionfeed.operators.ordering import get_latest_versions
from motionfeed.operators.readings import encode_archive, flatten_archive
from motionfeed.schemas import READING_SCHEMA, READING_COLUMNS
from motionfeed.sinks.tables import append_table
from motionfeed.sources.datasets import read_dataset
from motionfeed.sources.tables import read_table
from motionfeed.workspace import Workspace, materialize


def backfill(archive: DataFrame, table: str, fmt: str = "parquet") -> DataFrame:
    """Append archived readings whose ids are missing from the stored table, and return the inserted rows."""
    existing_ids = (
        read_table(archive.sparkSession, table, fmt, READING_SCHEMA)
        .select("id")
        .distinct()
    )
    missing = get_latest_versions(flatten_archive(archive)).join(
        existing_ids, "id", "anti"
    )
    # Materialize first: re-evaluating the anti join after the append would return no rows.
    inserted = materialize(missing.select(*READING_COLUMNS), "backfill")
    append_table(inserted, table, fmt)
    return inserted


def backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stored table from the archive, and return the inserted rows."""
    table = Workspace(spark, "backfill").path("readings")
    append_table(read_dataset(spark, data_dir, "readings", spread=True), table)
    return backfill(read_dataset(spark, data_dir, "archived_readings"), table)


def encode_archive_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every archived reading as a message body."""
    return encode_archive(read_dataset(spark, data_dir, "archived_readings"))


def flatten_archive_exact_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every archived reading, preserving full timestamp precision."""
    return flatten_archive(
        read_dataset(spark, data_dir, "archived_readings"), exact_times=True
    )
