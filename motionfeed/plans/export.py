"""Export the readings table to the warehouse and deduplicate rows left by earlier exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionfeed.functions.rows import all_null, row_checksums
from motionfeed.operators.ordering import get_latest_versions
from motionfeed.schemas import READING_SCHEMA, READING_COLUMNS
from motionfeed.sinks.batches import for_each_batch
from motionfeed.sinks.tables import append_table
from motionfeed.sinks.versioned import VersionedTable
from motionfeed.sinks.warehouse import Warehouse, open_warehouse
from motionfeed.sources.datasets import dataset_path, read_dataset
from motionfeed.sources.tables import read_table, stream_table
from motionfeed.storage import Folder
from motionfeed.streaming.control import StreamSettings, drain
from motionfeed.workspace import Workspace, materialize


def export_table(
    spark: SparkSession, src: str, warehouse: Warehouse, fmt: str = "parquet"
) -> None:
    """Append all committed rows of the readings table to the warehouse.

    Unlike ``export_new_rows`` and ``merge_readings``, this is not idempotent: every run appends them again.
    """
    warehouse.append(read_table(spark, src, fmt, READING_SCHEMA))


def export_new_rows(
    spark: SparkSession,
    src: str,
    warehouse: Warehouse,
    settings: StreamSettings,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start an incremental export of the rows added to the readings table since the last run.

    A ``VersionedTable`` tags each load with its batch token, so retries are idempotent. An external table
    cannot track batches, but appends each one atomically. Its row count before each batch is therefore saved
    in the checkpoint, and a retry compares counts to detect whether the batch was committed. No other writer
    may modify the external table between attempts.
    """
    saved_row_counts = Folder(spark, f"{settings.checkpoint}/warehouse_sizes")

    def append_if_count_unchanged(batch: DataFrame, batch_token: str) -> None:
        row_count = str(warehouse.count())
        if saved_row_counts.remember(batch_token, row_count) == row_count:
            warehouse.append_whole(batch)

    append_once = (
        warehouse.append_once
        if isinstance(warehouse, VersionedTable)
        else append_if_count_unchanged
    )
    return for_each_batch(
        stream_table(spark, src, fmt, schema=READING_SCHEMA), append_once, settings
    )


def merge_readings(
    readings: DataFrame, warehouse: Warehouse, null_id_path: str
) -> None:
    """Upsert the latest reading for each id, replacing all warehouse rows with that id.

    Ids already stored as a single identical row are skipped. Rows with a null id cannot be
    matched, so they overwrite the table at ``null_id_path`` instead.
    """
    VersionedTable(readings.sparkSession, null_id_path, READING_SCHEMA).replace(
        readings.filter(F.col("id").isNull())
    )
    checksums = row_checksums(READING_COLUMNS)
    target_checksums = (
        warehouse.read()
        .groupBy("id")
        .agg(F.array(F.count("*"), *map(F.max, checksums)).alias("stored"))
    )
    is_unchanged = F.col("stored").eqNullSafe(F.array(F.lit(1), *checksums))
    changes = (
        get_latest_versions(readings)
        .join(target_checksums, "id", "left")
        .filter(~is_unchanged)
    )
    changes = materialize(changes.select(*READING_COLUMNS), "changes")
    if not changes.isEmpty():
        warehouse.replace_matching(changes, "id")


def deduplicate_warehouse(warehouse: Warehouse) -> DataFrame:
    """Remove duplicate and all-null rows, and return the remaining rows with their original count in ``copies``."""
    non_empty_rows = warehouse.read().filter(~all_null(*READING_COLUMNS))
    deduplicated = materialize(
        non_empty_rows.groupBy(*READING_COLUMNS).agg(F.count("*").alias("copies")),
        "repaired",
    )
    warehouse.replace(deduplicated)
    return deduplicated


def create_warehouse_copy(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> Warehouse:
    """Create a warehouse in the workspace, seeded with the ``warehouse_readings`` dataset."""
    warehouse = open_warehouse(
        spark, "readings", "parquet", {"path": workspace.path("warehouse")}
    )
    warehouse.append(read_dataset(spark, data_dir, "warehouse_readings"))
    return warehouse


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings table to a copy of the warehouse and return the result."""
    warehouse = create_warehouse_copy(spark, data_dir, Workspace(spark, "export"))
    export_table(spark, dataset_path(data_dir, "readings"), warehouse)
    return warehouse.read()


def export_new_readings(
    spark: SparkSession, data_dir: str, gained_from: str = "2025-03-17"
) -> DataFrame:
    """Export the readings to an empty warehouse in two incremental runs, split at arrival time ``gained_from``."""
    workspace = Workspace(spark, "incremental_export")
    warehouse = open_warehouse(
        spark, "readings", "parquet", {"path": workspace.path("warehouse")}
    )
    readings = read_dataset(spark, data_dir, "readings")
    is_new = F.coalesce(
        F.col("arrival_time") >= F.lit(gained_from).cast("timestamp_ntz"), F.lit(False)
    )
    for predicate in (~is_new, is_new):
        append_table(readings.filter(predicate), workspace.path("readings"))
        drain(
            export_new_rows(
                spark, workspace.path("readings"), warehouse, workspace.stream("export")
            )
        )
    return warehouse.read()


def merge_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the readings table by id into a copy of the warehouse and return the result."""
    workspace = Workspace(spark, "merge")
    warehouse = create_warehouse_copy(spark, data_dir, workspace)
    merge_readings(
        read_dataset(spark, data_dir, "readings"),
        warehouse,
        workspace.path("without_id"),
    )
    return warehouse.read()


def dedupe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and all-null rows from a copy of the warehouse and return the remaining rows."""
    return deduplicate_warehouse(
        create_warehouse_copy(spark, data_dir, Workspace(spark, "repair"))
    )
