"""Compaction and incremental reloads for tables partitioned by arrival date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from motionfeed.functions.rows import content_digest
from motionfeed.operators.joins import join_null_safe
from motionfeed.schemas import READING_SCHEMA, READING_COLUMNS
from motionfeed.sinks.versioned import VersionedTable
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import Workspace, materialize

DATE_COLUMN = "arrival_date"
DATED_READING_SCHEMA = StructType(
    [*READING_SCHEMA.fields, StructField(DATE_COLUMN, DateType())]
)
MAX_FILE_ROWS = 5_000_000


def daily_table(
    spark: SparkSession, path: str, max_file_rows: int = MAX_FILE_ROWS
) -> VersionedTable:
    """Return a handle to a readings table partitioned by UTC arrival date."""
    options = {"maxRecordsPerFile": str(max_file_rows)}
    return VersionedTable(
        spark, path, DATED_READING_SCHEMA, options=options, partition_by=[DATE_COLUMN]
    )


def _with_arrival_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn(DATE_COLUMN, F.col("arrival_time").cast("date"))


def _rebalance_by_day(readings: DataFrame) -> DataFrame:
    """Rebalance by date so that a small partition gets one write task and a large one is split as needed."""
    return readings.hint("rebalance", DATE_COLUMN)


def compact_by_day(readings: DataFrame, table: VersionedTable) -> DataFrame:
    """Overwrite a date-partitioned table with ``readings`` and return statistics for each partition.

    The write is committed only after the written rows have been verified against the source.
    """

    def verify_digests(written: DataFrame) -> None:
        digests = [
            df.agg(content_digest(READING_COLUMNS)) for df in (readings, written)
        ]
        source_digest, written_digest = digests[0].union(digests[1]).collect()
        if source_digest != written_digest:
            raise RuntimeError(
                f"the rows written for {table.path} differ from their source"
            )

    table.replace(_rebalance_by_day(_with_arrival_date(readings)), verify_digests)
    per_file_and_device = table.read().groupBy(
        DATE_COLUMN, "_metadata.file_name", "device"
    )
    return (
        per_file_and_device.agg(
            F.count("*").alias("rows"),
            F.min("arrival_time").alias("first"),
            F.max("arrival_time").alias("last"),
        )
        .groupBy(DATE_COLUMN)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("device").alias("devices"),
            F.min("first").alias("first_arrival"),
            F.max("last").alias("last_arrival"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )


def reload_changed_days(readings: DataFrame, warehouse: VersionedTable) -> DataFrame:
    """Write new or changed date partitions to the warehouse and return a load report for all dates.

    Partitions are compared by digest, so only rows in changed partitions are shuffled or written.
    """
    source = _with_arrival_date(readings)
    load_actions = materialize(
        _plan_load_actions(source, warehouse.read()), "load_actions"
    )
    # Safe to broadcast: this side has one row per date, regardless of table size.
    changed_dates = F.broadcast(
        load_actions.filter(F.col("load_action").isin("added", "replaced")).select(
            DATE_COLUMN
        )
    )
    warehouse.replace_partitions(
        _rebalance_by_day(join_null_safe(source, changed_dates, [DATE_COLUMN], "semi"))
    )
    counts_after = (
        warehouse.read().groupBy(DATE_COLUMN).agg(F.count("*").alias("rows_after"))
    )
    return join_null_safe(load_actions, counts_after, [DATE_COLUMN], "left").fillna(
        0, ["rows_before", "rows_after"]
    )


def _plan_load_actions(source: DataFrame, target: DataFrame) -> DataFrame:
    source_digests = source.groupBy(DATE_COLUMN).agg(
        content_digest(READING_COLUMNS).alias("new")
    )
    target_digests = target.groupBy(DATE_COLUMN).agg(
        content_digest(READING_COLUMNS).alias("old")
    )
    digests_by_date = source_digests.unionByName(
        target_digests, allowMissingColumns=True
    ).groupBy(DATE_COLUMN)
    load_action = (
        F.when(F.max("old").isNull(), "added")
        .when(F.max("new").isNull(), "untouched")
        .when(F.max("new") == F.max("old"), "equal")
        .otherwise("replaced")
    )
    return digests_by_date.agg(
        load_action.alias("load_action"), F.max("old.rows").alias("rows_before")
    )


def compact_readings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the readings table into arrival date partitions and return statistics for each one."""
    table = daily_table(spark, Workspace(spark, "compact").path("readings"))
    return compact_by_day(read_dataset(spark, data_dir, "readings"), table)


def reload_changed_warehouse_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a date-partitioned copy of the warehouse from the readings table and return the load report."""
    warehouse = daily_table(spark, Workspace(spark, "reload").path("warehouse"))
    warehouse.append(
        _rebalance_by_day(
            _with_arrival_date(read_dataset(spark, data_dir, "warehouse_readings"))
        )
    )
    return reload_changed_days(read_dataset(spark, data_dir, "readings"), warehouse)
