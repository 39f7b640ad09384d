"""Enforce a retention period on the stored table by rolling up expired readings into hourly summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionfeed.functions.motion import magnitude
from motionfeed.functions.times import (
    HOUR,
    datetime_to_micros,
    floor_to,
    from_micros,
    to_micros,
)
from motionfeed.operators.joins import join_null_safe
from motionfeed.schemas import READING_SCHEMA
from motionfeed.sinks.upserts import UpsertTable
from motionfeed.sinks.versioned import VersionedTable
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import Workspace

_SUMMARY_KEYS = ("device", "hour_start", "gt")
_SUMMARY_DDL = "device string, hour_start timestamp_ntz, gt string, row_count long, finite long, total double, peak double"


def open_summaries(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, StructType.fromDDL(_SUMMARY_DDL), _SUMMARY_KEYS)


def expire_readings(
    table: VersionedTable, summaries: UpsertTable, cutoff: datetime
) -> None:
    """Replace readings that arrived before ``cutoff`` (UTC) with hourly summaries. Null arrival times never expire.

    Only files containing expired rows are rewritten. Their remaining rows are committed atomically with a
    receipt holding the aggregates of the expired rows. The receipt is then merged using its own idempotency
    token, so if a run fails between the two steps, the next run completes the merge.
    """
    _merge_receipt(table, summaries)
    is_expired = F.coalesce(
        to_micros(F.col("arrival_time")) < datetime_to_micros(cutoff), F.lit(False)
    )
    if files := table.files_with(lambda df: df.filter(is_expired)):
        readings = table.read_files(files)
        table.rewrite(
            files,
            readings.filter(~is_expired),
            receipt=aggregate_hourly(readings.filter(is_expired)),
        )
        _merge_receipt(table, summaries)


def aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Compute mergeable aggregates per device, event-time hour and activity."""
    hour_start = from_micros(floor_to(to_micros(F.col("creation_time")), HOUR)).alias(
        "hour_start"
    )
    return readings.groupBy("device", hour_start, "gt").agg(
        F.count("*").alias("row_count"),
        F.count(magnitude()).alias("finite"),
        F.sum(magnitude()).alias("total"),
        F.max(magnitude()).alias("peak"),
    )


def _merge_receipt(table: VersionedTable, summaries: UpsertTable) -> None:
    if (receipt := table.receipt()) is None:
        return
    token, expired = receipt
    existing = join_null_safe(
        summaries.read(), expired.select(*_SUMMARY_KEYS), _SUMMARY_KEYS, "semi"
    )
    sums = [F.sum(name).alias(name) for name in ("row_count", "finite", "total")]
    summaries.upsert(
        existing.unionByName(expired)
        .groupBy(*_SUMMARY_KEYS)
        .agg(*sums, F.max("peak").alias("peak")),
        token,
    )


def expire_old_readings(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[str, ...] = ("2025-03-10", "2025-03-17"),
) -> DataFrame:
    """Apply each cutoff to a copy of the stored table and report hourly metrics for expired and retained readings."""
    workspace = Workspace(spark, "retention")
    table = VersionedTable(spark, workspace.path("readings"), READING_SCHEMA)
    summaries = open_summaries(spark, workspace.path("summaries"))
    table.append(read_dataset(spark, data_dir, "readings", spread=True))
    for cutoff in cutoffs:
        expire_readings(table, summaries, datetime.fromisoformat(cutoff))
    details = aggregate_hourly(table.read()).withColumn("tier", F.lit("detail"))
    tiers = summaries.read().withColumn("tier", F.lit("summary")).unionByName(details)
    mean = F.try_divide("total", "finite").alias("mean_magnitude")
    return tiers.select(
        "tier", *_SUMMARY_KEYS, "row_count", mean, F.col("peak").alias("max_magnitude")
    )
