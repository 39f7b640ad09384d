"""Approximate aggregations using mergeable sketches, which need one scan and shuffle a bounded summary per group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionfeed.functions.motion import magnitude
from motionfeed.functions.rows import all_not_null
from motionfeed.sinks.versioned import VersionedTable
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import Workspace

# HyperLogLog with 2**14 buckets has a standard error of 0.8% and is nearly exact at low cardinalities.
_BUCKET_BITS = 14
# The relative rank error of a quantile is at most 1 / 2000.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

_DAILY_SKETCH_SCHEMA = StructType().add("arrival_date", "date").add("devices", "binary")


def _hll_sketch(column: str) -> Column:
    # Hash the values first because HLL sketches ignore empty strings.
    return F.hll_sketch_agg(
        F.when(all_not_null(column), F.xxhash64(column)), _BUCKET_BITS
    )


def daily_distincts(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct ids, devices and users per arrival date and country."""
    columns_by_alias = {
        "approx_ids": "id",
        "approx_devices": "device",
        "approx_users": "user_name",
    }
    return readings.groupBy(
        F.col("arrival_time").cast("date").alias("arrival_date"), "country"
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.hll_sketch_estimate(_hll_sketch(column)).alias(name)
            for name, column in columns_by_alias.items()
        ],
    )


def update_device_sketches(readings: DataFrame, path: str) -> DataFrame:
    """Merge new readings into the table of daily device sketches and return the updated table.

    The merge is incremental and idempotent: earlier readings are not needed, and replaying them has no effect.
    """
    table = VersionedTable(readings.sparkSession, path, _DAILY_SKETCH_SCHEMA)
    new_sketches = (
        readings.filter(all_not_null("device", "arrival_time"))
        .groupBy(F.col("arrival_time").cast("date").alias("arrival_date"))
        .agg(_hll_sketch("device").alias("devices"))
    )
    table.replace(
        table.read()
        .union(new_sketches)
        .groupBy("arrival_date")
        .agg(F.hll_union_agg("devices").alias("devices"))
    )
    return table.read()


def active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active device counts from daily sketches."""
    arrival_date = F.col("arrival_date")
    is_same_day = F.col("seen_on") == arrival_date
    exploded_sketches = sketches.select(
        arrival_date.alias("seen_on"),
        "devices",
        F.explode(F.sequence(arrival_date, F.date_add(arrival_date, 6))).alias(
            "arrival_date"
        ),
    )
    return (
        exploded_sketches.groupBy(arrival_date)
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("devices"))).alias(
                "daily_devices"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("weekly_devices"),
        )
        .filter(all_not_null("daily_devices"))
    )


def estimate_magnitude_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th, 95th and 99th percentiles of magnitude per device model and activity."""
    magnitudes = readings.select("model", "gt", magnitude().alias("magnitude")).filter(
        all_not_null("magnitude")
    )
    quantiles = F.percentile_approx(
        "magnitude", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return magnitudes.groupBy("model", "gt").agg(
        F.count("*").alias("row_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored table's distinct reading, device and user counts per day and country."""
    return daily_distincts(read_dataset(spark, data_dir, "readings"))


def approx_weekly_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one device sketch per day and estimate active device counts from the sketches."""
    path = Workspace(spark, "active_devices").path("sketches")
    return active_devices(
        update_device_sketches(read_dataset(spark, data_dir, "readings"), path)
    )


def approx_magnitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate acceleration magnitude quantiles for the stored readings."""
    return estimate_magnitude_quantiles(read_dataset(spark, data_dir, "readings"))
