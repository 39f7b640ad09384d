"""Profile the stored table before an export and reconcile it with the warehouse afterwards."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.motion import is_finite
from motionfeed.schemas import READING_COLUMNS
from motionfeed.sources.datasets import read_dataset

# Dates are bucketed modulo this many days, which bounds the IN list regardless of the table's date range.
_DAY_CYCLE = 4096


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute each column's null, exact distinct, top-value and non-finite counts, and its maximum byte length.

    Columns of the same type are unpivoted and counted by value together, so each is read once, no value
    is cast, and skewed values are partially aggregated before the shuffle.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in table.dtypes:
        columns_by_type[data_type].append(name)
    value_counts = reduce(
        DataFrame.unionByName,
        [
            _value_counts(table, columns, dtype)
            for dtype, columns in columns_by_type.items()
        ],
    )
    row_count = F.col("count")
    is_null = F.col("is_null")
    return value_counts.groupBy("column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.when(~is_null, row_count).otherwise(0)).alias("top_count"),
        F.max("bytes").alias("max_bytes"),
        F.sum("non_finite").alias("non_finite_count"),
    )


def _value_counts(table: DataFrame, columns: list[str], data_type: str) -> DataFrame:
    counts = (
        table.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add zero-count rows so that every column is reported even if the table is empty.
    placeholders = table.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)), F.lit(None), F.lit(0)
    )
    value, null_value = F.col("value"), F.lit(None)
    byte_length = F.octet_length(value) if data_type == "string" else null_value
    non_finite = (
        F.when(~is_finite(value), F.col("count")).otherwise(0)
        if data_type == "double"
        else null_value
    )
    return counts.union(placeholders).select(
        "column_name",
        "count",
        value.isNull().alias("is_null"),
        byte_length.cast("long").alias("bytes"),
        non_finite.cast("long").alias("non_finite"),
    )


def reconcile(table: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the ids whose rows differ between the stored table and the warehouse.

    An id is ``missing`` from the warehouse, ``extra`` in it, has ``different`` rows there, or has the same
    rows with different counts (``count_only``). Both sides are unioned and aggregated to avoid a join.

    A stored row cannot match if its arrival date is absent from the warehouse, so only its id is shuffled.
    Identifying those rows costs an extra scan of one or two columns on each side.
    """
    has_id = F.col("id").isNotNull()
    may_match = _arrival_date_filter(warehouse)
    candidates = table.filter(may_match)
    combined = candidates.withColumn("stored", F.lit(True)).unionByName(
        warehouse.withColumn("stored", F.lit(False))
    )
    table_rows = F.col("table_rows")
    warehouse_rows = F.col("warehouse_rows")
    per_row = (
        combined.filter(has_id)
        .groupBy(*READING_COLUMNS)
        .agg(
            F.count_if("stored").alias("table_rows"),
            F.count_if(~F.col("stored")).alias("warehouse_rows"),
        )
    )
    unmatched = table.filter(has_id & ~may_match).select(
        "id", F.lit(1).alias("table_rows"), F.lit(0).alias("warehouse_rows")
    )
    row_counts = per_row.select(*unmatched.columns).unionByName(unmatched)
    per_id = row_counts.groupBy("id").agg(
        F.bool_or((table_rows == 0) | (warehouse_rows == 0)).alias("one_sided"),
        F.bool_or(table_rows != warehouse_rows).alias("disagrees"),
        F.sum(table_rows).alias("table_rows"),
        F.sum(warehouse_rows).alias("warehouse_rows"),
    )
    status = (
        F.when(warehouse_rows == 0, "missing")
        .when(table_rows == 0, "extra")
        .when(F.col("one_sided"), "different")
        .otherwise("count_only")
    )
    return per_id.filter("disagrees").select(
        "id", status.alias("status"), table_rows, warehouse_rows
    )


def _arrival_date_filter(readings: DataFrame) -> Column:
    """Return a predicate matching every arrival date in ``readings``, including null. False positives are possible."""
    day_bucket = F.coalesce(
        F.pmod(F.unix_date(F.col("arrival_time").cast("date")), F.lit(_DAY_CYCLE)),
        F.lit(-1),
    )
    return day_bucket.isin(
        [row[0] for row in readings.select(day_bucket).distinct().collect()]
    )


def profile_reading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the stored table."""
    return profile_columns(read_dataset(spark, data_dir, "readings", spread=True))


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse against the stored table."""
    return reconcile(
        read_dataset(spark, data_dir, "readings"),
        read_dataset(spark, data_dir, "warehouse_readings"),
    )
