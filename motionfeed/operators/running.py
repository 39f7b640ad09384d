"""Distributed prefix sums and maxima that avoid processing a whole key or table in a single task.

Rows are partitioned into blocks by the high bits of an integer position. A window function runs within
each block, and the contribution of preceding blocks is computed recursively from the block totals.
Positions are unique within a key, so a block of ``b`` bits holds at most ``2**b`` rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Three levels of at most about four million rows each cover all 64-bit positions.
BLOCK_BITS = (22, 20)


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``value_col`` per key, or 0 if no rows precede.

    ``keys`` and ``order_col`` must not contain nulls.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

    return _prefix_scan(
        df, keys, order_col, value_col, output_col, F.sum, null_safe_add, block_bits
    )


def with_prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix maximum of ``value_col`` per key, or null if no rows precede.

    ``keys`` and ``order_col`` must not contain nulls.
    """
    return _prefix_scan(
        df, keys, order_col, value_col, output_col, F.max, F.greatest, block_bits
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    aggregate: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
    block_bits: Sequence[int],
) -> DataFrame:
    def aggregate_preceding(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return aggregate(value_col).over(window)

    if not block_bits:
        return df.withColumn(output_col, merge(aggregate_preceding(*keys), F.lit(None)))
    block_keys = [*keys, "_block"]
    bucketed = df.withColumn("_block", F.shiftright(order_col, block_bits[0]))
    block_totals = bucketed.groupBy(block_keys).agg(
        aggregate(value_col).alias("_total")
    )
    block_prefixes = _prefix_scan(
        block_totals.withColumnRenamed("_block", "_position"),
        keys,
        "_position",
        "_total",
        "_before",
        aggregate,
        merge,
        block_bits[1:],
    ).select(
        *keys, F.col("_position").alias("_block"), F.col("_before").alias("_carried")
    )
    joined = bucketed.join(block_prefixes, block_keys, "left")
    return joined.withColumn(
        output_col, merge(aggregate_preceding(*block_keys), F.col("_carried"))
    ).drop("_block", "_carried")
