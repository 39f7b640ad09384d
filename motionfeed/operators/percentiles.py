"""Exact percentiles of integers, without sorting or collecting a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionfeed.operators.joins import LookupTable

_BIN_BITS = 16


def exact_percentiles(
    rows: DataFrame, key: str, value: str, percents: Sequence[int]
) -> DataFrame:
    """Return per ``key`` its ``total`` n, and as ``p50`` and so on the values at ceil(percent * n / 100).

    Keys and values must not be null. A first pass counts the rows in bins of 65,536 values, and
    those in wide bins of 65,536 bins, which locates the bin that holds each percentile. A second
    pass counts single values in just these bins. Only counts are shuffled.
    """
    parent = F.shiftright("_bin", _BIN_BITS)
    # Known not to be null, the value gets no inferred filters, which would make each use a new scan.
    values = rows.select(key, F.coalesce(value, F.lit(0)).alias("_bin")).withColumn(
        "_parent", parent
    )
    bins = (
        values.groupBy(key, F.col("_parent").alias("_bin"))
        .count()
        .withColumn("_parent", parent)
    )
    wide_bins = (
        bins.groupBy(key, F.col("_parent").alias("_bin"))
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.sum("count").over(Window.partitionBy(key)))
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("_rank", F.expr("(percent * total + 99) div 100"))
    )
    located = _find_rank_bins(
        bins.join(_find_rank_bins(wide_bins, key), [key, "_parent"]), key
    )
    candidates = LookupTable(located, [key, "_parent"], weight="_rows").attach(values)
    found = _find_rank_bins(
        candidates.groupBy(key, "total", "percent", "_rank", "_bin").count(), key
    )
    columns = [
        F.max(F.when(F.col("percent") == p, F.col("_parent"))).alias(f"p{p}")
        for p in percents
    ]
    return found.groupBy(key, "total").agg(*columns)


def _find_rank_bins(bins: DataFrame, key: str) -> DataFrame:
    """Keep the bin that each rank falls into, with the rank counted from that bin's start."""
    in_order = (
        Window.partitionBy(key, "percent")
        .orderBy("_bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    below = F.sum("count").over(in_order) - F.col("count")
    return (
        bins.withColumn("_rank", F.col("_rank") - below)
        .filter(F.col("_rank").between(1, F.col("count")))
        .select(
            key,
            "total",
            "percent",
            "_rank",
            F.col("_bin").alias("_parent"),
            F.col("count").alias("_rows"),
        )
    )
