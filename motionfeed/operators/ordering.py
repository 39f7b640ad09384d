"""Sorting, ranking and deduplication of readings."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionfeed.functions.times import to_micros
from motionfeed.operators.running import with_prefix_sum
from motionfeed.schemas import READING_COLUMNS

PREVIEW_ROWS = 20
_MAX_TIME_SENTINEL = 2**63 - 1


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows. The selection is arbitrary unless ``df`` is sorted."""
    return df.limit(n)


def sort_latest_first(
    df: DataFrame, time_col: str, rank: str | None = None
) -> DataFrame:
    """Sort by ``time_col`` descending with nulls last, optionally prepending a ``rank`` column.

    Tied rows share a rank. Ranking scans ``df`` several times, so materialize expensive inputs first.
    """
    if df.isStreaming:
        raise AnalysisException(
            "a stream has no last row and cannot be sorted; sort the table that it fills"
        )
    if rank:
        df = _with_rank(df, time_col, rank)
    return df.orderBy(F.desc_nulls_last(time_col))


def _with_rank(df: DataFrame, time_col: str, rank: str) -> DataFrame:
    """Rank rows using a prefix sum of counts per timestamp, avoiding a single-partition window."""
    keyed = df.withColumn(
        "_age", F.coalesce(-to_micros(F.col(time_col)), F.lit(_MAX_TIME_SENTINEL))
    )
    prefix_counts = with_prefix_sum(
        keyed.groupBy("_age").count(), [], "_age", "count", "_later"
    )
    ranks = prefix_counts.select("_age", (F.col("_later") + 1).alias(rank))
    # AQE handles skew in this join when many rows share a timestamp.
    return keyed.join(ranks, "_age").select(rank, *df.columns)


def latest_arrival_first() -> list[Column]:
    """Return a total ordering of readings: latest arrival first, with ties broken by the other columns."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in READING_COLUMNS if name != "arrival_time"
    ]
    return [F.desc_nulls_last("arrival_time"), *tiebreakers]


def latest_version(*tiebreakers: str) -> Column:
    """Return an aggregate that selects the first reading in ``latest_arrival_first`` order, as a struct."""
    sort_keys = [
        F.col("arrival_time").isNull().alias("is_undated"),
        (-to_micros(F.col("arrival_time"))).alias("age"),
    ]
    for name in READING_COLUMNS:
        sort_keys += F.col(name).isNull().alias(f"lacks_{name}"), F.col(name)
    return F.min(F.struct(*sort_keys, *tiebreakers))


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Deduplicate by non-null ``id``, keeping the latest arrival so corrections replace earlier versions.

    Spark also applies this top-1 filter before the shuffle, so even a heavily skewed id
    shuffles only one row per input task.
    """
    window = Window.partitionBy("id").orderBy(*latest_arrival_first())
    ranked = readings.filter(F.col("id").isNotNull()).withColumn(
        "_version", F.row_number().over(window)
    )
    return ranked.filter(F.col("_version") == 1).drop("_version")
