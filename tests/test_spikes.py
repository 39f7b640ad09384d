"""Tests for spike detection, which should avoid shuffling every sample into two time buckets."""

import statistics

import pytest
from pyspark.sql import functions as F

from motionfeed.analytics.motion import find_spikes
from motionfeed.operators.timeline import with_trailing_stats
from motionfeed.schemas import READING_SCHEMA
from motionfeed.session import session_settings
from tests.builders import at, make_df, reading
from tests.compare import assert_same_rows
from tests.shuffles import collect_shuffle_stats
from tests.test_operators import preceding_points, table


@pytest.mark.parametrize("copies", [0, 5000])
def test_shuffle_row_count_stays_close_to_distinct_sample_count(spark, capsys, copies):
    rows = [reading(seconds) for seconds in range(1800)] + [reading(5)] * copies
    shuffle_stats = collect_shuffle_stats(
        find_spikes(make_df(spark, rows, READING_SCHEMA)), capsys
    )
    assert len(shuffle_stats) <= 2
    assert max(shuffle.rows for shuffle in shuffle_stats) < 1.05 * 1800


@pytest.mark.parametrize(
    "setting",
    [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ],
)
def test_skewed_key_is_distributed_across_all_shuffle_partitions(spark, setting):
    df = table(spark, [("hot", time, 1) for time in range(1000)])
    with session_settings(spark, {setting: "7"}):
        result = with_trailing_stats(df, ["key"], "time", "value", 3, width=10)
        assert (
            len(
                {
                    row.task
                    for row in result.withColumn(
                        "task", F.spark_partition_id()
                    ).collect()
                }
            )
            == 7
        )


@pytest.mark.parametrize("width", [5, 12, 31, 48])
def test_trailing_window_spans_buckets_of_any_width(spark, width):
    points = [
        (key, time, time * time % 17)
        for key in "ab"
        for time in range(-100, 100)
        if time % 7
    ]
    expected = []
    for key, time, _ in points:
        values = [float(value) for _, value in preceding_points(points, key, time, 12)]
        stats = (
            (statistics.mean(values), statistics.pstdev(values))
            if values
            else (None, None)
        )
        expected.append((key, time, len(values), *stats))
    result = with_trailing_stats(
        table(spark, points), ["key"], "time", "value", 12, width
    )
    assert_same_rows(result.select("key", "time", "history.*"), expected)


def test_trailing_stats_keep_rows_with_null_key_time_or_value(spark):
    points = [(None, -1, 4), (None, 0, None), (None, 1, 6), ("a", None, 2)]
    result = with_trailing_stats(table(spark, points), ["key"], "time", "value", 12)
    expected = [
        (None, -1, 0, None, None),
        (None, 0, 1, 4.0, 0.0),
        (None, 1, 1, 4.0, 0.0),
        ("a", None, 1, 2.0, 0.0),
    ]
    assert_same_rows(result.select("key", "time", "history.*"), expected)


@pytest.mark.parametrize("knock", [599, 600, 609, 610])
def test_spike_at_bucket_boundary_is_detected_once_despite_duplicate_and_invalid_rows(
    spark, knock
):
    rows = [reading(seconds) for seconds in range(580, 620)] + [reading(knock, z=30.0)]
    invalid_rows = [
        {},
        reading(creation_time=None),
        reading(598.5, x=None),
        reading(598.7, y=float("nan")),
    ]
    null_device_rows = [row | {"device": None} for row in rows]
    spikes_df = find_spikes(
        make_df(spark, [*rows, *rows, *invalid_rows, *null_device_rows], READING_SCHEMA)
    )
    assert_same_rows(spikes_df, [("d1", at(knock), 30.0, 10, 9.81, 0.0)])
