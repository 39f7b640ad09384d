"""Compare skew-safe operators with brute-force results, using small blocks to exercise boundary handling."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from motionfeed.operators.components import connected_components
from motionfeed.operators.joins import LookupTable, join_as_of
from motionfeed.operators.ordering import preview, sort_latest_first
from motionfeed.operators.percentiles import exact_percentiles
from motionfeed.operators.running import with_prefix_max, with_prefix_sum
from motionfeed.operators.throttle import throttle
from motionfeed.operators.timeline import find_runs, with_previous, with_trailing_stats
from motionfeed.sources.datasets import read_dataset, stream_dataset
from tests.builders import make_df
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def points():
    """Return sorted (key, time, value) tuples, unique by key and time and skewed towards one hot key."""
    rng = random.Random(1)
    key_counts = {"hot": 300, "sparse": 25, "single": 1}
    key_times = [
        (key, time)
        for key, count in key_counts.items()
        for time in rng.sample(range(-300, 300), count)
    ]
    return sorted(
        (key, time, rng.choice([1, 1, 1, 1, 1, 5])) for key, time in key_times
    )


def table(spark, points):
    rows = [dict(zip(("key", "time", "value"), point)) for point in points]
    return make_df(spark, rows, "key string, time long, value long")


def preceding_points(points, key, time, lookback=math.inf):
    return [
        (t, value) for k, t, value in points if k == key and time - lookback <= t < time
    ]


@pytest.mark.parametrize("block_bits", [(), (3,), (2, 3)])
def test_prefix_sum_and_max_match_brute_force(spark, points, block_bits):
    prefixes = [
        [value for _, value in preceding_points(points, key, time)]
        for key, time, _ in points
    ]
    sums = with_prefix_sum(
        table(spark, points), ["key"], "time", "value", "out", block_bits
    )
    maxima = with_prefix_max(
        table(spark, points), ["key"], "time", "value", "out", block_bits
    )
    assert_same_rows(
        sums, [(*point, sum(values)) for point, values in zip(points, prefixes)]
    )
    assert_same_rows(
        maxima,
        [
            (*point, max(values, default=None))
            for point, values in zip(points, prefixes)
        ],
    )


@pytest.mark.parametrize(("reach", "width"), [(3, 10), (25, 10)])
def test_with_previous_matches_brute_force(spark, points, reach, width):
    result = with_previous(
        table(spark, points), ["key"], "time", ["value"], reach, width
    )
    expected = [
        (
            key,
            time,
            *max(preceding_points(points, key, time, reach), default=(None, None)),
        )
        for key, time, _ in points
    ]
    assert_same_rows(result.select("key", "time", "previous.*"), expected)


@pytest.mark.parametrize(
    ("max_gap", "width", "min_samples"),
    [(3, 2, 1), (3, 40, 1), (None, 15, 1), (3, 15, 4)],
)
def test_find_runs_matches_brute_force(spark, points, max_gap, width, min_samples):
    runs = []
    for key, time, value in points:
        if (
            runs
            and runs[-1][:2] == [key, value]
            and time - runs[-1][3] <= (max_gap or math.inf)
        ):
            runs[-1][3:5] = time, runs[-1][4] + 1
            continue
        if runs and runs[-1][0] == key:
            runs[-1][5] = time
        runs.append([key, value, time, time, 1, None])
    result = find_runs(
        table(spark, points), ["key"], "time", ["value"], max_gap, width, min_samples
    )
    expected = [run for run in runs if run[4] >= min_samples]
    assert_same_rows(
        result.select("key", "value", "first", "last", "samples", "next_first"),
        expected,
    )


def test_trailing_stats_are_unaffected_by_outlier_outside_window(spark, points):
    points = [("hot", -301, 10**15), *points]
    expected = []
    for key, time, _ in points:
        values = [float(value) for _, value in preceding_points(points, key, time, 12)]
        moments = (
            (statistics.mean(values), statistics.pstdev(values))
            if values
            else (None, None)
        )
        expected.append((key, time, len(values), *moments))
    result = with_trailing_stats(table(spark, points), ["key"], "time", "value", 12)
    assert_same_rows(result.select("key", "time", "history.*"), expected)


@pytest.mark.parametrize(("quiet", "width"), [(7, 50), (7, 3), (0, 20)])
def test_throttle_matches_brute_force(spark, points, quiet, width):
    expected = []
    for key, time, value in points:
        if expected and expected[-1][0] == key and time - expected[-1][1] <= quiet:
            expected[-1][2] += value
        else:
            expected.append([key, time, value])
    assert_same_rows(
        throttle(table(spark, points), ["key"], "time", "value", quiet, width), expected
    )


def test_percentiles_are_exact_across_magnitudes(spark):
    rng = random.Random(2)
    groups = {
        "wide": [
            rng.randrange(-(2**bits), 2**bits)
            for bits in (2, 17, 33, 62)
            for _ in range(50)
        ],
        "tied": [7] * 99 + [8],
        "single": [-1],
    }
    rows = [{"key": key, "v": v} for key, values in groups.items() for v in values]
    percents = [1, 30, 50, 75, 99, 100]
    result = exact_percentiles(
        make_df(spark, rows, "key string, v long"), "key", "v", percents
    )
    expected = [
        (
            key,
            len(values),
            *[
                sorted(values)[math.ceil(percent * len(values) / 100) - 1]
                for percent in percents
            ],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "limits",
    [{}, {"broadcast_bytes": 0, "rows_per_task": 40}],
    ids=["broadcast", "salted"],
)
def test_lookup_joins_each_row_to_each_matching_entry_once(spark, points, limits):
    df = table(spark, points)
    entries = (
        df.groupBy("key")
        .count()
        .filter("count > 1")
        .selectExpr("*", "explode(array(1, 2)) AS entry")
    )
    lookup = LookupTable(entries, ["key"], "count", **limits)
    key_counts = Counter(key for key, _, _ in points)
    expected = [
        (*point, key_counts[point[0]], entry)
        for point in points
        if key_counts[point[0]] > 1
        for entry in (1, 2)
    ]
    assert_same_rows(lookup.attach(df), expected)


def test_as_of_join_matches_brute_force(spark, points):
    time_unit = 2**27
    right_rows = [(key, time * time_unit, time) for key, time, _ in points]
    left_rows = [
        (key, time * time_unit, 0)
        for key in ("hot", "sparse", "hot", None)
        for time in range(-310, 330, 7)
    ]
    result = join_as_of(
        table(spark, left_rows).drop("value"),
        table(spark, right_rows),
        ["key"],
        "time",
        "value",
        20 * time_unit,
    )
    expected = [
        (
            key,
            time,
            max(
                preceding_points(right_rows, key, time + 1, 20 * time_unit + 1),
                default=(None, None),
            )[1],
        )
        for key, time, _ in left_rows
    ]
    assert_same_rows(result, expected)


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        (700, 700),
        (701, None),
    ]
    result = connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"), "a", "b"
    )
    assert_same_rows(
        result,
        [(n, 0) for n in range(1, 200)] + [(n, 500) for n in (*range(501, 600), 999)],
    )


def test_sort_orders_latest_first_and_nulls_last(spark, odd, odd_dir):
    result = sort_latest_first(
        read_dataset(spark, odd_dir, "readings"), "creation_time", rank="rank"
    )
    times = [row.get("creation_time") for row in odd["readings"]]
    expected = sorted(filter(None, times), reverse=True) + [None] * times.count(None)
    assert [row.creation_time for row in result.collect()] == expected
    assert preview(result).count() == 20


def test_sort_rejects_streaming_dataframe(spark, odd_dir):
    with pytest.raises(AnalysisException, match="cannot be sorted"):
        sort_latest_first(stream_dataset(spark, odd_dir, "readings"), "creation_time")


@pytest.mark.parametrize("width", [7, 1000])
def test_throttle_distinguishes_short_and_long_bursts_at_bucket_boundaries(
    spark, width
):
    bursts = {
        0: [0, 4, 10],
        21: [21],
        32: [32, 42],
        43: [43, 53],
        63: [63],
        995: [995, 1005],
        1006: [1006],
    }
    rows = [
        {"key": "a", "time": time, "value": 1}
        for times in bursts.values()
        for time in times
    ]
    throttled = throttle(
        make_df(spark, rows, "key string, time long, value long"),
        ["key"],
        "time",
        "value",
        10,
        width,
    )
    assert_same_rows(
        throttled,
        [("a", start_time, len(times)) for start_time, times in bursts.items()],
    )
