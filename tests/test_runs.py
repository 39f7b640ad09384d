"""Tests for detecting runs of identical readings within the memory footprint of a single sort."""

import re

import pytest

from motionfeed.analytics.activity import find_bouts
from motionfeed.analytics.places import location_history
from motionfeed.quality.sensors import frozen_runs
from motionfeed.schemas import READING_SCHEMA
from tests.builders import at, make_df, reading
from tests.test_query_plans import executed_plan


@pytest.mark.parametrize("job", [frozen_runs, find_bouts, location_history])
def test_window_stages_sort_once_without_aggregation(spark, capsys, job):
    readings = make_df(
        spark,
        [reading(n, x=float(n // 5), country="A") for n in range(20)],
        READING_SCHEMA,
    )
    stages = [
        stage
        for stage in executed_plan(job(readings), capsys).split("Exchange")
        if "Window" in stage
    ]
    assert [re.findall(r"\b(Sort|\w*Aggregate)\b", stage) for stage in stages] == [
        ["Sort"],
        ["Sort"],
    ]


def test_run_spanning_buckets_deduplicates_samples_and_normalizes_negative_zero(spark):
    frozen_rows = [
        reading(seconds, x=-0.0 if seconds > 700 else 0.0, y=-0.0)
        for seconds in range(580, 1240, 20)
    ]
    rows = [reading(560, x=1.0), *frozen_rows, *frozen_rows, reading(1240, x=1.0)]
    [run] = frozen_runs(make_df(spark, rows, READING_SCHEMA)).collect()
    assert (run.run_start, run.run_end, run.samples) == (at(580), at(1220), 33)
    assert (str(run.x), str(run.y)) == ("0.0", "0.0")
