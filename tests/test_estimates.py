"""Tests for sketch accuracy against exact results, and for edge cases in the batch analyses."""

import math

import pytest
from pyspark.sql import functions as F
from motionfeed.analytics.sketches import (
    active_devices,
    approx_daily_distincts,
    approx_magnitude_quantiles,
    approx_weekly_active_devices,
    update_device_sketches,
)
from motionfeed.expected import load_expected_sql
from motionfeed.quality.json_fields import infer_fields
from motionfeed.schemas import READING_SCHEMA
from tests.builders import make_df, reading
from tests.compare import assert_same_rows, run_sql
from tests.odd_rows import DAY


def close_to(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_daily_distinct_counts(spark, folder):
    exact_sql = load_expected_sql("daily_distincts")
    expected = {
        row[:2]: (row[2], *map(close_to, row[3:])) for row in run_sql(exact_sql, folder)
    }
    assert {
        row[:2]: row[2:] for row in approx_daily_distincts(spark, folder).collect()
    } == expected


def test_weekly_active_devices(spark, folder):
    expected = {
        day: tuple(map(close_to, counts))
        for day, *counts in run_sql(load_expected_sql("active_devices"), folder)
    }
    assert {
        row[0]: row[1:] for row in approx_weekly_active_devices(spark, folder).collect()
    } == expected


def test_sketches_update_incrementally_with_bounded_size(spark, tmp_path):
    def make_readings(first_device, day):
        devices = F.explode(
            F.sequence(F.lit(first_device), F.lit(first_device + 49_999))
        )
        return make_df(spark, [reading(day * DAY)], READING_SCHEMA).withColumn(
            "device", devices
        )

    for batch in (
        make_readings(0, 0),
        make_readings(25_000, 0),
        make_readings(50_000, 1),
        make_readings(50_000, 1),
    ):
        sketches = update_device_sketches(batch, str(tmp_path))
    estimates = [
        row[1:] for row in active_devices(sketches).orderBy("arrival_date").collect()
    ]
    assert estimates == [
        (close_to(75_000), close_to(75_000)),
        (close_to(50_000), close_to(100_000)),
    ]
    assert all(len(row.devices) < 20_000 for row in sketches.collect())


def test_infers_nested_fields_at_any_depth(spark):
    texts = [
        '{"a":{"b":{"c":1},"mixed":{"hidden":{"deeper":1}}}}',
        '{"a":{"b":{"c":0.5},"mixed":1},"n":null}',
        '{"a":null}',
    ]
    fields = infer_fields(
        make_df(spark, [{"text": text} for text in texts], "text string"), "text"
    )
    expected = [
        ("a", "struct", 2),
        ("a.b", "struct", 2),
        ("a.b.c", "double", 2),
        ("a.mixed", "string", 2),
    ]
    assert_same_rows(fields, [*expected, ("n", "string", 0)])
