"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from motionfeed.analytics.activity import activity_bouts
from motionfeed.analytics.places import locate_file_readings
from motionfeed.operators.joins import join_per_key
from motionfeed.operators.ordering import get_latest_versions
from motionfeed.operators.readings import decode_messages
from motionfeed.plans.browse import preview_latest_readings, sorted_sensor_readings
from motionfeed.quality.timing import count_late_readings
from motionfeed.schemas import READING_SCHEMA
from motionfeed.session import session_settings
from motionfeed.sources.datasets import read_dataset
from tests.builders import at, make_df, line, message, reading, record, write_tables

# Disable automatic broadcast joins and lower the AQE thresholds so that tiny partitions can count as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10",
}


def executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_decoding_parses_each_body_once_and_does_not_shuffle(spark, odd_dir, capsys):
    readings = decode_messages(
        read_dataset(spark, odd_dir, "topic_messages"), ["device", "x"]
    )
    plan = executed_plan(readings.filter("device IS NOT NULL AND x > 0"), capsys)
    assert len(re.findall(r"from_json\(StructField\((?!_corrupt)", plan)) == 1
    assert "Exchange" not in plan
    assert "geolocation" not in plan
    assert "ReadSchema: struct<body:binary>" in plan


def test_scans_push_down_filters_and_prune_columns(spark, odd_dir, capsys):
    plan = executed_plan(activity_bouts(spark, odd_dir), capsys)
    assert (
        "PushedFilters: [IsNotNull(device), IsNotNull(creation_time), IsNotNull(gt)]"
        in plan
    )
    assert (
        "ReadSchema: struct<arrival_time:timestamp_ntz,creation_time:timestamp_ntz,device:string,gt:string>"
        in plan
    )


def test_latest_versions_applies_window_group_limit_before_shuffle(
    spark, odd_dir, capsys
):
    plan = executed_plan(
        get_latest_versions(read_dataset(spark, odd_dir, "readings")), capsys
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_preview_avoids_global_sort(spark, odd_dir, capsys):
    plan = executed_plan(preview_latest_readings(spark, odd_dir), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_join_with_aggregate_uses_skew_join_for_hot_key(spark, capsys):
    df = spark.range(1000).withColumn("key", F.shiftright("id", 20))
    with session_settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in executed_plan(
            join_per_key(df, df.groupBy("key").count(), ["key"]), capsys
        )


@pytest.mark.parametrize("job", [sorted_sensor_readings, locate_file_readings])
def test_duplicate_lines_trigger_skew_join(spark, tmp_path, capsys, job):
    lines = [
        line(line_number, {"Device": "d1", "Recorded_At": at(0).isoformat()})
        for line_number in range(1000)
    ]
    location_message = message(0, record(geolocation={"country": "A"}))
    folder = write_tables(
        tmp_path, sensor_lines=lines, topic_messages=[location_message]
    )
    with session_settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in executed_plan(job(spark, folder), capsys)


def test_late_reading_count_uses_skew_join_for_arrival_burst(spark, capsys):
    with session_settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in executed_plan(
            count_late_readings(make_df(spark, [reading()] * 1000, READING_SCHEMA)),
            capsys,
        )
