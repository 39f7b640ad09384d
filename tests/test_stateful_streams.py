"""Tests for stateful streaming jobs across micro-batches and restarts, with out-of-order input."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from motionfeed.expected import load_expected_sql
from motionfeed.operators.readings import clean_sensor_lines
from motionfeed.sources.tables import read_table
from motionfeed.streaming.heavy_senders import (
    TRACKED_FIELDS,
    approx_heavy_senders,
    track_heavy_hitters,
)
from motionfeed.streaming.impacts import alert_on_impacts
from motionfeed.streaming.matching import flush_unmatched_lines, match_feeds
from motionfeed.streaming.silence import alert_on_silence
from motionfeed.streaming.totals import (
    track_activity_totals,
    quarantine_late_messages,
    split_by_lateness,
)
from motionfeed.streaming.windows import track_device_sessions
from tests.builders import Feed, at, delete_last_commit, line, message, reading, record
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.odd_rows import DAY, HOUR


def track_totals_from_lines(lines, dest, settings):
    return track_activity_totals(clean_sensor_lines(lines), dest, settings)


def split_into_thirds(rows, sort_by=None):
    rows = (
        sorted(rows, key=lambda row: row[sort_by])
        if sort_by
        else random.Random(4).sample(rows, len(rows))
    )
    return [rows[i * len(rows) // 3 : (i + 1) * len(rows) // 3] for i in range(3)]


def run_with_restarts(start_job, feed, batches, settings):
    """Restart the job for each input batch, simulating a crash before the last one."""
    for rows in batches:
        if rows is batches[-1]:
            delete_last_commit(settings)
        feed.deliver(*rows)
        result = start_job().finish()
    return result


def test_messages_outside_lateness_bounds_are_quarantined(spark, tmp_path, settings):
    feed = Feed(spark, tmp_path, "topic_messages")
    delays = [-60.001, -60, 600, 600.001]
    feed.deliver(
        *[message(i, record(), delay) for i, delay in enumerate(delays)],
        message(4, None),
    )
    late_df = quarantine_late_messages(
        feed.stream, str(tmp_path / "late"), settings
    ).finish()
    assert_same_rows(late_df.select("sequence_number"), [(0,), (3,), (4,)])


def test_late_reading_merges_two_sessions(spark, tmp_path, settings):
    feed = Feed(spark, tmp_path, "readings")
    for seconds, expected in [
        ([0, 60], [(at(0), at(0)), (at(60), at(60))]),
        ([30], [(at(0), at(60))]),
    ]:
        feed.deliver(*map(reading, seconds))
        result = track_device_sessions(
            feed.stream, str(tmp_path / "out"), settings, timedelta(hours=1)
        ).finish()
        assert_same_rows(result.select("session_start", "session_end"), expected)


def test_silence_alert_is_raised_on_timeout_then_closed_then_retracted(
    spark, tmp_path, settings
):
    feed = Feed(spark, tmp_path, "topic_messages")
    steps = [
        ([message(0, record()), message(1, None, DAY)], []),
        ([message(2, None, DAY + 0.000001)], [("d1", at(0), at(DAY), None)]),
        ([message(3, record(), 30 * HOUR)], [("d1", at(0), at(DAY), at(30 * HOUR))]),
        ([message(0, record(), 15 * HOUR, partition=1)], []),
    ]
    for messages, expected in steps:
        feed.deliver(*messages)
        assert_same_rows(
            alert_on_silence(feed.stream, str(tmp_path / "out"), settings).finish(),
            expected,
        )


def test_impact_from_lagging_partition_corrects_alerts(spark, tmp_path, settings):
    feed = Feed(spark, tmp_path, "topic_messages")
    steps = [
        (0, [5, 12], [(5, 1)]),
        (0, [15, 16], [(5, 2), (16, 0)]),
        (1, [0], [(0, 1), (12, 2)]),
    ]
    for partition, seconds, expected in steps:
        feed.deliver(
            *[message(second, record(z=25), second, partition) for second in seconds]
        )
        result = alert_on_impacts(feed.stream, str(tmp_path / "out"), settings).finish()
        assert_same_rows(result.select("sequence_number", "held_back"), expected)


@pytest.mark.parametrize("ahead", ["sensor_lines", "topic_messages"])
def test_feeds_match_regardless_of_arrival_order(
    spark, odd, odd_dir, tmp_path, settings, ahead
):
    feeds = {
        name: Feed(spark, tmp_path, name) for name in ("sensor_lines", "topic_messages")
    }
    (behind,) = feeds.keys() - {ahead}

    def start_job():
        return match_feeds(
            *[feed.stream for feed in feeds.values()], str(tmp_path / "out"), settings
        )

    feeds[ahead].deliver(*odd[ahead])
    matches_df = run_with_restarts(
        start_job, feeds[behind], split_into_thirds(odd[behind]), settings
    )
    assert matches_df.filter("partition_id IS NULL").isEmpty()
    for _ in range(2):
        flush_unmatched_lines(spark, str(tmp_path / "out"), settings)
    assert_matches_sql(
        read_table(spark, str(tmp_path / "out")),
        load_expected_sql("matched_feeds"),
        odd_dir,
    )


def test_unmatched_line_is_emitted_once_topic_advances_past_match_window(
    spark, tmp_path, settings
):
    lines = Feed(spark, tmp_path, "sensor_lines")
    topic = Feed(spark, tmp_path, "topic_messages")
    lines.deliver(
        *[
            line(n, {"Recorded_At": at(0).isoformat(), "Device": "d1", "Index": n})
            for n in (0, 1)
        ]
    )
    steps = [
        (message(0, record(), 72 * HOUR), [(0, 0)]),
        (message(1, record(9), 73 * HOUR), [(0, 0), (1, None)]),
    ]
    for topic_message, expected in steps:
        topic.deliver(topic_message)
        result = match_feeds(
            lines.stream, topic.stream, str(tmp_path / "out"), settings, timedelta(0)
        ).finish()
        assert_same_rows(result.select("line_no", "sequence_number"), expected)


def test_no_silence_alert_for_exact_one_day_gap_at_microsecond_precision(
    spark, tmp_path, settings
):
    feed = Feed(spark, tmp_path, "topic_messages")
    feed.deliver(message(0, record(), 0.0005), message(1, None, DAY + 0.0005))
    assert (
        alert_on_silence(feed.stream, str(tmp_path / "out"), settings)
        .finish()
        .isEmpty()
    )


def assert_heavy_hitters(report, field, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        row.field_value: row.approx_messages
        for row in report
        if row.field_name == field
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.005 * total
        assert 0 <= exact_counts[value] - estimate <= 0.005 * total


def test_heavy_senders_in_sample_topic_are_within_error_bounds(spark, data_dir):
    report = approx_heavy_senders(spark, data_dir).collect()
    for field in TRACKED_FIELDS:
        values = run_sql(
            f"SELECT {field} FROM ({load_expected_sql('consumed_readings')})", data_dir
        )
        assert_heavy_hitters(
            report, field, Counter(value for (value,) in values if value is not None)
        )


def test_heavy_hitters_are_detected_in_high_cardinality_input_with_bounded_state(
    spark, tmp_path, settings
):
    devices = (
        ["flood"] * 2000
        + ["just_heavy"] * 60
        + ["light"] * 29
        + [f"rare{n}" for n in range(3911)]
    )
    batches = split_into_thirds(
        [message(i, {"Device": device}) for i, device in enumerate(devices)]
    )
    feed = Feed(spark, tmp_path, "topic_messages")
    dest = str(tmp_path / "out")
    report_df = run_with_restarts(
        lambda: track_heavy_hitters(feed.stream, dest, settings),
        feed,
        batches,
        settings,
    )
    assert_heavy_hitters(report_df.collect(), "device", Counter(devices))
    assert (
        max(
            row["count"]
            for row in spark.read.parquet(dest).groupBy("commit").count().collect()
        )
        <= 500
    )


def test_split_by_lateness_routes_each_message_exactly_once_after_crash(
    spark, tmp_path, settings
):
    feed = Feed(spark, tmp_path, "topic_messages")
    messages = [
        message(i, record(Device=str(delay)), delay)
        for i, delay in enumerate([-60, 600, -61, 601])
    ]
    messages.append(message(4, None))
    feed.deliver(*messages)
    for _ in range(2):
        on_time, late = split_by_lateness(
            feed.stream, str(tmp_path / "on_time"), str(tmp_path / "late"), settings
        )
        on_time.finish()
        delete_last_commit(settings)
    assert_same_rows(on_time.read().select("device"), [("-60",), ("600",)])
    assert [row.body for row in late.read().orderBy("sequence_number").collect()] == [
        m["body"] for m in messages[2:]
    ]
