"""Tests for file streams, triggers and live views. The malformed lines are synthetic."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException

from motionfeed.plans.ingest import (
    ingest_activity,
    report_batch_progress,
    stream_sensor_files,
)
from motionfeed.sinks.views import query_view, sink_view
from motionfeed.sources.files import infer_schema, read_json, stream_json
from motionfeed.streaming.control import (
    AVAILABLE_NOW,
    ONCE,
    StreamSettings,
    active_streams,
    run_for,
    start_stream,
    stop_streams,
)
from tests.builders import write_lines
from tests.compare import assert_same_rows


@pytest.fixture
def landing(tmp_path):
    for index in range(3):
        write_lines(tmp_path / "landing", f"{index}.json", {"Index": index})
    return tmp_path / "landing"


def ingest(spark, landing, **options):
    base_dir = landing.parent
    return ingest_activity(
        spark,
        str(landing),
        str(base_dir / "out"),
        str(base_dir / "checkpoint"),
        **options,
    )


@pytest.mark.parametrize(
    ("trigger", "batches"),
    [
        (None, [1, 1, 1]),
        ("200 milliseconds", [1, 1, 1]),
        (AVAILABLE_NOW, [1, 1, 1]),
        (ONCE, [3]),
    ],
)
def test_all_triggers_except_once_respect_max_files_per_trigger(
    spark, landing, trigger, batches
):
    run = ingest(spark, landing, trigger=trigger, until_caught_up=True)
    assert run.caught_up
    assert [batch.input_rows for batch in run.progress] == batches
    assert_same_rows(run.rows.select("user_id"), [(0,), (1,), (2,)])


@pytest.mark.parametrize("until_caught_up", [False, True])
def test_ingest_stops_on_timeout_and_resumes_from_checkpoint(
    spark, landing, until_caught_up
):
    assert not ingest(
        spark, landing, trigger="1 hour", timeout=1, until_caught_up=until_caught_up
    ).caught_up
    resumed = ingest(spark, landing, trigger=AVAILABLE_NOW)
    assert resumed.caught_up
    assert_same_rows(resumed.rows.select("user_id"), [(0,), (1,), (2,)])
    assert ingest(spark, landing, trigger=AVAILABLE_NOW).progress == []


def test_parses_timestamps_as_utc_and_nulls_invalid_values(spark, tmp_path):
    noon = datetime(2025, 4, 1, 12)
    cases = {
        "2025-04-01T12:00:00": noon,
        "2025-04-01T17:30:00.000+05:30": noon,
        "2025-04-01T07:00-0500": noon,
        1743508800: noon,
        1743508800000: None,
        "1743508800": None,
        "2025-02-30T12:00:00Z": None,
        "12:00": None,
    }
    write_lines(
        tmp_path / "landing",
        "a.json",
        *[{"Index": n, "Recorded_At": time} for n, time in enumerate(cases)],
    )
    df = ingest(spark, tmp_path / "landing", trigger=AVAILABLE_NOW).rows
    assert_same_rows(df.select("user_id", "recorded_at"), enumerate(cases.values()))


def test_preserves_malformed_lines_in_corrupt_record_column(spark, tmp_path):
    folder = write_lines(tmp_path, "a.json", {"a": 1}, "", "{oops", '{"a":"one"}')
    assert_same_rows(
        read_json(spark, folder, "a long", "bad"),
        [(1, None), (None, "{oops"), (None, '{"a":"one"}')],
    )
    assert read_json(spark, folder).dtypes == [
        ("a", "string"),
        ("_corrupt_record", "string"),
    ]


def test_schema_inference_preserves_key_case_and_special_characters(spark, tmp_path):
    assert infer_schema(
        spark, write_lines(tmp_path / "case", "a.json", {"a": 1}, {"A": 1})
    ).names == ["A", "a"]
    keys = ["", "1e5", "OBJECT<", "a`b", "from", "ｚ", "\U0001d11e"]
    assert (
        infer_schema(
            spark,
            write_lines(tmp_path / "odd", "a.json", dict.fromkeys(keys, [1, "b"])),
        ).names
        == keys
    )


def test_file_stream_requires_schema(spark, landing):
    with pytest.raises(ValueError, match="declared schema"):
        stream_json(spark, str(landing), None)


def test_file_stream_rejects_continuous_trigger(spark, landing, settings):
    continuous = replace(settings, trigger=None, continuous="1 second")
    with pytest.raises(PySparkException, match="Continuous"):
        run_for(
            start_stream(
                stream_sensor_files(spark, str(landing)),
                lambda w: w.format("noop"),
                continuous,
            ),
            10,
        )
    with pytest.raises(ValueError, match="either"):
        StreamSettings("checkpoint", trigger=ONCE, continuous="1 second")


def test_live_view_updates_while_stream_is_active(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    readings = stream_sensor_files(spark, str(landing))
    views = [
        sink_view(readings, StreamSettings(str(tmp_path / name), name))
        for name in ("watched", "other")
    ]
    assert "watched" in [table.name for table in spark.catalog.listTables()]
    assert query_view(spark, "SELECT * FROM watched").count() == 0

    write_lines(landing, "a.json", *[{"Index": 1}] * 25)
    views[0].query.processAllAvailable()
    assert query_view(spark, "SELECT sum(user_id) FROM watched").first()[0] == 25
    assert views[0].preview().count() == 20

    stop_streams(spark, "watched")
    assert active_streams(spark) == {views[1].query.id: "other"}
    write_lines(landing, "b.json", "{oops")
    assert views[1].finish().count() == 26
    assert views[0].read().count() == 25


def test_progress_report_has_one_batch_per_day(spark, odd, odd_dir):
    daily_counts = Counter(
        row["landed_at"].date()
        for row in odd["sensor_lines"]
        if row["line_text"].strip()
    )
    dates, counts = zip(*sorted(daily_counts.items()))
    report = report_batch_progress(spark, odd_dir)
    assert_same_rows(
        report.select(report.columns[:4]),
        zip(range(len(daily_counts)), dates, counts, accumulate(counts)),
    )
    assert all(
        row.duration_ms >= 0 and row.rows_per_second >= 0 for row in report.collect()
    )
