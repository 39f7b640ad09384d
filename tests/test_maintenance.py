"""Idempotency tests for jobs that rewrite tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from motionfeed.expected import load_expected_sql
from motionfeed.plans.archive import backfill
from motionfeed.plans.daily import (
    compact_by_day,
    compact_readings_by_day,
    daily_table,
    reload_changed_days,
)
from motionfeed.plans.export import (
    export_new_rows,
    merge_readings,
    deduplicate_warehouse,
)
from motionfeed.schemas import READING_SCHEMA
from motionfeed.sinks.tables import append_table
from motionfeed.sinks.versioned import VersionedTable
from motionfeed.sources.datasets import read_dataset
from motionfeed.streaming.control import drain
from tests.builders import Feed, delete_last_commit, make_df, reading
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_rows import DAY


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "warehouse"), READING_SCHEMA)
    table.append(read_dataset(spark, odd_dir, "warehouse_readings"))
    return table


def test_incremental_export_writes_rows_exactly_once(spark, tmp_path, settings):
    feed = Feed(spark, tmp_path, "readings")
    warehouse = VersionedTable(spark, str(tmp_path / "warehouse"), READING_SCHEMA)
    for expected_count in (2, 4):
        feed.deliver(reading(), reading())
        drain(export_new_rows(spark, feed.path, warehouse, settings))
        assert warehouse.read().count() == expected_count
        delete_last_commit(settings)
    drain(export_new_rows(spark, feed.path, warehouse, settings))
    assert warehouse.read().count() == 4


def test_merge_is_idempotent(spark, odd_dir, warehouse, tmp_path):
    readings = read_dataset(spark, odd_dir, "readings")
    null_id_path = str(tmp_path / "without_id")
    merge_readings(readings, warehouse, null_id_path)
    merged = warehouse.read().collect()
    merge_readings(readings, warehouse, null_id_path)
    assert_same_rows(warehouse.read(), merged)
    assert_same_rows(
        VersionedTable(spark, null_id_path, READING_SCHEMA).read(),
        readings.filter("id IS NULL").collect(),
    )


def test_deduplication_is_idempotent(warehouse):
    deduplicated = deduplicate_warehouse(warehouse).drop("copies").collect()
    assert_same_rows(warehouse.read(), deduplicated)
    assert_same_rows(
        deduplicate_warehouse(warehouse), [(*row, 1) for row in deduplicated]
    )


def test_backfill_is_idempotent(spark, odd_dir, tmp_path):
    readings, archive = (
        read_dataset(spark, odd_dir, name) for name in ("readings", "archived_readings")
    )
    append_table(readings, str(tmp_path))
    inserted = backfill(archive, str(tmp_path))
    assert backfill(archive, str(tmp_path)).isEmpty()
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), readings.union(inserted).collect()
    )


def test_reload_writes_only_changed_partitions(spark, tmp_path):
    def get_files_by_day():
        return {Path(path).parent.name[-2:]: path for path in table.read().inputFiles()}

    table = daily_table(spark, str(tmp_path))
    compact_by_day(
        make_df(
            spark,
            [reading(0), reading(DAY), reading(2 * DAY), {"id": "a"}],
            READING_SCHEMA,
        ),
        table,
    )
    files_before = get_files_by_day()
    readings = make_df(
        spark,
        [
            reading(DAY),
            reading(2 * DAY),
            reading(2 * DAY),
            reading(3 * DAY),
            {"id": "b"},
        ],
        READING_SCHEMA,
    )

    report = reload_changed_days(readings, table).select(
        F.day("arrival_date"), "load_action", "rows_after"
    )
    expected = [
        (9, "untouched", 1),
        (10, "equal", 1),
        (11, "replaced", 2),
        (12, "added", 1),
        (None, "replaced", 1),
    ]
    assert_same_rows(report, expected)
    files_after = get_files_by_day()
    assert {day for day in files_before if files_before[day] == files_after[day]} == {
        "09",
        "10",
    }

    assert {
        row.load_action for row in reload_changed_days(readings, table).collect()
    } == {"equal", "untouched"}
    assert get_files_by_day() == files_after


def test_compaction_reports_daily_statistics(spark, folder):
    report = compact_readings_by_day(spark, folder)
    assert_matches_sql(
        report.drop("file_count"), load_expected_sql("compacted_days"), folder
    )
    assert {row.file_count for row in report.collect()} == {1}


def test_compaction_is_idempotent_and_limits_rows_per_file(spark, tmp_path):
    readings = make_df(spark, [reading()] * 5, READING_SCHEMA)
    for _ in range(2):
        report = compact_by_day(
            readings, daily_table(spark, str(tmp_path), max_file_rows=2)
        )
        assert_same_rows(report.select("row_count", "file_count"), [(5, 3)])


def test_compaction_aborts_when_output_differs_from_source(spark, odd_dir, tmp_path):
    nondeterministic_readings = read_dataset(spark, odd_dir, "readings").withColumn(
        "id", F.current_timestamp().cast("string")
    )
    table = daily_table(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="differ from their source"):
        compact_by_day(nondeterministic_readings, table)
    assert table.read().isEmpty()
