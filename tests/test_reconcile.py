"""Tests for reconciliation, which must avoid shuffling full rows that cannot match any warehouse row."""

from datetime import datetime

import pytest

from motionfeed.quality.tables import _DAY_CYCLE, reconcile, reconcile_warehouse
from motionfeed.schemas import READING_SCHEMA
from tests.builders import make_df, reading, write_tables
from tests.compare import assert_same_rows
from tests.odd_rows import DAY
from tests.shuffles import collect_shuffle_stats


def run_reconcile(spark, source_rows, warehouse_rows):
    return reconcile(
        make_df(spark, source_rows, READING_SCHEMA),
        make_df(spark, warehouse_rows, READING_SCHEMA),
    )


def test_shuffles_only_ids_for_days_missing_from_warehouse(spark, capsys):
    exported_rows = [reading(id="first"), reading(9 * DAY, id="last")]
    pending_rows = [reading(DAY + n, id=f"r{n}", city="x" * 500) for n in range(500)]
    result = run_reconcile(spark, exported_rows + pending_rows, exported_rows)
    shuffle_stats = collect_shuffle_stats(result, capsys)
    assert sum(shuffle.rows for shuffle in shuffle_stats) < 1.05 * len(pending_rows)
    assert sum(shuffle.bytes for shuffle in shuffle_stats) < 100 * len(pending_rows)
    assert_same_rows(result, [(row["id"], "missing", 1, 0) for row in pending_rows])


def test_duplicates_and_hot_id_are_aggregated_before_shuffle(spark, capsys):
    duplicates = [reading(id="busy")] * 1000
    versions = [reading(DAY + n, id="busy") for n in range(1000)]
    result = run_reconcile(spark, duplicates + versions, duplicates)
    assert max(shuffle.rows for shuffle in collect_shuffle_stats(result, capsys)) < 50
    assert_same_rows(result, [("busy", "different", 2000, 1000)])


@pytest.mark.parametrize("days", [0, 1, -1, _DAY_CYCLE])
def test_reconciles_each_id_across_all_days(spark, days):
    offset_seconds = days * DAY + 1
    source_rows = [
        reading(id="added"),
        *[
            reading(offset_seconds, id=row_id)
            for row_id in ("added", "moved", "new", "new")
        ],
    ]
    warehouse_rows = [reading(id=row_id) for row_id in ("added", "moved", "gone")]
    expected = [
        ("added", "different", 2, 1),
        ("moved", "different", 1, 1),
        ("new", "missing", 2, 0),
    ]
    assert_same_rows(
        run_reconcile(spark, source_rows, warehouse_rows),
        [*expected, ("gone", "extra", 0, 1)],
    )


@pytest.mark.parametrize(
    "time", [None, datetime.min, datetime(1969, 12, 31, 23, 59, 59), datetime.max]
)
def test_edge_case_rows_reconcile_consistently_at_any_arrival_time(
    spark, tmp_path, time
):
    def with_arrival_time(*rows):
        return [{"arrival_time": time, **row} for row in rows]

    matching_row = {"id": "same", "x": float("nan")}
    source_rows = with_arrival_time(
        {}, matching_row | {"y": 0.0}, {"id": "twice"}, {"id": "shifted", "city": "A"}
    )
    warehouse_rows = with_arrival_time(
        {"gt": ""},
        matching_row | {"y": -0.0},
        *[{"id": "twice"}] * 2,
        {"id": "shifted", "country": "A"},
    )
    result = reconcile_warehouse(
        spark,
        write_tables(tmp_path, readings=source_rows, warehouse_readings=warehouse_rows),
    )
    assert_same_rows(
        result, [("twice", "count_only", 1, 2), ("shifted", "different", 1, 1)]
    )


@pytest.mark.parametrize(
    "others", [[], [{}], [reading()]], ids=["empty", "no_time", "no_id"]
)
def test_all_ids_are_unmatched_when_other_side_has_no_ids(spark, others):
    rows = [{"id": "untimed"}, {"id": "untimed"}, reading(id="timed"), reading(DAY), {}]
    assert_same_rows(
        run_reconcile(spark, rows, others),
        [("untimed", "missing", 2, 0), ("timed", "missing", 1, 0)],
    )
    assert_same_rows(
        run_reconcile(spark, others, rows),
        [("untimed", "extra", 0, 2), ("timed", "extra", 0, 1)],
    )
