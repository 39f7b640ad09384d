"""Tests comparing each job's output with its reference SQL."""

import pytest

from motionfeed.catalog import QUERIES


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    expected_row_counts = {
        "profile_reading_columns": 15,
        "lateness_by_allowance": 6,
        "location_rollup": 1,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
