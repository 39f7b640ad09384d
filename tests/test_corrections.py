"""Tests for clock and label corrections, using synthetic injected faults."""

from motionfeed.quality.consistency import count_corrections
from motionfeed.quality.timing import correct_clocks
from motionfeed.schemas import READING_SCHEMA
from tests.builders import at, make_df, reading
from tests.compare import assert_same_rows
from tests.odd_rows import DAY, HOUR

YEAR = 365 * DAY


def test_corrects_offset_per_segment_between_clock_jumps(spark):
    # (true event time, clock skew, arrival delay, expected status)
    cases = [
        (0, 0, 0, "ok"),
        (5, 0, 3 * DAY, "ok"),
        (DAY, -55 * YEAR - DAY, 0, "corrected"),
        (DAY + 5, -55 * YEAR - DAY, 20, "corrected"),
        (2 * DAY, -55 * YEAR - 2 * DAY, 0, "corrected"),
        (3 * DAY, 19 * YEAR, 0, "corrected"),
        (4 * DAY, -2 * HOUR, 0, "corrected"),
        (5 * DAY, -2 * HOUR, 0, "corrected"),
        (6 * DAY, HOUR, 0, "corrected"),
        (6 * DAY + HOUR + 5, 0, 0, "ok"),
        (7 * DAY, 0, 5 * HOUR, "uncertain"),
        (8 * DAY, 0, -55.5 * YEAR, "unknown"),
    ]
    rows = [
        reading(creation_time=at(time + skew), arrival_time=at(time + delay))
        for time, skew, delay, _ in cases
    ]
    corrected = correct_clocks(make_df(spark, rows, READING_SCHEMA)).select(
        "corrected_time", "clock_status"
    )
    assert_same_rows(corrected, [(at(time), status) for time, _, _, status in cases])


def test_labels_with_same_arrival_time_count_as_ties(spark):
    labels = [
        ("a", 0, "walking"),
        ("a", 5, "cycling"),
        ("b", 0, "walking"),
        ("b", 0, "cycling"),
        ("c", 0, "walking"),
    ]
    readings = make_df(
        spark,
        [reading(seconds, id=key, gt=label) for key, seconds, label in labels],
        READING_SCHEMA,
    )
    expected = [("walking", "cycling", 1, 0, 0.5), ("cycling", "walking", 0, 1, 1.0)]
    assert_same_rows(count_corrections(readings), expected)
