"""Tests that the dominant motion frequency is computed in a single pass over sorted samples."""

import math
import re

import pytest

from motionfeed.analytics.rhythm import motion_dominant_frequency
from tests.builders import reading, write_tables
from tests.test_query_plans import executed_plan


@pytest.fixture
def recordings(tmp_path):
    walking = [
        reading(n / 10 + n % 3 / 100, x=math.sin(2 * math.pi * 1.8 * n / 10))
        for n in range(115)
    ]
    low_sample_rate = [reading(n / 2, device="slow", y=math.cos(n)) for n in range(10)]
    constant_signal = [reading(n / 10, device="frozen") for n in range(14)]
    constant_timestamp = [reading(device="stopped", x=float(n)) for n in range(30)]
    return write_tables(
        tmp_path,
        readings=walking
        + walking[:20]
        + low_sample_rate
        + constant_signal
        + constant_timestamp,
    )


def test_final_stage_sorts_once_without_materializing_spectra(
    spark, recordings, capsys
):
    last_stage = executed_plan(
        motion_dominant_frequency(spark, recordings), capsys
    ).partition("Exchange")[0]
    assert re.findall(r"\b(Sort|\w*Aggregate|Generate|collect_set)\b", last_stage) == [
        "Sort"
    ]
