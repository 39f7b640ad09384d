from datetime import datetime

import pytest
from pyspark.sql import functions as F

from motionfeed.functions.motion import magnitude
from motionfeed.functions.payloads import is_blank, is_json_object, json_type
from motionfeed.functions.rows import content_digest
from motionfeed.functions.times import (
    datetime_to_micros,
    epoch_millis_to_timestamp,
    epoch_nanos_to_timestamp,
    from_micros,
    to_micros,
)
from tests.builders import make_df


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("millis", "keep_millis", "expected"),
    [
        (1700000000999, False, datetime(2023, 11, 14, 22, 13, 20)),
        (1700000000999, True, datetime(2023, 11, 14, 22, 13, 20, 999000)),
        (-1500, False, datetime(1969, 12, 31, 23, 59, 59)),
        (1699165800000, False, datetime(2023, 11, 5, 6, 30)),
        (253402300799999, False, datetime(9999, 12, 31, 23, 59, 59)),
        (253402300800000, False, None),
        (-62135596800001, True, None),
        (-(2**63), False, None),
        (None, False, None),
    ],
)
def test_epoch_millis_to_timestamp(spark, millis, keep_millis, expected):
    assert (
        evaluate(
            spark, epoch_millis_to_timestamp(F.lit(millis).cast("long"), keep_millis)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("nanos", "exact", "expected"),
    [
        (1700000000123456999, False, datetime(2023, 11, 14, 22, 13, 20, 123457)),
        (1700000000123456999, True, datetime(2023, 11, 14, 22, 13, 20, 123456)),
        (-1999, True, datetime(1969, 12, 31, 23, 59, 59, 999999)),
        (None, False, None),
    ],
)
def test_epoch_nanos_to_timestamp(spark, nanos, exact, expected):
    assert (
        evaluate(spark, epoch_nanos_to_timestamp(F.lit(nanos).cast("long"), exact))
        == expected
    )


@pytest.mark.parametrize(
    "time",
    [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 58, 1),
        datetime(2025, 3, 9, 2, 30, 0, 7),
        datetime.max,
    ],
)
def test_epoch_micros_round_trip(spark, time):
    micros = datetime_to_micros(time)
    converted = from_micros(F.lit(micros))
    assert evaluate(spark, F.struct(converted, to_micros(converted))) == (time, micros)


@pytest.mark.parametrize(
    ("x", "expected"), [(2, 7), (None, None), (float("nan"), None), (1e200, None)]
)
def test_magnitude_is_finite_or_null(spark, x, expected):
    axes = make_df(spark, [{"x": x, "y": 3, "z": -6}], "x double, y double, z double")
    assert axes.select(magnitude()).first()[0] == expected


@pytest.mark.parametrize(
    ("text", "blank", "is_object"),
    [
        ("", True, False),
        (" \t\r\n", True, False),
        (" {} ", False, True),
        ('{"a":', False, False),
        ("[]", False, False),
    ],
)
def test_detects_blank_text_and_json_objects(spark, text, blank, is_object):
    assert evaluate(
        spark, F.struct(is_blank(F.lit(text)), is_json_object(F.lit(text)))
    ) == (blank, is_object)


def test_json_types(spark):
    expected = {
        "null": "null",
        "true": "boolean",
        "-9223372036854775808": "integer",
        "9223372036854775808": "number",
        "3.0": "number",
        "1e3": "number",
        '"7"': "string",
        "[]": "array",
        "{}": "object",
    }
    actual = evaluate(
        spark, F.array([json_type(F.parse_json(F.lit(text))) for text in expected])
    )
    assert actual == list(expected.values())


def test_digest_depends_on_values_and_duplicates_but_not_row_order(spark):
    def digest(*rows):
        return (
            make_df(spark, list(rows), "a string, b string, x double")
            .agg(content_digest("abx"))
            .first()
        )

    row1 = {"a": "v", "x": 0.0}
    row2 = {"x": float("nan")}
    assert digest(row1, row2) == digest(row2, {"a": "v", "x": -0.0})
    assert digest(row1) != digest({"b": "v", "x": 0.0})
    assert digest(row1, row1, row2) != digest(row1, row2, row2)
