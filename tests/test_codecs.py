"""Tests for encoding, parsing and flattening. The malformed message bodies are synthetic."""

from datetime import datetime

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motionfeed.operators.codecs import decode_body, parse_json
from motionfeed.operators.projections import (
    drop_columns,
    flatten_struct,
    project,
    rename_columns,
)
from motionfeed.operators.readings import (
    clean_sensor_lines,
    decode_messages,
    encode_archive,
    flatten_archive,
)
from motionfeed.plans.archive import encode_archive_as_messages
from motionfeed.schemas import (
    ARCHIVED_READING_SCHEMA,
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_RECORD_SCHEMA,
)
from motionfeed.sinks.tables import sink_parquet
from motionfeed.sources.datasets import read_dataset, stream_dataset
from motionfeed.sources.files import read_json
from tests.builders import make_df, line, message, write_lines
from tests.compare import assert_same_rows


def test_invalid_value_nulls_column_and_malformed_body_nulls_row(spark):
    expected = {
        None: {},
        b"": {},
        b"{oops": {},
        b'[{"Index":1}]': {},
        b'{"id":"k","geolocation":{"city":}}': {},
        b'{"Index":"bad","id":"k"}': {"id": "k"},
        b'{"Index":"1","x":"2.5","y":2}': {"y": 2.0},
        b'{"index":1,"id":"k"}': {"id": "k"},
        b'{"id":7,"extra":1}': {"id": "7"},
        b'{"geolocation":"no fix","gt":" Run "}': {"gt": " Run "},
        b'{"geolocation":{"PostalCode":"007"},"_corrupt_record":"x"}': {
            "postal_code": "007"
        },
    }
    messages = make_df(
        spark,
        [message(seq_no, body) for seq_no, body in enumerate(expected)],
        MESSAGE_SCHEMA,
    )
    df = (
        decode_messages(messages, keep=["sequence_number"])
        .orderBy("sequence_number")
        .drop("sequence_number")
    )
    non_null = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in df.collect()
    ]
    assert non_null == list(expected.values())


def test_decode_body_returns_only_text_column(spark):
    messages = make_df(
        spark,
        [message(0, None), message(1, b""), message(2, b" a\xff\x80\xc3\xa9")],
        MESSAGE_SCHEMA,
    )
    assert_same_rows(decode_body(messages), [(None,), ("",), (" a��é",)])


def test_encode_archive_writes_compact_json_without_nulls(spark):
    rows = [
        {},
        {"geolocation": {}},
        {
            "id": 'é"\n',
            "x": 3.0,
            "y": 1e-4,
            "z": float("nan"),
            "device": "d",
            "geolocation": {"postal_code": "07"},
        },
    ]
    bodies = [
        "{}",
        '{"geolocation":{}}',
        '{"Device":"d","geolocation":{"PostalCode":"07"},"id":"é\\"\\n","x":3.0,"y":1.0E-4,"z":"NaN"}',
    ]
    assert_same_rows(
        encode_archive(make_df(spark, rows, ARCHIVED_READING_SCHEMA)), zip(bodies)
    )


@hypothesis.settings(max_examples=5, deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.floats(),
            st.none() | st.text(),
        ),
        min_size=30,
    )
)
def test_values_round_trip_through_json(spark, values):
    rows = [
        {"creation_ns": nanos, "x": x, "geolocation": {"city": city}}
        for nanos, x, city in values
    ]
    parsed = parse_json(
        encode_archive(make_df(spark, rows, ARCHIVED_READING_SCHEMA)),
        MESSAGE_RECORD_SCHEMA,
    )
    assert_same_rows(
        parsed.select("json.Creation_Time", "json.x", "json.geolocation.city"), values
    )


def test_decoded_archive_messages_match_flattened_archive(spark, folder):
    flattened = flatten_archive(read_dataset(spark, folder, "archived_readings"))
    assert_same_rows(
        decode_messages(encode_archive_as_messages(spark, folder)), flattened.collect()
    )


@pytest.mark.parametrize("transform", [encode_archive, flatten_archive])
def test_streaming_output_matches_batch(spark, odd_dir, tmp_path, settings, transform):
    stream = transform(stream_dataset(spark, odd_dir, "archived_readings"))
    batch = transform(read_dataset(spark, odd_dir, "archived_readings"))
    assert_same_rows(
        sink_parquet(stream, str(tmp_path / "out"), settings).finish(), batch.collect()
    )


def test_projections(spark):
    df = make_df(
        spark,
        [{"a": 1, "b": 2, "s": {"t": {"c": 3}}}, {}],
        "a long, b long, s struct<t struct<c long>>",
    )
    assert rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a", "s"]
    assert_same_rows(drop_columns(df, "s", "absent"), [(1, 2), (None, None)])
    assert project(
        df, {"sum": F.col("a") + F.col("b"), "leaf": "s.t.c"}
    ).first().asDict() == {"sum": 3, "leaf": 3}
    flattened = flatten_struct(df, ["s.t.c"])
    assert flattened.columns == ["a", "b", "c"]
    assert_same_rows(flattened, [(1, 2, 3), (None, None, None)])


def test_parses_only_iso_8601_or_in_range_epoch_seconds(spark):
    noon = datetime(2025, 4, 1, 12)
    valid = [
        "20250401T120000Z",
        "20250401T1400+0200",
        "2025-04-01 12:00",
        "2025-04-01T13:00:00+01:00",
        1743508800,
    ]
    invalid = ["2025-04-0112:00", "20250401", "1743508800", "12:30", "", 18448487582510]
    lines = [
        line(line_no, {"Recorded_At": time})
        for line_no, time in enumerate(valid + invalid)
    ]
    rows = (
        clean_sensor_lines(make_df(spark, lines, LINE_SCHEMA), keep=["line_no"])
        .orderBy("line_no")
        .collect()
    )
    assert [row.recorded_at for row in rows] == [noon] * len(valid) + [None] * len(
        invalid
    )


def test_read_json_preserves_keys_differing_only_in_case(spark, tmp_path):
    records = read_json(
        spark,
        write_lines(
            tmp_path / "landing", "a.json", {"X": 1.5, "x": 2.5, "note": "+INF"}
        ),
    )
    assert records.first().asDict() == {
        "X": 1.5,
        "note": "+INF",
        "x": 2.5,
        "_corrupt_record": None,
    }
