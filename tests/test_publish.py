"""Tests for staging and publishing. The corrupt lines are synthetic."""

import json
from collections import Counter

import pytest

from motionfeed.operators.codecs import decode_body
from motionfeed.plans.publish import (
    publish_readings_to_topic,
    publish_staged,
    republish_after_reset,
    stage_bodies,
    stage_json_bodies,
)
from motionfeed.sinks.topics import EndOffsetTracker, get_end_offsets, sink_messages
from motionfeed.sources.topics import FolderTopic
from motionfeed.storage import Folder
from motionfeed.streaming.control import drain
from tests.builders import (
    Feed,
    delete_last_commit,
    line,
    message,
    read_rows,
    write_lines,
    write_tables,
)
from tests.compare import assert_same_rows


def coerce_to_common_type(values: list) -> list:
    """Coerce a field's values to their common type, dropping null fields from objects."""
    types = {type(value) for value in values if value is not None}
    if types == {dict}:
        keys = sorted({key for value in values for key in value or {}})
        columns = {
            key: coerce_to_common_type([(value or {}).get(key) for value in values])
            for key in keys
        }
        rows = [
            {key: columns[key][n] for key in keys if columns[key][n] is not None}
            for n in range(len(values))
        ]
        return [None if value is None else row for value, row in zip(values, rows)]
    common_type = float if types == {int, float} else str
    return [
        value if value is None or len(types) == 1 else common_type(value)
        for value in values
    ]


@pytest.fixture(scope="module")
def expected_bodies(data_dir):
    def parse_line(text):
        try:
            return json.loads(text)
        except ValueError:
            return {"_corrupt_record": text}

    records = [
        parse_line(row["line_text"])
        for row in read_rows(data_dir, "geo_lines")
        if row["line_text"].strip()
    ]
    return [
        json.dumps(record, ensure_ascii=False, separators=(",", ":"))
        for record in coerce_to_common_type(records)
    ]


@pytest.mark.parametrize("job", [stage_json_bodies, publish_readings_to_topic])
def test_each_line_produces_one_message_body(spark, data_dir, expected_bodies, job):
    assert_same_rows(job(spark, data_dir), zip(expected_bodies))


def test_republishes_only_on_replay(spark, data_dir, expected_bodies):
    expected = [(body, n, n, 2 * n) for body, n in Counter(expected_bodies).items()]
    assert_same_rows(republish_after_reset(spark, data_dir), expected)


@pytest.mark.parametrize(
    "bodies",
    [
        {
            '{"b":1,"B":{"z":null,"y":2}}': '{"B":{"y":2},"b":1.0}',
            '{ "b" : 1e7 }': '{"b":1.0E7}',
        },
        {'{"a.b":1}': '{"a.b":"1"}', '{"a.b":"\\u00e9"}': '{"a.b":"é"}', "{}": "{}"},
        {"{oops": '{"_corrupt_record":"{oops"}'},
        {
            '{"a":1,"b":{"c":2}}': '{"a":1,"b":{"c":2}}',
            '{"a":1,"b":{"c":}}': '{"_corrupt_record":"{\\"a\\":1,\\"b\\":{\\"c\\":}}"}',
            "7": '{"_corrupt_record":"7"}',
            "null": '{"_corrupt_record":"null"}',
        },
        {'{"a":1}': '{"a":"1"}', '{"a":""}': '{"a":""}'},
        {
            '{"a":{},"b":[]}': '{"a":{},"b":[]}',
            '{"_corrupt_record":"own"}': '{"_corrupt_record":"own"}',
        },
    ],
    ids=[
        "case_and_numbers",
        "mixed_types",
        "only_corrupt",
        "broken_inside",
        "empty_text",
        "unusual_keys",
    ],
)
def test_staging_is_idempotent(spark, tmp_path, bodies):
    landing = write_lines(tmp_path / "landing", "a.json", *bodies, " ")
    staging = str(tmp_path / "staging")
    for _ in range(2):
        stage_bodies(spark, landing, staging)
    assert_same_rows(spark.read.parquet(staging), zip(bodies.values()))
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_folder_topic_has_bounded_segments_and_unique_offsets(
    spark, tmp_path, settings
):
    staging = str(tmp_path / "staging")
    topic = FolderTopic(str(tmp_path / "topic"), segment_messages=2)
    stage_bodies(
        spark, write_lines(tmp_path / "landing", "a.json", *[{"a": 1}] * 5), staging
    )
    for replay in (False, True, False):
        drain(publish_staged(spark, staging, topic, settings, replay=replay))
    messages = topic.read(spark)
    assert_same_rows(decode_body(messages), [('{"a":1}',)] * 10)
    assert messages.select("partition_id", "sequence_number").distinct().count() == 10
    assert (
        max(
            row["count"]
            for row in messages.groupBy("_metadata.file_path").count().collect()
        )
        == 2
    )


def test_partition_offsets_are_contiguous_across_batches_and_crashes(
    spark, tmp_path, settings
):
    feed = Feed(spark, tmp_path, "topic_messages")
    topic = FolderTopic(str(tmp_path / "topic"))
    stream = (
        spark.readStream.schema(feed.stream.schema)
        .option("maxFilesPerTrigger", 2)
        .parquet(feed.path)
    )
    for sizes in [(3, 1, 2, 0, 4), (2, 2, 1)]:
        for size in sizes:
            feed.deliver(*[message(0, b"{}")] * size)
        drain(sink_messages(stream, topic, settings))
        delete_last_commit(settings)
    offsets = topic.read(spark).select("partition_id", "sequence_number")
    sizes = Counter(row.partition_id for row in offsets.collect())
    assert sizes.total() == 15
    assert_same_rows(
        offsets,
        [
            (partition, offset)
            for partition, size in sizes.items()
            for offset in range(size)
        ],
    )


def test_republish_does_not_rescan_files_for_end_offsets(spark, data_dir, monkeypatch):
    dataframe_cls = type(spark.range(0))
    scan_counts = Counter()
    original_collect = dataframe_cls.collect

    def collect_and_count_scans(df):
        scan_counts.update(path for path in df.inputFiles() if "/topic/" in path)
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", collect_and_count_scans)
    monkeypatch.setattr("motionfeed.plans.publish.task_slots", lambda spark: 1)
    input_files = republish_after_reset(spark, data_dir).inputFiles()
    assert set(scan_counts.values()) == {1}
    assert 1 < len(scan_counts) < len(input_files)


def test_republish_counts_include_messages_resent_on_restart(
    spark, tmp_path, monkeypatch
):
    open_generation = Folder.open_generation
    monkeypatch.setattr(
        Folder, "open_generation", lambda folder, new: open_generation(folder, new=True)
    )
    folder = write_tables(tmp_path, geo_lines=[line(1, {"a": 1})])
    assert_same_rows(republish_after_reset(spark, folder), [('{"a":1}', 1, 2, 3)])


def test_republish_counts_duplicate_empty_and_corrupt_records(spark, tmp_path):
    payloads = [{"id": "r1"}, {"id": "r1"}, {"id": None}, "{}", "{oops", " ", "", None]
    folder = write_tables(
        tmp_path,
        geo_lines=[
            line(line_number, payload)
            for line_number, payload in enumerate(payloads, 1)
        ],
    )
    expected = [
        ('{"id":"r1"}', 2, 2, 4),
        ("{}", 2, 2, 4),
        ('{"_corrupt_record":"{oops"}', 1, 1, 2),
    ]
    assert_same_rows(republish_after_reset(spark, folder), expected)


def test_shared_offset_tracker_catches_up_after_untracked_runs(
    spark, tmp_path, settings
):
    feed = Feed(spark, tmp_path, "topic_messages")
    topic = FolderTopic(str(tmp_path / "topic"))
    shared_tracker = EndOffsetTracker(spark, topic)
    for file_count, tracker in [
        (1, shared_tracker),
        (1, shared_tracker),
        (3, None),
        (1, None),
        (3, shared_tracker),
    ]:
        for _ in range(file_count):
            feed.deliver(message(0, b"{}"))
        drain(sink_messages(feed.stream, topic, settings, tracker))
    messages = topic.read(spark)
    assert shared_tracker.current() == get_end_offsets(messages)
    assert (
        messages.select("partition_id", "sequence_number").distinct().count()
        == sum(shared_tracker.current().values())
        == 9
    )
