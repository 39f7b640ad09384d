"""Tests for tables shared by multiple jobs, including late-arriving files, failures and retries."""

import os
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from motionfeed.plans.archive import backfill
from motionfeed.plans.consume import consume_activity
from motionfeed.plans.export import export_new_rows, export_table, merge_readings
from motionfeed.plans.ingest import ingest_activity, stream_sensor_files
from motionfeed.plans.layers import LayerPaths, start_layer_streams
from motionfeed.plans.mirror import mirror_topic
from motionfeed.plans.retention import expire_readings, open_summaries
from motionfeed.plans.star import DIMENSION_COLUMNS, StarSchema
from motionfeed.plans.upsert import upsert_messages
from motionfeed.schemas import (
    ARCHIVED_READING_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    READING_COLUMNS,
)
from motionfeed.session import session_settings
from motionfeed.sinks.tables import append_table, sink_table
from motionfeed.sinks.versioned import VersionedTable
from motionfeed.sources.tables import read_table, stream_table
from motionfeed.sources.topics import FolderTopic, open_topic, stream_messages
from motionfeed.storage import Folder
from motionfeed.streaming.control import drain
from tests.builders import (
    Feed,
    at,
    delete_last_commit,
    make_df,
    message,
    reading,
    record,
    write_lines,
)
from tests.compare import assert_same_rows
from tests.odd_rows import DAY


@pytest.fixture
def topic(spark, tmp_path):
    return Feed(spark, tmp_path, "topic_messages")


@pytest.fixture
def warehouse(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "warehouse"), READING_SCHEMA)


@pytest.mark.parametrize("source", ["files", "table", "topic"])
def test_late_file_with_old_mtime_is_processed_exactly_once(
    spark, topic, tmp_path, settings, source
):
    stream_factories = {
        "files": lambda: stream_sensor_files(spark, str(tmp_path / "landing")),
        "table": lambda: stream_table(spark, topic.path),
        "topic": lambda: stream_messages(spark, FolderTopic(topic.path)),
    }
    for i in range(2):
        existing_files = set(tmp_path.glob("*/*"))
        topic.deliver(message(i, None))
        write_lines(tmp_path / "landing", f"{i}.json", {"Index": i})
        for late_file in set(tmp_path.glob("*/*")) - existing_files if i else ():
            os.utime(late_file, (10**9, 10**9))
        assert (
            sink_table(stream_factories[source](), str(tmp_path / "out"), settings)
            .finish()
            .count()
            == i + 1
        )


def test_ingest_reports_batches_beyond_recent_progress_limit(spark, tmp_path, settings):
    for i in range(6):
        landing_dir = write_lines(tmp_path / "landing", f"{i}.json", {"Index": i})
    with session_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        run = ingest_activity(
            spark,
            landing_dir,
            str(tmp_path / "out"),
            settings.checkpoint,
            trigger=settings.trigger,
        )
    assert [batch.batch_no for batch in run.progress] == list(range(6))


def test_upserted_table_exports_one_row_per_id(
    spark, topic, tmp_path, settings, warehouse
):
    dest = str(tmp_path / "current")
    for i, label in enumerate(["walking", "running"], 1):
        topic.deliver(message(i, record(i, gt=label)))
        upsert_messages(
            topic.stream,
            make_df(spark, [reading(id="r1")], READING_SCHEMA),
            dest,
            settings,
        ).finish()
    export_table(spark, dest, warehouse)
    assert_same_rows(warehouse.read().select("id", "gt"), [("r1", "running")])
    with pytest.raises(ValueError, match="replaces rows"):
        stream_table(spark, dest)


def test_consumer_backfill_and_export_share_a_table(
    spark, topic, tmp_path, settings, warehouse
):
    dest = str(tmp_path / "readings")
    export_settings = replace(settings, checkpoint=str(tmp_path / "exporter"))
    for i, reading_id in enumerate("ac"):
        topic.deliver(message(i, record(id=reading_id)))
        consume_activity(spark, FolderTopic(topic.path), dest, settings).finish()
        backfill(
            make_df(spark, [{"id": "a"}, {"id": "b"}], ARCHIVED_READING_SCHEMA), dest
        )
        drain(export_new_rows(spark, dest, warehouse, export_settings))
    assert_same_rows(warehouse.read().select("id"), zip("abc"))
    assert read_table(spark, dest).columns == READING_SCHEMA.names


def test_export_recovers_from_partially_written_batch(
    spark, tmp_path, settings, warehouse, monkeypatch
):
    source = str(tmp_path / "readings")
    original_move_in = Folder.move_in
    for reading_id in "abc":
        append_table(make_df(spark, [reading(id=reading_id)], READING_SCHEMA), source)

    def fail_after_one_file(folder, path, name):
        if name.startswith("part-") and folder.names("part-*"):
            raise OSError("disk full")
        original_move_in(folder, path, name)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Folder, "move_in", fail_after_one_file)
        drain(export_new_rows(spark, source, warehouse, settings))
    drain(export_new_rows(spark, source, warehouse, settings))
    assert_same_rows(warehouse.read().select("id"), zip("abc"))


def test_repeated_merge_does_not_rewrite_files(spark, tmp_path, warehouse):
    df = make_df(
        spark, [reading(id="a"), reading(id="b", x=float("nan"))], READING_SCHEMA
    )
    file_listings = []
    warehouse.append(df.union(df))
    for _ in range(2):
        merge_readings(df, warehouse, str(tmp_path / "without_id"))
        file_listings.append(set(Path(warehouse.path).rglob("*")))
    assert file_listings[0] == file_listings[1]
    assert warehouse.count() == 2


def test_merge_rewrites_only_files_with_matching_ids(spark, tmp_path):
    warehouse = VersionedTable(spark, str(tmp_path / "ware house"), READING_SCHEMA)
    for ids in ("ab", "cd"):
        warehouse.append(
            make_df(
                spark, [reading(id=row_id, gt="old") for row_id in ids], READING_SCHEMA
            ).coalesce(1)
        )
    expected = dict.fromkeys("abcd", "old")
    for merged_id, rewritten_ids in [("a", "ab"), ("e", "e"), ("d", "cd")]:
        merge_readings(
            make_df(spark, [reading(id=merged_id, gt="new")], READING_SCHEMA),
            warehouse,
            str(tmp_path / "without_id"),
        )
        expected[merged_id] = "new"
        latest_generation = max(Path(warehouse.path).glob("generation-*"))
        assert_same_rows(
            spark.read.parquet(str(latest_generation)).select("id"), zip(rewritten_ids)
        )
        assert_same_rows(
            read_table(spark, warehouse.path).select("id", "gt"), expected.items()
        )
    with pytest.raises(ValueError, match="replaces rows"):
        stream_table(spark, warehouse.path)


def test_expiry_does_not_rewrite_files_without_expired_readings(
    spark, tmp_path, warehouse
):
    warehouse.append(
        make_df(spark, [reading(5), reading(arrival_time=None)], READING_SCHEMA)
    )
    recent_files = set(warehouse.read().inputFiles())
    warehouse.append(
        make_df(spark, [reading(1), reading(3)], READING_SCHEMA).coalesce(1)
    )
    expire_readings(
        warehouse, open_summaries(spark, str(tmp_path / "summaries")), at(2)
    )
    assert recent_files < set(warehouse.read().inputFiles())
    assert_same_rows(
        warehouse.read().select("arrival_time"), [(at(3),), (at(5),), (None,)]
    )


def test_json_mirror_preserves_bytes_and_timestamps_without_duplicates(
    spark, topic, tmp_path, settings
):
    messages = [message(0, b"\xff\x00", 0.000123), message(1, b""), message(5, None)]
    topic.deliver(*messages)
    mirror = open_topic(
        "json", {"path": str(tmp_path / "mirror"), "compression": "gzip"}
    )
    for _ in range(2):
        drain(mirror_topic(spark, FolderTopic(topic.path), mirror, settings))
        delete_last_commit(settings)
    assert_same_rows(mirror.read(spark), [tuple(row.values()) for row in messages])


def test_correction_moves_reading_to_new_group_across_layers(
    spark, topic, tmp_path, settings
):
    layers = LayerPaths(
        *[
            str(tmp_path / name)
            for name in ("raw", "rejected", "accepted", "current", "totals")
        ]
    )
    for i, (seconds, label) in enumerate([(0, "walking"), (DAY, "running")]):
        topic.deliver(
            message(i, record(seconds, gt=label)), message(i, None, partition=1)
        )
        for query in start_layer_streams(topic.stream, layers, settings):
            drain(query)
        assert_same_rows(
            read_table(spark, layers.totals),
            [(at(seconds).date(), "m1", label, 1, 1, 9.81)],
        )
        assert_same_rows(
            read_table(spark, layers.current).select("id", "gt"), [("r1", label)]
        )
        delete_last_commit(
            replace(settings, checkpoint=f"{settings.checkpoint}/current")
        )
    assert [
        read_table(spark, path).count() for path in (layers.raw, layers.rejected)
    ] == [4, 2]


def test_expiry_retry_after_partial_failure_does_not_lose_or_duplicate_rows(
    spark, tmp_path, warehouse
):
    table = warehouse
    summaries = open_summaries(spark, str(tmp_path / "summaries"))
    table.append(
        make_df(
            spark,
            [reading(1), reading(2), reading(3), reading(arrival_time=None)],
            READING_SCHEMA,
        )
    )
    with pytest.raises(OSError):
        expire_readings(
            table, Mock(read=summaries.read, upsert=Mock(side_effect=OSError)), at(2)
        )
    for _ in range(2):
        expire_readings(table, summaries, at(3))
    assert_same_rows(summaries.read().select("hour_start", "row_count"), [(at(0), 2)])
    assert_same_rows(table.read().select("arrival_time"), [(at(3),), (None,)])


def test_star_schema_surrogate_keys_are_stable_across_loads(spark, odd, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    loads = {1: odd["readings"][::2], 2: odd["readings"]}
    for load_no in (1, 2, 2):
        star.load(make_df(spark, loads[load_no], READING_SCHEMA), load_no)
    expected = [
        (load_no, *map(row.get, READING_COLUMNS))
        for load_no in loads
        for row in loads[load_no]
    ]
    assert_same_rows(star.read().drop(*DIMENSION_COLUMNS), expected)
    for key, columns in DIMENSION_COLUMNS.items():
        rows = star.dimensions[key].read().select(key, *columns).collect()
        assert (
            len(rows)
            == len({row[0] for row in rows})
            == len({tuple(map(row.get, columns)) for row in loads[2]})
        )
