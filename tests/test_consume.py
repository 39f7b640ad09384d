import logging
import math
import time
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from motionfeed.plans.consume import (
    consume_activity,
    consume_rate_limited,
    decode_message_bodies,
)
from motionfeed.plans.end_to_end import consume_and_export, files_to_warehouse
from motionfeed.plans.recovery import consume_resume_after_failure
from motionfeed.plans.relay import flatten_bodies, relay_settings
from motionfeed.plans.subscriptions import run_subscriptions
from motionfeed.sinks.warehouse import open_warehouse
from motionfeed.sources.positions import start_position
from motionfeed.sources.replay import open_captured_topic
from motionfeed.sources.topics import FolderTopic, KafkaTopic, stream_messages
from motionfeed.streaming.control import batch_progress, start_stream
from tests.builders import Feed, line, message, read_rows, record, write_tables
from tests.compare import assert_same_rows


@pytest.fixture
def feed(spark, tmp_path):
    """Create a file-backed topic with three files of two messages each."""
    feed = Feed(spark, tmp_path, "topic_messages")
    for first in (0, 2, 4):
        feed.deliver(
            *[message(seq_no, record(Index=seq_no)) for seq_no in (first, first + 1)]
        )
    return feed


def test_max_events_limits_batch_size(spark, feed, tmp_path, settings):
    table = consume_activity(
        spark, FolderTopic(feed.path, 2), str(tmp_path / "flat"), settings, max_events=5
    )
    assert table.finish().count() == 6
    assert [batch.input_rows for batch in batch_progress(table.query)] == [4, 2]


def test_rejects_max_events_below_messages_per_file(spark, feed):
    with pytest.raises(ValueError, match="more than 1 messages"):
        stream_messages(spark, FolderTopic(feed.path, 2), max_events=1)


def test_validates_max_events_against_actual_file_row_counts(spark, feed):
    feed.deliver(*[message(seq_no, None) for seq_no in range(6, 156)])
    with pytest.raises(ValueError, match="more than 100 messages each: 150"):
        stream_messages(spark, FolderTopic(feed.path), max_events=100)


def test_shared_scan_scales_to_many_subscriptions(spark, feed, tmp_path, settings):
    starts = {
        str(seq_no): start_position(sequence_number=seq_no) for seq_no in range(12_000)
    }
    totals = run_subscriptions(
        spark, FolderTopic(feed.path), starts, str(tmp_path / "deliveries"), settings
    )
    assert_same_rows(
        totals.select("subscription_name", "messages"),
        [(name, max(0, 6 - int(name))) for name in starts],
    )


def test_captured_topic_with_small_files_is_read_in_place(spark, feed, tmp_path):
    assert open_captured_topic(spark, str(tmp_path), str(tmp_path / "unused")) == (
        FolderTopic(feed.path, 2),
        100,
    )


def test_restart_from_checkpoint_ignores_new_start_position(
    spark, feed, tmp_path, settings
):
    def consume(start):
        return consume_activity(
            spark, FolderTopic(feed.path), str(tmp_path / "flat"), settings, start=start
        ).finish()

    consume(start_position(sequence_number=3, inclusive=False))
    feed.deliver(message(6, record(Index=6)))
    assert_same_rows(
        consume(start_position(sequence_number=99)).select("reading_index"),
        [(4,), (5,), (6,)],
    )


def test_existing_subscriptions_resume_and_new_ones_use_start_position(
    spark, feed, tmp_path, settings
):
    def run(**start_seq_nos):
        starts = {
            name: start_position(sequence_number=seq_no)
            for name, seq_no in start_seq_nos.items()
        }
        totals = run_subscriptions(
            spark,
            FolderTopic(feed.path),
            starts,
            str(tmp_path / "deliveries"),
            settings,
        )
        return totals.select("subscription_name", "messages", "first_sequence")

    assert_same_rows(run(old=4, idle=99), [("old", 2, 4), ("idle", 0, None)])
    feed.deliver(message(6, None))
    assert_same_rows(
        run(old=99, idle=0, new=1), [("old", 3, 4), ("idle", 0, None), ("new", 6, 1)]
    )


def test_rate_limited_consumer_processes_backlog_in_order(spark, odd, odd_dir):
    messages = odd["topic_messages"]
    result = consume_rate_limited(spark, odd_dir)
    lengths = [None if row["body"] is None else len(row["body"]) for row in messages]
    expected = [
        (row["partition_id"], row["sequence_number"], length)
        for row, length in zip(messages, lengths)
    ]
    assert_same_rows(result.drop("batch_no"), expected)

    batches = [
        (row.partition_id, row.batch_no)
        for row in result.orderBy("partition_id", "sequence_number").collect()
    ]
    batch_sizes = Counter(batch_no for _, batch_no in batches)
    assert batches == sorted(batches)
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert max(batch_sizes.values()) <= max(100, math.ceil(len(messages) / 10))


def test_recovers_from_post_commit_failure_without_data_loss(spark, tmp_path, caplog):
    folder = write_tables(
        tmp_path, topic_messages=[message(seq_no, record()) for seq_no in range(2)]
    )
    with caplog.at_level(logging.WARNING):
        result = consume_resume_after_failure(spark, folder)
    assert_same_rows(result.select("sequence_number", "id"), [(0, "r1"), (1, "r1")])
    assert "after 1 committed batches" in caplog.text


def test_decodes_message_bodies_as_text(spark, folder):
    bodies = [row["body"] for row in read_rows(folder, "topic_messages")]
    texts = [None if body is None else body.decode(errors="replace") for body in bodies]
    assert_same_rows(decode_message_bodies(spark, folder), zip(texts))


def test_previews_and_export_include_all_messages(spark, feed, tmp_path, settings):
    warehouse = open_warehouse(
        spark, "readings", "orc", {"path": str(tmp_path / "warehouse")}
    )
    consume_and_export(
        spark,
        FolderTopic(feed.path, 2),
        str(tmp_path / "flat"),
        warehouse,
        settings,
        preview="live",
    )
    assert [
        df.count()
        for df in (
            warehouse.read(),
            *map(spark.table, ["live_bodies", "live_readings"]),
        )
    ] == [6] * 3


def test_string_value_in_numeric_field_nulls_entire_column(spark, tmp_path):
    folder = write_tables(
        tmp_path, geo_lines=[line(1, record(x=1.5, id=7)), line(2, record(x="2.5"))]
    )
    assert_same_rows(
        files_to_warehouse(spark, folder).select("id", "x", "z"),
        [("7", None, 9.81), ("r1", None, 9.81)],
    )


def test_relay_uses_continuous_processing_when_supported(spark, settings):
    broker = KafkaTopic({})
    with pytest.raises(ValueError, match="ask for batches"):
        relay_settings(FolderTopic("topic"), broker, settings, "1 second")
    micro_batch = relay_settings(
        FolderTopic("topic"), broker, settings, "1 second", in_batches=True
    )
    assert micro_batch.trigger_arguments() == {"processingTime": "1 second"}
    continuous = replace(
        relay_settings(broker, broker, settings, "1 second"), name="relayed"
    )
    assert continuous.trigger_arguments() == {"continuous": "1 second"}

    rate_df = (
        spark.readStream.format("rate")
        .options(rowsPerSecond=20, numPartitions=1)
        .load()
    )
    bodies = flatten_bodies(
        rate_df.select(
            F.format_string('{"geolocation":{"city":%d}}', "value").alias("body")
        )
    )
    query = start_stream(bodies, lambda writer: writer.format("memory"), continuous)
    deadline = time.monotonic() + 60
    while (
        query.isActive
        and spark.table("relayed").isEmpty()
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    query.stop()
    assert ('{"city":"0"}',) in spark.table("relayed").collect()
