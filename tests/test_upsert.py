"""Tests for upserting a backlog into an existing table in one batch, followed by incremental runs."""

from dataclasses import replace
from pathlib import Path

import pytest

from motionfeed.expected import load_expected_sql
from motionfeed.plans.upsert import upsert_messages, upsert_topic_into_table
from motionfeed.schemas import READING_SCHEMA
from motionfeed.sources.datasets import read_dataset
from motionfeed.streaming.control import AVAILABLE_NOW, ONCE
from tests.builders import (
    Feed,
    delete_last_commit,
    make_df,
    message,
    reading,
    record,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows


def test_backlog_is_merged_without_copying_table_into_state_store(
    spark, tmp_path, monkeypatch
):
    existing_rows = [reading(id="kept"), reading(id="corrected")]
    messages = [message(0, record(1, id="corrected")), message(1, record(id="new"))]
    monkeypatch.setattr(
        "motionfeed.workspace.shared_folder", lambda spark: str(tmp_path)
    )
    result = upsert_topic_into_table(
        spark, write_tables(tmp_path, readings=existing_rows, topic_messages=messages)
    )
    expected = [("kept", "unchanged"), ("corrected", "updated"), ("new", "inserted")]
    assert_same_rows(result.select("id", "outcome"), expected)
    [checkpoint] = tmp_path.glob("motionfeed/*/checkpoints/upsert")
    assert (checkpoint / "commits" / "0").exists()
    assert not (checkpoint / "state").exists()


@pytest.mark.parametrize(
    "triggers", [(ONCE, ONCE, AVAILABLE_NOW), (AVAILABLE_NOW, ONCE, ONCE)]
)
def test_upsert_is_consistent_across_incremental_runs_retries_and_triggers(
    spark, odd, odd_dir, tmp_path, settings, triggers
):
    feed = Feed(spark, tmp_path, "topic_messages")
    history = read_dataset(spark, odd_dir, "readings")

    def run_upsert(trigger):
        return upsert_messages(
            feed.stream,
            history,
            str(tmp_path / "out"),
            replace(settings, trigger=trigger),
        ).finish()

    for i, trigger in enumerate(triggers):
        feed.deliver(*odd["topic_messages"][i::3])
        run_upsert(trigger)
    delete_last_commit(settings)
    assert_matches_sql(
        run_upsert(ONCE), load_expected_sql("upserted_readings"), odd_dir
    )
    assert len(list((tmp_path / "out").glob("commit=*"))) == 3


def test_upsert_reuses_existing_checkpoint_state(spark, tmp_path, settings):
    feed = Feed(spark, tmp_path, "topic_messages")
    dest = str(tmp_path / "out")
    history = make_df(spark, [reading(id="r1")], READING_SCHEMA)
    upsert_messages(feed.stream, history, dest, settings).finish()
    for marker in Path(settings.checkpoint).glob("*lookup*"):
        marker.unlink()
    feed.deliver(message(0, record(1, gt="running")))
    result = upsert_messages(
        feed.stream, history, dest, replace(settings, trigger=ONCE)
    ).finish()
    assert_same_rows(
        result.select("id", "gt", "outcome"), [("r1", "running", "updated")]
    )
