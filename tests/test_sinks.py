from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from motionfeed.session import session_settings
from motionfeed.sinks.batches import (
    SMALL_PAGE_OPTIONS,
    BatchTable,
    sink_split,
    affected_periods_filter,
)
from motionfeed.sinks.tables import append_table, sink_parquet, sink_table
from motionfeed.sinks.upserts import UpsertTable
from motionfeed.sinks.versioned import VersionedTable
from motionfeed.sources.tables import read_table, stream_table
from motionfeed.workspace import materialize, shared_folder
from tests.builders import Feed, make_df, reading
from tests.compare import assert_same_rows


def failing(df):
    return df.filter(F.assert_true(F.col("id") != "2", "disk full").isNull())


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    df = spark.range(3)
    table = BatchTable(spark, str(tmp_path), df.schema)
    with pytest.raises(PySparkException, match="disk full"):
        table.append(failing(df), "batch")
    assert table.read().count() == 0
    for _ in range(2):
        table.append(df, "batch")
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_split_sink_retry_after_partial_failure_writes_no_duplicates(
    spark, tmp_path, settings
):
    feed = Feed(spark, tmp_path, "readings")
    feed.deliver(reading(id="1"), reading(id="2"))
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    with pytest.raises(StreamingQueryException, match="disk full"):
        sink_split(
            feed.stream,
            {first_path: lambda batch: batch, second_path: failing},
            settings,
        )[0].finish()
    tables = sink_split(
        feed.stream,
        dict.fromkeys([first_path, second_path], lambda batch: batch),
        settings,
    )
    assert [table.finish().count() for table in tables] == [2, 2]


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    schema = make_df(spark, [], "value long, key string").schema
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=3)
    expected = {}
    for value, keys in enumerate(
        [["a", None], [None, "b"], ["b"], ["c"], ["a"], [None]]
    ):
        table.upsert(
            make_df(spark, [{"key": key, "value": value} for key in keys], schema),
            f"batch{value}",
        )
        table.upsert(
            make_df(spark, [{"key": "retried", "value": -1}], schema), f"batch{value}"
        )
        expected |= dict.fromkeys(keys, value)
        assert_same_rows(table.read().select("key", "value"), expected.items())
    assert len(list(tmp_path.glob("*snapshot*"))) == 1


def test_compaction_skips_large_old_commit(spark, tmp_path):
    df = spark.range(50_000).withColumn("value", F.hash("id"))
    table = UpsertTable(spark, str(tmp_path), df.schema, ["id"], compact_every=2)
    table.upsert(df)
    for value in range(4):
        table.upsert(
            spark.range(value, 4, numPartitions=1).withColumn("value", F.lit(value))
        )
    assert {
        spark.read.parquet(str(snapshot)).count()
        for snapshot in tmp_path.glob("*snapshot*")
    } == {4}
    result = read_table(spark, str(tmp_path))
    assert (result.count(), result.filter("id = value").count()) == (50_000, 4)


def test_replace_leaves_table_unchanged_on_write_or_verification_failure(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), spark.range(0).schema)
    table.append(spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing(table.read()))
    with pytest.raises(RuntimeError):
        table.replace(spark.range(1), verify=Mock(side_effect=RuntimeError))
    table.replace(table.read().filter("id > 0"))
    assert_same_rows(table.read(), [(1,), (2,)])


def test_file_sink_output_is_streamable_but_rejects_batch_appends(
    spark, tmp_path, settings
):
    source, staging, dest = (
        str(tmp_path / name) for name in ("source", "middle", "end")
    )
    append_table(spark.range(3), source, "orc")
    sink_parquet(stream_table(spark, source, "orc"), staging, settings).finish()
    sink_table(
        stream_table(spark, staging),
        dest,
        replace(settings, checkpoint=f"{dest}_checkpoint"),
    ).finish()
    assert_same_rows(read_table(spark, dest), [(0,), (1,), (2,)])
    with pytest.raises(ValueError, match="belongs to a file stream"):
        append_table(spark.range(1), staging)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(Path(shared_folder(spark)).name in path for path in files)


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "local[2]"
    assert Path(shared_folder(session)).is_dir()
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.conf.get.return_value = "hdfs:///scratch/"
    assert shared_folder(session) == "hdfs:///scratch"


def test_session_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.caseSensitive": "true",
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with session_settings(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == list(overrides.values())
    assert [spark.conf.get(key, None) for key in overrides] == original_values


def test_sink_rejects_new_checkpoint_for_existing_table(spark, tmp_path, settings):
    feed = Feed(spark, tmp_path, "readings")
    dest = str(tmp_path / "out")
    feed.deliver(reading())
    sink_table(feed.stream, dest, settings).finish()
    with pytest.raises(ValueError, match="another checkpoint"):
        sink_table(
            feed.stream, dest, replace(settings, checkpoint=str(tmp_path / "new"))
        )


def test_outlier_timestamps_do_not_cause_full_scan(spark, tmp_path):
    history_df = spark.range(100_000, numPartitions=1).select(
        F.floor(F.col("id") / 100).alias("hour")
    )
    table = BatchTable(
        spark, str(tmp_path), history_df.schema, options=SMALL_PAGE_OPTIONS
    )
    table.append(history_df)
    hours = [None, -(10**6), 3, *range(900, 980), 10**6]
    filtered_df = table.read().filter(
        affected_periods_filter(
            make_df(spark, [{"hour": hour} for hour in hours], "hour long"), "hour"
        )
    )
    assert sorted(row.hour for row in filtered_df.collect()) == sorted(
        hours[2:-1] * 100
    )
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 10_000
