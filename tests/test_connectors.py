"""Tests for the options and data passed to broker and database connectors, using fakes that open no connections."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from motionfeed.session import runs_on_executors
from motionfeed.sinks.tables import sink_table
from motionfeed.sinks.topics import sink_messages
from motionfeed.sinks.warehouse import ConnectorTable, append_warehouse, open_warehouse
from motionfeed.sources.datasets import stream_dataset
from motionfeed.sources.positions import EARLIEST, StartPosition, start_position
from motionfeed.sources.topics import KafkaTopic, open_topic, stream_messages
from motionfeed.streaming.control import drain
from tests.builders import START
from tests.compare import assert_same_rows

# Dummy credential for these tests only.
SECRET = "not-a-real-credential"


@runs_on_executors
class FakeEventHubsSource(DataSource):
    """Fake connector that emits one event and writes published bodies to the file set by the ``outbox`` option."""

    @classmethod
    def name(cls):
        return "eventhubs"

    def schema(self):
        return "body binary, partition string, offset string, sequenceNumber long, enqueuedTime timestamp"

    def simpleStreamReader(self, schema):
        return SingleEventReader()

    def streamWriter(self, schema, overwrite):
        return OutboxWriter(self.options["outbox"])


class SingleEventReader(SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"read": 0}

    def read(self, start):
        return iter(
            [(b"A", "2", "500", 5, START.replace(tzinfo=UTC))][start["read"] :]
        ), {"read": 1}


class OutboxWriter(DataSourceStreamWriter):
    def __init__(self, path):
        self.path = path

    def write(self, rows):
        for row in rows:
            Path(self.path).write_bytes(row.body)
        return WriterCommitMessage()


def test_reads_and_writes_messages_through_broker_connector(spark, tmp_path, settings):
    spark.dataSource.register(FakeEventHubsSource)
    topic = open_topic("eventhubs", {"outbox": str(tmp_path / "outbox")})
    messages = stream_messages(spark, topic)
    settings = replace(settings, trigger=None)
    assert_same_rows(
        sink_table(messages, str(tmp_path / "received"), settings).finish(),
        [(2, 5, 500, START, b"A")],
    )
    drain(
        sink_messages(
            messages, topic, replace(settings, checkpoint=str(tmp_path / "publisher"))
        )
    )
    assert (tmp_path / "outbox").read_bytes() == b"A"


def test_converts_kafka_records_to_messages(spark):
    records = spark.sql(
        "SELECT X'41' value, 2 partition, 5L offset, TIMESTAMP '2025-03-09 02:00:00Z' timestamp"
    )
    assert_same_rows(KafkaTopic.to_messages(records), [(2, 5, 5, START, b"A")])


def test_kafka_options():
    topic = open_topic("kafka", {"topic": "readings", "kafka.ssl.key.password": SECRET})
    assert topic.source_options(EARLIEST, 100) == {
        "subscribe": "readings",
        "kafka.ssl.key.password": SECRET,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
    }
    timestamp_options = topic.source_options(
        start_position(time=datetime(1970, 1, 1, 0, 0, 2)), None
    )
    assert timestamp_options["startingTimestamp"] == "2000"
    assert SECRET not in repr(topic)


@pytest.mark.parametrize(
    ("start", "used"),
    [
        (start_position(offset="-1"), {"offset": "-1"}),
        (start_position(offset=500), {"offset": "500"}),
        (start_position(sequence_number=5, inclusive=False), {"seqNo": 6}),
        (
            start_position(time=datetime(2025, 4, 1, 0, 0, 1)),
            {"enqueuedTime": "2025-04-01T00:00:00.999000Z"},
        ),
    ],
)
def test_event_hubs_options(start, used):
    topic = open_topic("eventhubs", {"eventhubs.connectionString": SECRET})
    options = topic.source_options(start, 100)
    defaults = {"offset": None, "seqNo": -1, "enqueuedTime": None, "isInclusive": True}
    assert json.loads(options.pop("eventhubs.startingPosition")) == defaults | used
    assert options == {
        "eventhubs.connectionString": SECRET,
        "maxEventsPerTrigger": "100",
    }
    assert SECRET not in repr(topic)


def test_publisher_error_redacts_credentials(spark, odd_dir, settings):
    spark.dataSource.register(FakeEventHubsSource)
    credentials = dict.fromkeys(
        ["eventhubs.connectionString", "kafka.sasl.jaas.config"], SECRET
    )
    failing_df = stream_dataset(spark, odd_dir, "readings").select(
        F.raise_error("id").cast("string").alias("body")
    )
    with pytest.raises(StreamingQueryException) as exc_info:
        drain(
            sink_messages(
                failing_df,
                open_topic("eventhubs", {**credentials, "outbox": "unused"}),
                settings,
            )
        )
    assert all(option in str(exc_info.value) for option in credentials)
    assert SECRET not in str(exc_info.value)


def test_warehouse_forwards_table_and_options_and_hides_credentials(spark, monkeypatch):
    options = {"url": "jdbc:example://warehouse.invalid/db", "password": SECRET}
    writer = Mock()
    for method in ("options", "option", "mode"):
        getattr(writer, method).return_value = writer
    monkeypatch.setattr(DataFrameWriter, "format", Mock(return_value=writer))
    append_warehouse(spark.range(1), "readings", "jdbc", options)

    DataFrameWriter.format.assert_called_once_with("jdbc")
    writer.options.assert_called_once_with(**options)
    writer.option.assert_called_once_with("dbtable", "readings")
    writer.mode.assert_called_once_with("append")
    writer.save.assert_called_once_with()
    assert SECRET not in repr(open_warehouse(spark, "readings", "jdbc", options))


def test_start_positions_are_pushed_down_to_brokers():
    kafka = open_topic("kafka", {"topic": "readings", "partitions": "2"})
    per_partition = StartPosition(by_partition={"1": 7})
    for start, offsets in (
        (start_position(offset=5), {"0": 5, "1": 5}),
        (per_partition, {"0": -2, "1": 7}),
    ):
        options = kafka.source_options(start, None)
        assert json.loads(options.pop("startingOffsets")) == {"readings": offsets}
        assert options == {"subscribe": "readings"}
    hub_options = open_topic(
        "eventhubs", {"eventhubs.name": "readings"}
    ).source_options(per_partition, None)
    ((partition, position),) = json.loads(
        hub_options["eventhubs.startingPositions"]
    ).items()
    assert (json.loads(partition), position["seqNo"]) == (
        {"ehName": "readings", "partitionId": 1},
        7,
    )


class FakeWarehouseSource(ConnectorTable):
    """Fake connector that stores each table in a separate Parquet directory."""

    def _load(self, options):
        return self.spark.read.parquet(options["dbtable"])

    def _write(self, df, table):
        df.write.mode("append").parquet(table)


def test_connector_table_replaces_rows_only_in_transaction_after_staging(
    spark, tmp_path
):
    name = str(tmp_path / "numbers")
    transaction = Mock()
    table = FakeWarehouseSource(
        spark, name, spark.range(0).schema, "other", {}, {"id": "Number"}, transaction
    )
    table.append(spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            table.read().filter(F.assert_true(F.col("id") < 2, "disk full").isNull())
        )
    with pytest.raises(ValueError, match="cannot be changed safely"):
        replace(table, transaction=None).replace(spark.range(1))
    transaction.assert_not_called()

    table.replace_matching(table.read().filter("id > 0"), "id")
    (upsert_statements,), ([drop_statement],) = (
        call.args for call in transaction.call_args_list
    )
    staging = drop_statement.removeprefix("DROP TABLE ")
    assert upsert_statements == [
        f"DELETE FROM {name} WHERE Number IN (SELECT Number FROM {staging})",
        f"INSERT INTO {name} SELECT * FROM {staging}",
    ]
    assert_same_rows(spark.read.parquet(staging).select("Number"), [(1,), (2,)])
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_count_omits_jdbc_partition_options(spark, monkeypatch):
    monkeypatch.setattr(ConnectorTable, "_load", Mock(return_value=spark.range(7, 8)))
    options = {
        "url": "u",
        "partitionColumn": "x",
        "lowerBound": "0",
        "upperBound": "9",
        "numPartitions": "3",
    }
    assert open_warehouse(spark, "readings", "jdbc", options).count() == 7
    assert ConnectorTable._load.call_args.args[0].keys() == {"url", "query"}
