"""Process the topic in medallion-style layers: raw messages, latest valid readings and daily totals."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionfeed.functions.motion import magnitude
from motionfeed.operators.ordering import latest_version
from motionfeed.plans.validate import validate_messages
from motionfeed.schemas import MESSAGE_SCHEMA, READING_SCHEMA, READING_COLUMNS
from motionfeed.sinks.batches import cached, for_each_batch, affected_periods_filter
from motionfeed.sinks.tables import sink_table
from motionfeed.sinks.upserts import TOMBSTONE_COLUMN, UpsertTable
from motionfeed.sources.datasets import stream_dataset
from motionfeed.sources.tables import read_table, stream_table
from motionfeed.streaming.control import AVAILABLE_NOW, ONCE, StreamSettings, drain
from motionfeed.workspace import Workspace

_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class LayerPaths:
    """Table paths for each layer. ``accepted`` is the log of valid readings from which ``current`` is derived."""

    raw: str
    rejected: str
    accepted: str
    current: str
    totals: str


def start_layer_streams(
    messages: DataFrame, layers: LayerPaths, settings: StreamSettings
) -> list[StreamingQuery]:
    """Start one query per step, each reading the previous step's table. Drain them in the order returned."""
    spark, queries = messages.sparkSession, []

    def prepare_step(name: str) -> StreamSettings:
        # These triggers only process data available at startup, so the upstream query must finish first.
        if queries and settings.trigger in (AVAILABLE_NOW, ONCE):
            queries[-1].awaitTermination()
        query_name = settings.name and f"{settings.name}_{name}"
        return replace(
            settings, checkpoint=f"{settings.checkpoint}/{name}", name=query_name
        )

    queries.append(sink_table(messages, layers.raw, prepare_step("raw")).query)
    raw = stream_table(spark, layers.raw, max_bytes=_BATCH_BYTES, schema=MESSAGE_SCHEMA)
    queries.append(
        validate_messages(
            raw, layers.accepted, layers.rejected, prepare_step("validate")
        )[0].query
    )
    accepted = stream_table(
        spark, layers.accepted, max_bytes=_BATCH_BYTES, schema=READING_SCHEMA
    )
    return [
        *queries,
        _upsert_current_readings(accepted, layers, prepare_step("current")),
    ]


def _upsert_current_readings(
    readings: DataFrame, layers: LayerPaths, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the latest reading per id under its date, and recompute totals for the dates each batch affects.

    A correction may move a reading to another date. The streaming state therefore tracks every date seen
    for an id, and tombstones are emitted for all dates except that of its latest version.
    """
    creation_date = F.col("creation_time").cast("date")
    latest_by_id = readings.groupBy("id").agg(
        latest_version().alias("row"), F.collect_set(creation_date).alias("dates")
    )
    dated_readings = latest_by_id.select(
        *[f"row.{name}" for name in READING_COLUMNS],
        F.explode("dates").alias("creation_date"),
    )
    changes = dated_readings.withColumn(
        TOMBSTONE_COLUMN, F.col("creation_date") != creation_date
    )
    spark = readings.sparkSession
    current_table = UpsertTable(
        spark, layers.current, changes.schema, ["creation_date", "id"]
    )
    totals_schema = (
        _daily_totals(dated_readings).withColumn(TOMBSTONE_COLUMN, F.lit(False)).schema
    )
    totals_table = UpsertTable(
        spark, layers.totals, totals_schema, ["creation_date", "model", "gt"]
    )

    def upsert_batch(batch: DataFrame, batch_token: str) -> None:
        with cached(batch):
            current_table.upsert(
                batch.sortWithinPartitions("creation_date"), batch_token
            )
            is_affected = affected_periods_filter(batch, "creation_date")
        totals_table.revise(
            totals_table.read(is_affected),
            _daily_totals(current_table.read(is_affected)),
            batch_token,
        )

    return for_each_batch(changes, upsert_batch, settings, mode="update")


def _daily_totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy("creation_date", "model", "gt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("device").alias("devices"),
        F.avg(magnitude()).alias("mean_magnitude"),
    )


def refine_topic_in_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the captured topic through all layers and return the daily totals."""
    workspace = Workspace(spark, "layers")
    layers = LayerPaths(
        *map(workspace.path, ["raw", "rejected", "accepted", "current", "totals"])
    )
    messages = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    for query in start_layer_streams(messages, layers, workspace.stream("refine")):
        drain(query)
    return read_table(spark, layers.totals)
