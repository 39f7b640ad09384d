"""Join the file feed with the topic to find readings delivered by both.

Spark's stream-stream join sends all duplicates of a reading to one task. To avoid that skew, both feeds'
join keys are stored in a table under the checkpoint. Each micro-batch is joined with the rows from the same
event-time hours using batch joins, whose hot keys adaptive query execution can split. Either feed may
run arbitrarily far ahead of the other.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from motionfeed.functions.rows import all_not_null
from motionfeed.functions.times import HOUR, SECOND, floor_to, to_micros
from motionfeed.operators.readings import clean_sensor_lines, decode_messages
from motionfeed.schemas import (
    ENQUEUE_ORDER,
    LINE_SCHEMA,
    LINE_POSITION,
    MESSAGE_SCHEMA,
    MESSAGE_POSITION,
    READING_SCHEMA,
)
from motionfeed.sinks.batches import (
    SMALL_PAGE_OPTIONS,
    BatchTable,
    batch_number,
    for_each_batch,
    affected_periods_filter,
)
from motionfeed.sources.datasets import stream_dataset
from motionfeed.storage import Folder
from motionfeed.streaming.control import LiveTable, StreamSettings
from motionfeed.streaming.state import hour_start_micros
from motionfeed.workspace import Workspace

# Maximum difference between the two feeds' event times and delivery times for the same reading.
_MEASUREMENT_TOLERANCE = SECOND
_DELIVERY_TOLERANCE = 72 * HOUR

# The reading index resets with each recording, so the join key includes a time bucket.
_TIME_BUCKET_WIDTH = 16 * SECOND
_JOIN_KEYS = ("device", "reading_index")
_LINE_COLUMNS = (*LINE_POSITION, *_JOIN_KEYS, "recorded_at")
_MESSAGE_COLUMNS = (*MESSAGE_POSITION, "id")
_MATCH_SCHEMA = StructType(
    [
        *[LINE_SCHEMA[name] for name in LINE_POSITION],
        *[READING_SCHEMA[name] for name in _JOIN_KEYS],
        StructField("recorded_at", TimestampNTZType()),
        *[MESSAGE_SCHEMA[name] for name in MESSAGE_POSITION],
        READING_SCHEMA["id"],
    ]
)
_SEEN_SCHEMA = StructType(
    [
        *_MATCH_SCHEMA,
        *[StructField(name, LongType()) for name in ("measured", "delivered", "hour")],
    ]
)


def match_feeds(
    lines: DataFrame,
    messages: DataFrame,
    dest: str,
    settings: StreamSettings,
    max_lag: timedelta | None = None,
) -> LiveTable:
    """Start a stream that joins each sensor line to every message containing the same reading.

    A match has the same device and reading index, event times within one second and delivery times within
    72 hours. Output is append-only, so unmatched lines stay pending. If ``max_lag`` (the maximum lag between
    partitions) is set, a pending line is emitted with null message columns once no match can arrive.
    ``flush_unmatched_lines`` does the same for all remaining pending lines.
    """
    spark = lines.sparkSession
    feeds = _readings_from_lines(lines).unionByName(
        _readings_from_messages(messages), allowMissingColumns=True
    )
    history = BatchTable(
        spark, f"{settings.checkpoint}/seen", _SEEN_SCHEMA, options=SMALL_PAGE_OPTIONS
    )
    results = BatchTable(spark, dest, _MATCH_SCHEMA)
    watermarks = Folder(spark, f"{settings.checkpoint}/horizons")

    def expire_unmatched_lines(
        new_rows: DataFrame, prior_rows: DataFrame, batch_id: int
    ) -> DataFrame:
        """Advance the topic watermark and return unmatched lines that just expired or arrived already expired."""
        prev_watermark = (
            int(watermarks.read_text(str(batch_id - 1)))
            if watermarks.has(str(batch_id - 1))
            else -(2**63)
        )
        batch_watermark = (
            F.max("delivered")
            - _DELIVERY_TOLERANCE
            - max_lag // timedelta(microseconds=1)
        )
        watermark = (
            new_rows.filter(all_not_null("partition_id"))
            .agg(F.greatest(batch_watermark, F.lit(prev_watermark)))
            .first()[0]
        )
        watermarks.remember(str(batch_id), str(watermark))
        expired = new_rows.union(
            prior_rows.filter(F.col("delivered") >= prev_watermark)
        ).filter(all_not_null("file_name"))
        expired = expired.filter(F.col("delivered") < watermark)
        return _unmatched_lines(
            expired,
            _join_lines_to_messages(
                expired,
                new_rows.union(prior_rows).filter(_candidate_hours_filter(expired)),
            ),
        )

    def join_batch(batch: DataFrame, token: str) -> None:
        history.append(batch.sortWithinPartitions("hour"), token)
        new_rows = history.read_last_commit()
        prior_rows = history.read(before=history.last_number())
        candidates = prior_rows.filter(_candidate_hours_filter(new_rows))
        matches = _join_lines_to_messages(new_rows, new_rows.union(candidates)).union(
            _join_lines_to_messages(candidates, new_rows)
        )
        results.append(
            (
                matches
                if max_lag is None
                else matches.union(
                    expire_unmatched_lines(new_rows, prior_rows, batch_number(token))
                )
            ),
            token,
        )

    return LiveTable(for_each_batch(feeds, join_batch, settings), results.read)


def flush_unmatched_lines(
    spark: SparkSession, dest: str, settings: StreamSettings
) -> DataFrame:
    """Append all pending unmatched lines and return the result table. Call after both feeds have ended."""
    results = BatchTable(spark, dest, _MATCH_SCHEMA)
    lines = (
        BatchTable(spark, f"{settings.checkpoint}/seen", _SEEN_SCHEMA)
        .read()
        .filter(all_not_null("file_name"))
    )
    results.append(_unmatched_lines(lines, results.read()))
    return results.read()


def _candidate_hours_filter(readings: DataFrame) -> Column:
    """Return a filter for the event-time hours that could contain a match for these readings."""
    hours = [
        floor_to(F.col("measured") + offset, HOUR)
        for offset in (-_MEASUREMENT_TOLERANCE, _MEASUREMENT_TOLERANCE)
    ]
    return affected_periods_filter(
        readings.select(F.explode(F.array(*hours)).alias("hour")), "hour"
    )


def _readings_from_lines(lines: DataFrame) -> DataFrame:
    readings = clean_sensor_lines(lines, keep=[*LINE_POSITION, "landed_at"])
    return _select_with_match_times(
        readings.withColumnRenamed("user_id", "reading_index"),
        _LINE_COLUMNS,
        "recorded_at",
        "landed_at",
    )


def _readings_from_messages(messages: DataFrame) -> DataFrame:
    readings = decode_messages(
        messages, [*_JOIN_KEYS, "creation_time", "id"], keep=ENQUEUE_ORDER
    )
    return _select_with_match_times(
        readings, (*_MESSAGE_COLUMNS, *_JOIN_KEYS), "creation_time", "enqueued_time"
    )


def _select_with_match_times(
    readings: DataFrame,
    columns: tuple[str, ...],
    event_time_col: str,
    delivery_time_col: str,
) -> DataFrame:
    times = [
        to_micros(F.col(event_time_col)).alias("measured"),
        to_micros(F.col(delivery_time_col)).alias("delivered"),
    ]
    return readings.filter(all_not_null(*_JOIN_KEYS, event_time_col)).select(
        *columns, *times, hour_start_micros(event_time_col).alias("hour")
    )


def _join_lines_to_messages(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join the sensor lines in ``left`` to the matching messages in ``right``."""
    event_time = F.col("measured")
    delivery_time = F.col("delivered")
    lines = (
        left.filter(all_not_null("file_name"))
        .drop(*_MESSAGE_COLUMNS)
        .withColumn("slot", floor_to(event_time, _TIME_BUCKET_WIDTH))
    )
    candidate_buckets = F.sequence(
        floor_to(event_time - _MEASUREMENT_TOLERANCE, _TIME_BUCKET_WIDTH),
        event_time + _MEASUREMENT_TOLERANCE,
        F.lit(_TIME_BUCKET_WIDTH),
    )
    messages = right.filter(all_not_null("partition_id")).select(
        *_JOIN_KEYS,
        *_MESSAGE_COLUMNS,
        F.explode(candidate_buckets).alias("slot"),
        F.struct(event_time, delivery_time).alias("message"),
    )
    return (
        lines.join(messages, [*_JOIN_KEYS, "slot"])
        .filter(F.abs(event_time - F.col("message.measured")) <= _MEASUREMENT_TOLERANCE)
        .filter(
            F.abs(delivery_time - F.col("message.delivered")) <= _DELIVERY_TOLERANCE
        )
        .select(*_LINE_COLUMNS, *_MESSAGE_COLUMNS)
    )


def _unmatched_lines(lines: DataFrame, matches: DataFrame) -> DataFrame:
    return lines.join(
        matches.select(*LINE_POSITION).distinct(), list(LINE_POSITION), "anti"
    ).select(*_MATCH_SCHEMA.names)


def stream_match_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured sensor lines and topic, and return the lines left-joined to their messages."""
    workspace = Workspace(spark, "match_feeds")
    lines = stream_dataset(spark, data_dir, "sensor_lines", spread=True)
    messages = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    dest = workspace.path("matches")
    settings = workspace.stream("match_feeds")
    match_feeds(lines, messages, dest, settings).finish()
    return flush_unmatched_lines(spark, dest, settings)
