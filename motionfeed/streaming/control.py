"""Start, monitor and stop streaming queries."""

import logging
import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from motionfeed.operators.ordering import PREVIEW_ROWS, preview
from motionfeed.session import is_local, session_settings, task_slots
from motionfeed.storage import Folder

log = logging.getLogger(__name__)

ONCE = "once"
AVAILABLE_NOW = "available_now"

# Use RocksDB so state can exceed the executor heap. With changelog checkpointing, each micro-batch
# uploads only its state changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk, Spark's default checkpoint file manager spawns several subprocesses per file rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    checkpoint: a directory on shared storage. Restarts resume from it without data loss or duplicates.
    name: the query name, used to list and stop the query.
    trigger: None runs micro-batches back to back, and an interval such as "3 seconds" runs them
        on a schedule. "available_now" processes all available data within the source's rate
        limit, then stops. "once" does so in a single batch, ignoring the limit.
    continuous: a checkpoint interval that enables continuous processing instead of micro-batches.
    """

    checkpoint: str
    name: str | None = None
    trigger: str | None = None
    continuous: str | None = None

    def __post_init__(self):
        if self.trigger and self.continuous:
            raise ValueError("a stream has either a batch trigger or a continuous one")

    def trigger_arguments(self) -> dict[str, str | bool]:
        if self.continuous:
            return {"continuous": self.continuous}
        if self.trigger == ONCE:
            return {"once": True}
        if self.trigger == AVAILABLE_NOW:
            return {"availableNow": True}
        return {"processingTime": self.trigger or "0 seconds"}


@dataclass(frozen=True)
class LiveTable:
    """A running query paired with a reader for its committed output.

    As a context manager, it drains the query on normal exit and stops it on error.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Process all available data, stop the query and return its output."""
        drain(self.query)
        return self.read()

    def preview(self, n: int = PREVIEW_ROWS) -> DataFrame:
        """Return up to ``n`` arbitrary rows from the committed output."""
        return preview(self.read(), n)

    def viewed(self, transform: Callable[[DataFrame], DataFrame]) -> "LiveTable":
        """Return a ``LiveTable`` for the same query that applies ``transform`` on every read."""
        return LiveTable(self.query, lambda: transform(self.read()))

    def __enter__(self) -> "LiveTable":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            drain(self.query)
        else:
            self.query.stop()


@dataclass(frozen=True)
class BatchProgress:
    batch_no: int
    input_rows: int
    duration_ms: int
    rows_per_second: float


def start_stream(
    df: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query with the destination set by ``configure_sink``. All sinks use this entry point."""
    spark = df.sparkSession
    writer = (
        configure_sink(df.writeStream)
        .outputMode(output_mode)
        .option("checkpointLocation", settings.checkpoint)
        .trigger(**settings.trigger_arguments())
    )
    if settings.name:
        writer = writer.queryName(settings.name)
    defaults = _stream_defaults(spark, settings)
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, missing_conf):
        return writer.start()


def _stream_defaults(spark: SparkSession, settings: StreamSettings) -> dict[str, str]:
    """Return the default SQL configuration for a stream. Session settings take precedence."""
    defaults = dict(_STATE_STORE_CONF)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(task_slots(spark))
    if settings.trigger == AVAILABLE_NOW:
        defaults["spark.sql.streaming.numRecentProgressUpdates"] = str(2**31 - 1)
    if Folder(spark, settings.checkpoint).scheme() == "file":
        defaults |= _MOUNTED_CHECKPOINT_CONF
    return defaults


def drain(query: StreamingQuery, timeout: float | None = None) -> bool:
    """Process all available data, then stop the query. Query failures are propagated.

    Returns False if ``timeout`` seconds elapse first. If the source never goes idle, the query
    catches up only with the "available_now" trigger.
    """
    timed_out = threading.Event()

    def stop_on_timeout() -> None:
        timed_out.set()
        query.stop()

    timer = threading.Timer(timeout, stop_on_timeout)
    if timeout is not None:
        timer.start()
    try:
        query.processAllAvailable()
    finally:
        timer.cancel()
        query.stop()
    query.awaitTermination()
    return not timed_out.is_set()


def run_for(query: StreamingQuery, timeout: float | None) -> bool:
    """Run a query for at most ``timeout`` seconds and return whether it terminated before the timeout."""
    try:
        return query.awaitTermination(timeout) is not False
    finally:
        query.stop()


def active_streams(spark: SparkSession) -> dict[str, str | None]:
    """Return a mapping of active query IDs to query names."""
    return {query.id: query.name for query in spark.streams.active}


def stop_streams(spark: SparkSession, name: str | None = None) -> None:
    """Stop the named query, or all active queries in the session if ``name`` is None."""
    for query in spark.streams.active:
        if name is None or query.name == name:
            query.stop()


def batch_progress(query: StreamingQuery) -> list[BatchProgress]:
    """Return row counts and timings for a query's micro-batches, excluding idle triggers.

    Bounded runs retain all progress reports. Unbounded runs retain the last 100; see ``ProgressLog``.
    """
    return _parse_progress_reports(query.recentProgress)


class ProgressLog(StreamingQueryListener):
    """A listener that logs and records each completed micro-batch of the query ``name`` within a ``with`` block."""

    def __init__(self, spark: SparkSession, name: str):
        self._streams, self._name = spark.streams, name
        self._recorded: dict[int, BatchProgress] = {}

    def __enter__(self) -> "ProgressLog":
        self._streams.addListener(self)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._streams.removeListener(self)

    def batches(self, query: StreamingQuery) -> list[BatchProgress]:
        """Return progress for all micro-batches in the run, including those whose listener events are pending."""
        self._record(query.recentProgress)
        return [batch for _, batch in sorted(self._recorded.items())]

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self._name:
            self._record([event.progress])

    def onQueryTerminated(self, event) -> None:
        pass

    def _record(self, reports: Iterable[StreamingQueryProgress]) -> None:
        for batch in _parse_progress_reports(reports):
            if self._recorded.setdefault(batch.batch_no, batch) is batch:
                log.info("%s: %s", self._name, batch)


def _parse_progress_reports(
    reports: Iterable[StreamingQueryProgress],
) -> list[BatchProgress]:
    return [
        BatchProgress(
            report.batchId,
            report.numInputRows,
            report.batchDuration,
            report.processedRowsPerSecond,
        )
        for report in reports
        if "addBatch" in report.durationMs
    ]
