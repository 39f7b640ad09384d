"""Ingest the JSON Lines files that gateways write to a landing directory."""

from dataclasses import asdict, dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.payloads import is_blank
from motionfeed.operators.readings import clean_sensor_records
from motionfeed.schemas import SENSOR_RECORD_SCHEMA
from motionfeed.session import task_slots
from motionfeed.sinks.tables import append_table, sink_parquet
from motionfeed.sinks.views import query_view, sink_view
from motionfeed.sources.datasets import read_dataset
from motionfeed.sources.files import stream_json
from motionfeed.sources.replay import land_dataset, land_lines
from motionfeed.sources.tables import read_table
from motionfeed.storage import Folder
from motionfeed.streaming.control import (
    BatchProgress,
    ProgressLog,
    StreamSettings,
    batch_progress,
    drain,
    run_for,
)
from motionfeed.workspace import Workspace

_REPLAY_INTERVAL = "100 milliseconds"

_PROGRESS_SCHEMA = pa.schema(
    {
        "batch_no": pa.int64(),
        "landed_date": pa.date32(),
        "input_rows": pa.int64(),
        "total_rows": pa.int64(),
        "duration_ms": pa.int64(),
        "rows_per_second": pa.float64(),
    }
)


@dataclass(frozen=True)
class IngestRun:
    """Result of a bounded ingest run: whether it caught up, its batch progress and the output rows."""

    caught_up: bool
    progress: list[BatchProgress]
    rows: DataFrame


def stream_sensor_files(
    spark: SparkSession, src: str, max_files: int | None = 1
) -> DataFrame:
    """Stream cleaned readings from a landing directory, one row per non-blank line."""
    return clean_sensor_records(
        stream_json(spark, src, SENSOR_RECORD_SCHEMA, max_files)
    )


def ingest_activity(
    spark: SparkSession,
    src: str,
    dest: str,
    checkpoint: str,
    name: str = "sensor_ingest",
    max_files: int | None = 1,
    trigger: str | None = "3 seconds",
    timeout: float | None = 300,
    until_caught_up: bool = False,
) -> IngestRun:
    """Append landed sensor files to a Parquet table for at most ``timeout`` seconds.

    The stream polls for new files until the timeout or, with ``until_caught_up``, stops as soon as
    none remain. The next run with the same checkpoint resumes where this one stopped.
    """
    settings = StreamSettings(checkpoint, name, trigger)
    with ProgressLog(spark, name) as progress:
        table = sink_parquet(stream_sensor_files(spark, src, max_files), dest, settings)
        caught_up = (
            drain(table.query, timeout=timeout)
            if until_caught_up
            else run_for(table.query, timeout)
        )
        return IngestRun(caught_up, progress.batches(table.query), table.read())


def ingest_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the captured sensor lines, ingest them in bounded runs and return the Parquet table.

    All files are available up front, so each batch reads one file per task slot on a short trigger interval.
    """
    workspace = Workspace(spark, "ingest")
    landing_path = land_dataset(
        spark, data_dir, "sensor_lines", workspace.path("landing")
    )
    settings = workspace.stream("sensor_ingest")
    while True:
        run = ingest_activity(
            spark,
            landing_path,
            workspace.path("readings"),
            settings.checkpoint,
            settings.name,
            max_files=task_slots(spark),
            trigger=_REPLAY_INTERVAL,
            until_caught_up=True,
        )
        if run.caught_up:
            return run.rows
        if not run.progress:
            raise TimeoutError(
                "the ingest stream finished no batch in the time allowed"
            )


def query_live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured sensor lines into a live view and select all rows while the stream is active."""
    workspace = Workspace(spark, "live_view")
    landing_path = land_dataset(
        spark, data_dir, "sensor_lines", workspace.path("landing")
    )
    readings = stream_sensor_files(spark, landing_path, task_slots(spark))
    with sink_view(readings, workspace.stream("sensor_readings", trigger=None)) as view:
        view.query.processAllAvailable()
        return query_view(spark, f"SELECT * FROM {view.query.name}")


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, second_run_from: str = "2025-04-04"
) -> DataFrame:
    """Ingest the captured lines in three scheduled runs that share a checkpoint, tagging rows with ``run_no``.

    The first run processes lines that landed before ``second_run_from``, the second processes the rest,
    and the third finds no new data.
    """
    workspace = Workspace(spark, "scheduled_ingest")
    landing_path = workspace.path("landing")
    lines = read_dataset(spark, data_dir, "sensor_lines", spread=True)
    is_before_cutoff = F.col("landed_at") < F.lit(second_run_from).cast("timestamp_ntz")

    def run_ingest(run_no: int) -> DataFrame:
        readings = stream_sensor_files(
            spark, landing_path, task_slots(spark)
        ).withColumn("run_no", F.lit(run_no))
        return sink_parquet(
            readings, workspace.path("readings"), workspace.stream("sensor_ingest")
        ).finish()

    land_lines(lines.filter(is_before_cutoff), landing_path)
    run_ingest(1)
    land_lines(lines.filter(~is_before_cutoff), landing_path)
    run_ingest(2)
    return run_ingest(3)


def report_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each day's captured lines as one micro-batch and return the query's progress metrics per batch."""
    workspace = Workspace(spark, "daily_ingest")
    pending_dir = Folder(spark, workspace.path("waiting"))
    landing_dir = Folder(spark, workspace.path("landing"))
    lines = read_dataset(spark, data_dir, "sensor_lines").filter(
        ~is_blank(F.col("line_text"))
    )
    dated_lines = lines.select(
        F.col("landed_at").cast("date").alias("landed_date"), "line_text"
    )
    dated_lines.write.partitionBy("landed_date").text(pending_dir.path)

    landing_dir.create()
    readings = stream_sensor_files(spark, landing_dir.path, max_files=None)
    reports, total_rows = [], 0
    with sink_parquet(
        readings,
        workspace.path("readings"),
        workspace.stream("daily_ingest", trigger=None),
    ) as table:
        for partition_name in pending_dir.names("landed_date=*"):
            # Move the whole partition in a single rename so that no batch sees a partial day.
            landing_dir.move_in(pending_dir.child(partition_name), partition_name)
            table.query.processAllAvailable()
            batch = batch_progress(table.query)[-1]
            total_rows += batch.input_rows
            landed_date = date.fromisoformat(partition_name.partition("=")[2])
            reports.append(
                {**asdict(batch), "landed_date": landed_date, "total_rows": total_rows}
            )

    progress = spark.createDataFrame(pa.Table.from_pylist(reports, _PROGRESS_SCHEMA))
    append_table(progress, workspace.path("progress"))
    return read_table(spark, workspace.path("progress"), schema=progress.schema)
