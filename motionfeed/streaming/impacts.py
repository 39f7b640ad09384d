"""Impact alerts, throttled by a cooldown after each alert."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.motion import magnitude
from motionfeed.functions.rows import all_not_null
from motionfeed.functions.times import from_micros, to_micros
from motionfeed.operators.joins import join_per_key
from motionfeed.operators.readings import decode_messages
from motionfeed.operators.throttle import throttle
from motionfeed.schemas import AXES, ENQUEUE_ORDER, MESSAGE_POSITION
from motionfeed.sinks.batches import BatchTable, for_each_batch
from motionfeed.sinks.upserts import TOMBSTONE_COLUMN, UpsertTable
from motionfeed.sources.datasets import stream_dataset
from motionfeed.streaming.control import LiveTable, StreamSettings
from motionfeed.workspace import Workspace


def alert_on_impacts(
    messages: DataFrame,
    dest: str,
    settings: StreamSettings,
    threshold: float = 25,
    cooldown: timedelta = timedelta(seconds=10),
) -> LiveTable:
    """Start a stream that alerts on impacts of at least ``threshold`` m/s^2, throttled per device.

    Impacts within ``cooldown`` of the device's last alert are suppressed and counted in that alert's
    ``held_back`` column. All impacts are stored in a table under the checkpoint, and each batch recomputes
    the alerts of its devices from their earliest new impact onward. An out-of-order impact from a
    lagging partition is therefore still included, and later alerts are corrected.
    """
    readings = decode_messages(
        messages, ["device", *AXES], keep=ENQUEUE_ORDER
    ).withColumn("magnitude", magnitude())
    impacts = readings.filter(
        all_not_null("device") & (F.col("magnitude") >= threshold)
    ).select(
        *MESSAGE_POSITION,
        "device",
        to_micros(F.col("enqueued_time")).alias("time"),
        "magnitude",
    )
    spark = messages.sparkSession
    cooldown_micros = cooldown // timedelta(microseconds=1)
    history = BatchTable(spark, f"{settings.checkpoint}/knocks", impacts.schema)
    alert_schema = impacts.withColumns(
        {"knocks": F.lit(1).cast("long"), TOMBSTONE_COLUMN: F.lit(False)}
    ).schema
    alerts = UpsertTable(spark, dest, alert_schema, ["time", *MESSAGE_POSITION])

    def update_alerts(batch: DataFrame, token: str) -> None:
        history.append(batch, token)
        new_impacts = history.read_last_commit()
        min_time = new_impacts.agg(F.min("time")).first()[0]
        if min_time is not None:
            changed_since = new_impacts.groupBy("device").agg(
                F.min("time").alias("since")
            )
            is_recent = F.col("time") >= min_time - cooldown_micros
            existing_alerts = join_per_key(
                alerts.read(is_recent), changed_since, ["device"]
            )
            existing_alerts = existing_alerts.filter(
                F.col("time") >= F.col("since") - cooldown_micros
            )
            alerts.revise(
                existing_alerts,
                _compute_alerts(
                    history.read().filter(is_recent),
                    changed_since,
                    existing_alerts,
                    cooldown_micros,
                ),
                token,
            )

    return LiveTable(
        for_each_batch(impacts, update_alerts, settings), alerts.read
    ).viewed(_format_alerts)


def _compute_alerts(
    impacts: DataFrame,
    changed_since: DataFrame,
    existing_alerts: DataFrame,
    cooldown_micros: int,
) -> DataFrame:
    """Recompute each device's alerts from its ``since`` time, or from the alert still in cooldown at that time."""
    start_times = (
        changed_since.union(existing_alerts.select("device", "time"))
        .groupBy("device")
        .agg(F.min("since").alias("start"))
    )
    impacts_by_time = (
        join_per_key(impacts, start_times, ["device"])
        .filter(F.col("time") >= F.col("start"))
        .hint("rebalance")
        .groupBy("device", "time")
        .agg(
            F.min(F.struct(*MESSAGE_POSITION, "magnitude")).alias("first"),
            F.count("*").alias("knocks"),
        )
    )
    return throttle(
        impacts_by_time.select("device", "time", "first.*", "knocks"),
        ["device"],
        "time",
        "knocks",
        cooldown_micros,
    )


def _format_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        *MESSAGE_POSITION,
        "device",
        from_micros(F.col("time")).alias("enqueued_time"),
        "magnitude",
        (F.col("knocks") - 1).alias("held_back"),
    )


def stream_impact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured topic and return the final impact alerts."""
    workspace = Workspace(spark, "impact_alerts")
    messages = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    return alert_on_impacts(
        messages, workspace.path("alerts"), workspace.stream("impact_alerts")
    ).finish()
