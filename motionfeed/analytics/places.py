"""Location analytics: geographic rollups, device location history and location enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.rows import all_not_null
from motionfeed.functions.times import DAY, from_micros, to_micros
from motionfeed.operators.joins import join_as_of
from motionfeed.operators.readings import clean_sensor_lines, decode_messages
from motionfeed.operators.timeline import find_runs
from motionfeed.schemas import ENQUEUE_ORDER, LINE_POSITION
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import materialize

REGION_COLUMNS = ("country", "state_province", "city")
LOCATION_COLUMNS = (*REGION_COLUMNS, "postal_code")


def roll_up_locations(readings: DataFrame) -> DataFrame:
    """Count readings, devices and users per city, state, country and overall.

    ``depth`` is the number of location columns in the grouping set. It distinguishes subtotals from null locations.
    """
    # Pre-aggregate so that the rollup and distinct counts do not expand every raw reading.
    reading_counts = readings.groupBy(*REGION_COLUMNS, "device", "user_name").count()
    depth = len(REGION_COLUMNS) - F.bit_count(F.grouping_id())
    rollup_counts = reading_counts.rollup(*REGION_COLUMNS).agg(
        depth.alias("depth"),
        F.sum("count").alias("row_count"),
        F.count_distinct("device").alias("devices"),
        F.count_distinct("user_name").alias("users"),
    )
    # A rollup of empty input returns no rows, so add a row of zeros to guarantee a grand total.
    metric_columns = ["row_count", "devices", "users"]
    zero_total = readings.sparkSession.range(1).select(
        *[F.lit(0).alias(name) for name in ["depth", *metric_columns]]
    )
    counts_with_total = rollup_counts.unionByName(zero_total, allowMissingColumns=True)
    return counts_with_total.groupBy("depth", *REGION_COLUMNS).agg(
        *[F.max(name).alias(name) for name in metric_columns]
    )


def location_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 location history per device. Each row is valid from its first reading until the next row."""
    nulls_last_keys = [
        expr
        for name in LOCATION_COLUMNS
        for expr in (F.col(name).isNull(), F.col(name))
    ]
    device_locations = (
        readings.filter(all_not_null("device", "creation_time", "country"))
        .groupBy("device", to_micros(F.col("creation_time")).alias("time"))
        .agg(F.min(F.struct(nulls_last_keys)).alias("place"))
        .select("device", "time", *[f"place.{name}" for name in LOCATION_COLUMNS])
    )
    return find_runs(
        device_locations, ["device"], "time", LOCATION_COLUMNS, max_gap=None
    ).select(
        "device",
        from_micros(F.col("first")).alias("valid_from"),
        from_micros(F.col("next_first")).alias("valid_to"),
        *LOCATION_COLUMNS,
        "samples",
    )


def enrich_lines_with_location(
    lines: DataFrame, messages: DataFrame, max_age: int = DAY
) -> DataFrame:
    """Enrich each sensor line with its device's latest location from the topic, using an as-of join.

    The location fix must be at most ``max_age`` microseconds older than the line. If several fixes
    have the same event time, the last one enqueued is used.
    """
    cleaned_lines = clean_sensor_lines(lines, keep=LINE_POSITION).select(
        *LINE_POSITION, "device", "recorded_at"
    )
    timestamped_lines = materialize(cleaned_lines, "recorded").withColumn(
        "time", to_micros(F.col("recorded_at"))
    )
    decoded_messages = decode_messages(
        messages, ["device", "creation_time", "country", "city"], keep=ENQUEUE_ORDER
    )
    location_fixes = decoded_messages.filter(all_not_null("country")).select(
        "device",
        to_micros(F.col("creation_time")).alias("time"),
        F.struct(
            *ENQUEUE_ORDER, F.col("creation_time").alias("fix_time"), "country", "city"
        ).alias("fix"),
    )
    enriched_lines = join_as_of(
        timestamped_lines, location_fixes, ["device"], "time", "fix", max_age
    )
    return enriched_lines.select(
        *cleaned_lines.columns, "fix.fix_time", "fix.country", "fix.city"
    )


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored readings by location, with subtotals."""
    return roll_up_locations(read_dataset(spark, data_dir, "readings"))


def device_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's location history from the stored readings."""
    return location_history(read_dataset(spark, data_dir, "readings"))


def locate_file_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the captured sensor lines with device locations from the captured topic messages."""
    lines = read_dataset(spark, data_dir, "sensor_lines", spread=True)
    return enrich_lines_with_location(
        lines, read_dataset(spark, data_dir, "topic_messages", spread=True)
    )
