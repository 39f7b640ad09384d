"""Jobs that sort and preview readings, newest first."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionfeed.operators.ordering import (
    latest_arrival_first,
    preview,
    sort_latest_first,
)
from motionfeed.operators.readings import clean_sensor_lines
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import materialize


def sorted_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all cleaned sensor readings by recording time, newest first, and add ``time_rank``."""
    readings = clean_sensor_lines(
        read_dataset(spark, data_dir, "sensor_lines", spread=True)
    )
    return sort_latest_first(
        materialize(readings, "sensor_readings"), "recorded_at", rank="time_rank"
    )


def preview_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest stored readings by arrival time. A per-partition top-N avoids a full sort."""
    sort_order = latest_arrival_first()
    latest = preview(read_dataset(spark, data_dir, "readings").orderBy(sort_order))
    return latest.select(
        F.row_number().over(Window.orderBy(sort_order)).alias("row_no"), "*"
    )
