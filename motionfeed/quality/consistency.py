"""Consistency checks on the stored table: label corrections and city spelling variants."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionfeed.functions.rows import all_not_null
from motionfeed.sources.datasets import read_dataset


def count_corrections(readings: DataFrame) -> DataFrame:
    """Count how often a reading's original label is later replaced by another.

    If both labels arrived in the same second, their order is ambiguous. These ``ties`` are counted
    separately, with the smaller label as ``from_gt``. ``share`` is corrections plus ties as a fraction of all
    readings of ``from_gt``, which indicates how reliable the label is.
    """
    labels = readings.filter(all_not_null("id", "arrival_time", "gt")).groupBy(
        "id", "gt"
    )
    arrivals = labels.agg(
        F.struct(F.min("arrival_time").alias("time"), "gt").alias("arrival")
    )
    per_id = arrivals.groupBy("id").agg(
        F.min("arrival").alias("first"), F.max("arrival").alias("last")
    )
    is_tie = F.col("first.time") == F.col("last.time")
    transitions = per_id.groupBy(
        F.col("first.gt").alias("from_gt"), F.col("last.gt").alias("to_gt")
    ).agg(F.count_if(~is_tie).alias("corrections"), F.count_if(is_tie).alias("ties"))
    id_count = F.col("corrections") + F.col("ties")
    share = id_count / F.sum(id_count).over(Window.partitionBy("from_gt"))
    return transitions.withColumn("share", share).filter(
        F.col("from_gt") != F.col("to_gt")
    )


def standard_cities(readings: DataFrame) -> DataFrame:
    """Map each spelling of a city to ``standard_city``, the most frequent spelling in the same state.

    Spellings match if they differ only in case, surrounding whitespace or Unicode normalization form.
    Matching is accent-sensitive. Ties go to the first spelling in code point order.
    """
    spellings = (
        readings.filter(all_not_null("city"))
        .groupBy("country", "state_province", "city")
        .count()
    )
    whitespace = F.lit(" \t\r\n")
    city_window = Window.partitionBy(
        "country", "state_province", F.collate(F.trim("city", whitespace), "UNICODE_CI")
    )
    most_frequent = F.first("city").over(city_window.orderBy(F.desc("count"), "city"))
    return spellings.withColumn(
        "standard_city", F.trim(most_frequent, whitespace)
    ).withColumnRenamed("count", "row_count")


def label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which activity labels in the stored table were corrected, and to what."""
    return count_corrections(read_dataset(spark, data_dir, "readings"))


def standardize_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table that maps every stored spelling of a city to its standard name."""
    return standard_cities(read_dataset(spark, data_dir, "readings"))
