"""Connected components of users linked by shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.functions.rows import all_not_null
from motionfeed.operators.components import connected_components
from motionfeed.operators.joins import join_per_key
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import materialize


def user_groups(readings: DataFrame) -> DataFrame:
    """Return each user's group, identified by its minimum user name, with the group's user and device counts.

    Each user of a device is linked only to that device's representative (its minimum user name), so the
    number of edges grows linearly rather than quadratically with the number of users sharing it.
    """
    user_devices = materialize(
        readings.filter(all_not_null("user_name"))
        .select("user_name", "device")
        .distinct(),
        "uses",
    )
    representatives = (
        user_devices.filter(all_not_null("device"))
        .groupBy("device")
        .agg(F.min("user_name").alias("keeper"))
    )
    edges = join_per_key(user_devices, representatives, ["device"], "left")
    components = connected_components(edges, "user_name", "keeper").toDF(
        "user_name", "root"
    )

    # Each device has exactly one representative ("keeper"), so counting by representative avoids double counting.
    device_counts = edges.groupBy("user_name").agg(
        F.count_if(F.col("user_name") == F.col("keeper")).alias("kept")
    )
    members = device_counts.join(components, "user_name", "left").withColumn(
        "group_name", F.coalesce("root", "user_name")
    )
    group_sizes = members.groupBy("group_name").agg(
        F.count("*").alias("group_users"), F.sum("kept").alias("group_devices")
    )
    return join_per_key(members, group_sizes, ["group_name"]).select(
        "user_name", *group_sizes.columns
    )


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users linked by shared devices in the stored readings."""
    return user_groups(read_dataset(spark, data_dir, "readings"))
