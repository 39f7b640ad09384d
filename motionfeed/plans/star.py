"""Load readings into a star schema: a fact table with device, user and place dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from motionfeed.operators.joins import LookupTable
from motionfeed.operators.readings import decode_messages
from motionfeed.schemas import READING_SCHEMA, READING_COLUMNS
from motionfeed.sinks.batches import BatchTable
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import Workspace, materialize

DIMENSION_COLUMNS = {
    "device_key": ("device", "model"),
    "user_key": ("user_name",),
    "place_key": ("country", "state_province", "city", "postal_code"),
}


class StarSchema:
    """A fact table and three dimensions under one path. All are append-only, so surrogate keys are stable."""

    def __init__(self, spark: SparkSession, path: str):
        key_fields = {key: StructField(key, LongType()) for key in DIMENSION_COLUMNS}
        self.dimensions = {
            key: BatchTable(
                spark,
                f"{path}/{key.removesuffix('_key')}s",
                StructType([key_fields[key], *_reading_fields(columns)]),
            )
            for key, columns in DIMENSION_COLUMNS.items()
        }
        measures = _reading_fields(
            [
                name
                for name in READING_COLUMNS
                if not any(name in columns for columns in DIMENSION_COLUMNS.values())
            ]
        )
        fact_schema = StructType(
            [StructField("load_no", IntegerType()), *key_fields.values(), *measures]
        )
        self.facts = BatchTable(spark, f"{path}/facts", fact_schema)

    def load(self, readings: DataFrame, load_no: int) -> None:
        """Append new dimension values first, then the facts. Idempotent for a given ``load_no``.

        ``readings`` is scanned once per table, so materialize it first if it is expensive to compute.
        """
        if self.facts.last_number(f"load{load_no}") >= 0:
            return
        facts = readings.withColumn("load_no", F.lit(load_no))
        for key, columns in DIMENSION_COLUMNS.items():
            # Wrap the natural key in a struct to make the joins null-safe.
            natural_key = F.struct(*columns).alias("value")
            dimension = self.dimensions[key]
            value_counts = materialize(
                readings.groupBy(natural_key).count(), "used_values"
            )
            next_key = dimension.read().agg(F.max(key) + 1).first()[0] or 0
            new_values = value_counts.join(
                dimension.read().select(natural_key), "value", "anti"
            )
            dimension.append(
                new_values.select(
                    (F.monotonically_increasing_id() + next_key).alias(key), "value.*"
                )
            )
            key_lookup = LookupTable(
                value_counts.join(dimension.read().select(natural_key, key), "value"),
                ["value"],
                weight="count",
            )
            facts = key_lookup.attach(facts.select("*", natural_key)).drop(
                "value", "count"
            )
        self.facts.append(facts, f"load{load_no}")

    def read(self) -> DataFrame:
        """Join the facts to their dimensions. Fact files are listed first, so every fact has its dimension rows."""
        joined = self.facts.read()
        for key, dimension in self.dimensions.items():
            joined = joined.join(dimension.read(), key)
        return joined.select("load_no", *DIMENSION_COLUMNS, *READING_COLUMNS)


def _reading_fields(columns: list[str] | tuple[str, ...]) -> list[StructField]:
    return [READING_SCHEMA[name] for name in columns]


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored readings and then the captured topic into a star schema, and return the denormalized rows."""
    star = StarSchema(spark, Workspace(spark, "star").path("warehouse"))
    star.load(read_dataset(spark, data_dir, "readings"), 1)
    star.load(
        materialize(
            decode_messages(
                read_dataset(spark, data_dir, "topic_messages", spread=True)
            ),
            "decoded",
        ),
        2,
    )
    return star.read()
