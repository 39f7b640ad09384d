"""Live SQL views of running streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.sinks.batches import BatchTable, for_each_batch
from motionfeed.streaming.control import LiveTable, StreamSettings


def sink_view(
    df: DataFrame, settings: StreamSettings, path: str | None = None
) -> LiveTable:
    """Expose a stream's committed output as a temporary view named after the stream.

    Rows are stored in a table at ``path`` (under the checkpoint by default), so the view is not
    limited by memory. Each query sees all fully committed micro-batches without a refresh.
    """
    if not settings.name:
        raise ValueError("a live view takes its name from the stream, which has none")
    spark = df.sparkSession
    table = BatchTable(spark, path or f"{settings.checkpoint}/view", df.schema)
    # Commit an empty batch so the schema can be inferred before any data arrives.
    empty_df = spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
    )
    table.append(empty_df, "columns")
    # Define the view in SQL so the file listing is refreshed on every query.
    columns = ", ".join(map(_quoted, df.columns))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {_quoted(settings.name)} "
        f"AS SELECT {columns} FROM parquet.{_quoted(table.folder.path)}"
    )
    query = for_each_batch(df, table.append, settings)
    return LiveTable(
        query, lambda: query_view(spark, f"SELECT * FROM {_quoted(settings.name)}")
    )


def query_view(spark: SparkSession, sql: str) -> DataFrame:
    """Run batch SQL over live views, using a snapshot of the micro-batches committed so far."""
    return spark.sql(sql)


def _quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
