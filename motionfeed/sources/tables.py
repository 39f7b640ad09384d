"""Readers for path-based tables in Parquet (the default) or any format with an installed connector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from motionfeed.sinks.batches import COMMIT_COLUMN
from motionfeed.sinks.upserts import UpsertTable
from motionfeed.sinks.versioned import VersionedTable
from motionfeed.storage import Folder

# Formats stored as plain directories of files, with no transaction log.
FILE_FORMATS = ("parquet", "orc", "json", "avro")


def rate_limit_options(
    max_files: int | None = None, max_bytes: int | None = None
) -> dict[str, str]:
    """Return the source options that limit the files or bytes per micro-batch."""
    limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": max_bytes}
    return {option: str(limit) for option, limit in limits.items() if limit is not None}


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that ingests every new file regardless of modification time.

    By default Spark skips files over a week older than the newest, which often excludes moved or copied files.
    """
    return spark.readStream.option("maxFileAge", "3650000d")


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table's committed rows, using the current snapshot for upsert and versioned tables.

    If a schema is given, an empty directory returns an empty DataFrame.
    """
    if fmt not in FILE_FORMATS:
        return spark.read.format(fmt).load(path)
    if upsert_table := UpsertTable.at(spark, path):
        return upsert_table.read().select(*(schema.names if schema else ["*"]))
    if Folder(spark, path).last_generation():
        return VersionedTable(spark, path, schema, fmt).read()
    return spark.read.load(
        path, fmt, schema, recursiveFileLookup=not _is_partitioned(spark, path)
    )


def stream_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files: int | None = None,
    max_bytes: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream a table's existing rows and any subsequent appends."""
    limits = rate_limit_options(max_files, max_bytes)
    if fmt not in FILE_FORMATS:
        return spark.readStream.load(path, fmt, **limits)
    if UpsertTable.at(spark, path) or Folder(spark, path).last_generation():
        raise ValueError(
            f"{path} replaces rows, which a stream of appends cannot follow; merge it instead"
        )
    reader = file_stream(spark).options(
        recursiveFileLookup=not _is_partitioned(spark, path), **limits
    )
    return reader.load(
        streamable_path(spark, path), fmt, schema or read_table(spark, path, fmt).schema
    )


def streamable_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams accept only directories and globs."""
    if not Folder(spark, path).is_file():
        return path
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether a table has Hive-style partition directories, as opposed to commit directories."""
    subdir = Folder(spark, path).last_name("*=*")
    return subdir is not None and not subdir.startswith(f"{COMMIT_COLUMN}=")
