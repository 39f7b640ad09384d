"""Audit the files landed by gateways."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionfeed.functions.payloads import is_blank
from motionfeed.functions.times import from_instant
from motionfeed.operators.codecs import parse_json
from motionfeed.operators.joins import join_per_key
from motionfeed.operators.running import with_prefix_sum
from motionfeed.schemas import SENSOR_RECORD_SCHEMA
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import materialize

_LINE_BLOCK_BITS = (16,)
_HEX_DIGITS_PER_WORD = 15


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's blank and malformed line counts, its time range, and the file it duplicates, if any.

    Duplicates are detected with an order-sensitive content digest. It is aggregated from per-line
    digests, so a file never has to be collected into a single partition, regardless of its size.
    """
    line_stats = materialize(_profile_lines(lines), "line_facts").withColumn(
        "one", F.lit(1)
    )
    numbered = with_prefix_sum(
        line_stats, ["file_name"], "line_no", "one", "lines_before", _LINE_BLOCK_BITS
    )
    hashed = numbered.withColumn(
        "digest", F.sha2(F.concat_ws(":", "lines_before", F.hex("digest")), 256)
    )
    file_stats = hashed.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("line_count"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if("malformed").alias("malformed_lines"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"),
        _xor_digests(F.col("digest")).alias("content"),
    )
    file_stats = materialize(file_stats, "file_facts")
    originals = file_stats.groupBy("content").agg(
        F.min(F.struct("landed_at", "file_name"))["file_name"].alias("original")
    )
    audited = join_per_key(file_stats, originals, ["content"]).withColumn(
        "copy_of", F.nullif("original", "file_name")
    )
    return audited.drop("content", "original")


def _profile_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_json(
        lines,
        StructType([SENSOR_RECORD_SCHEMA["Recorded_At"]]),
        "line_text",
        keep=lines.columns,
    )
    is_blank_line = is_blank(F.col("line_text"))
    return parsed.select(
        "file_name",
        "line_no",
        "landed_at",
        is_blank_line.alias("blank"),
        (~is_blank_line & F.col("json").isNull()).alias("malformed"),
        from_instant(F.col("json.Recorded_At")).alias("recorded_at"),
        F.unhex(F.sha2("line_text", 256)).alias("digest"),
    )


def _xor_digests(hex_digest: Column) -> Column:
    """Aggregate distinct SHA-256 digests by XORing their first 180 bits."""
    starts = range(1, 3 * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD)
    words = [
        F.conv(hex_digest.substr(start, _HEX_DIGITS_PER_WORD), 16, 10).cast("long")
        for start in starts
    ]
    return F.array(*map(F.bit_xor, words))


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every captured sensor file."""
    return audit_files(read_dataset(spark, data_dir, "sensor_lines", spread=True))
