"""Shared Spark utilities for the corpus operators: document keys, size-bounded Arrow batches and spans."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from motionfeed.llm.arrays import counts_to_offsets, chunk_by_weight, mark_run_starts
from motionfeed.session import session_settings
from motionfeed.workspace import materialize

# A document is keyed by its id and a short hash of its text, which distinguishes texts that share an id.
DOC_KEY = ["doc_id", "version"]

# Target bytes of text per Python function call. The function's working arrays are tens of times larger.
BATCH_BYTES = 2**20
_ROW_BYTES = 16
_ARROW_BATCH_BYTES = "4m"

Columns = Mapping[str, np.ndarray | pa.Array | list]


def materialize_step(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to shared storage and let Spark clean up its upstream shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` from rows with a non-null id."""
    return docs.where(F.col("doc_id").isNotNull()).select(*_doc_key_columns(), "text")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Deduplicate documents by ``DOC_KEY`` and left join ``findings``, shuffling the texts only once.

    Columns other than ``text`` are nested in ``rest`` to avoid name collisions with the findings. If duplicates
    differ in those columns, an arbitrary row is kept. Rows with a null id are all kept, with null findings.
    """
    keyed = docs.select(*_doc_key_columns(), "text", F.struct("*").alias("rest"))
    keyed = keyed.withColumn("rest", F.col("rest").dropFields("text"))
    joined = (
        keyed.where(F.col("doc_id").isNotNull())
        .dropDuplicates(DOC_KEY)
        .join(findings, DOC_KEY, "left")
    )
    return joined.unionByName(
        keyed.where(F.col("doc_id").isNull()), allowMissingColumns=True
    )


def restore_document_columns(
    joined: DataFrame, original: DataFrame, text: Column
) -> DataFrame:
    """Project the output of ``join_findings`` back to the columns of ``original``, using the given text."""
    return joined.select(
        *(
            (text if name == "text" else F.col("rest")[name]).alias(name)
            for name in original.columns
        )
    )


def merge_spans(spans: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans, grouped by document and ``extra_keys``."""
    group_keys = [*DOC_KEY, *extra_keys]
    window = Window.partitionBy(group_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.repartition(*DOC_KEY).withColumn(
        "opening",
        F.when(prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")),
    )
    forward_filled = marked.withColumn("opening", F.max("opening").over(window))
    return forward_filled.groupBy(*group_keys, F.col("opening").alias("start")).agg(
        F.max("end").alias("end")
    )


def collect_merged_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans and collect them into a sorted ``spans`` array."""
    return (
        merge_spans(spans)
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def bind_once(column: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(column)`` via a lambda variable, for expressions that slice a binary column many times.

    Spark copies a binary column on every read, but does not copy a lambda variable. Without this, the
    cost would be quadratic in the length of the text.
    """
    return F.transform(F.array(column), func)[0]


def batch_udf(
    func: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. It receives arrays of about ``batch_bytes`` and returns one value per row."""
    _limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = chunk_by_weight(_estimate_row_bytes(columns), batch_bytes)
        results = [
            func(*(column[start:end] for column in columns)).cast(arrow_type)
            for start, end in chunks
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of about ``batch_bytes``, without a shuffle. It may return any number of rows."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in chunk_by_weight(
                _estimate_row_bytes(batch.columns), batch_bytes
            ):
                yield func(batch[start:end])

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Repartition by integer ``keys`` and call ``func`` with batches of complete groups and their offsets.

    Unlike ``applyInArrow``, this avoids one call per group. The caller must ensure that no group is large.
    """

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, keys):
            offsets = _group_offsets(batch, keys)
            group_bytes = np.diff(
                counts_to_offsets(_estimate_row_bytes(batch.columns))[offsets]
            )
            for start, end in chunk_by_weight(group_bytes, batch_bytes):
                yield from func(
                    batch[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                )

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and cast its output columns to ``schema``."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    pa.array(columns[field.name]).cast(field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )

    return df.mapInArrow(apply, schema)


def _doc_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long"),
        F.hash(F.coalesce("text", F.lit(""))).alias("version"),
    ]


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no group crosses a batch boundary."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = _group_offsets(batch, keys)[-2]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return np.append(
        np.flatnonzero(mark_run_starts(*(batch[key].to_numpy() for key in keys))),
        len(batch),
    )


def _estimate_row_bytes(columns: Sequence[pa.Array]) -> np.ndarray:
    sizes = np.full(len(columns[0]), _ROW_BYTES)
    for column in columns:
        if pa.types.is_list(column.type):
            sizes += 4 * column.value_lengths().fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches between Spark and Python, unless the session already sets a limit.

    DataFrames are evaluated lazily, so the setting must stay in effect after the call returns.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, _ARROW_BATCH_BYTES)
