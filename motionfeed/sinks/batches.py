"""Exactly-once appends for ``foreachBatch``, which may replay a batch after a failure."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from motionfeed.storage import Folder
from motionfeed.streaming.control import LiveTable, StreamSettings, start_stream

COMMIT_COLUMN = "commit"

# Text formats would otherwise truncate timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Options for tables read with ``affected_periods_filter``. A page is the smallest unit a scan can skip.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}
_MAX_RANGES = 64


class BatchTable:
    """A file-based table with one ``commit=NUMBER-TOKEN`` folder per append.

    A folder becomes visible only once complete, and appending with an already committed token writes
    nothing. A single writer is assumed, so a stream lists the table only for its first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        fmt: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self.folder.create()
        self._fmt, self._options = fmt, options or {}
        self._newest: tuple[int, str] | None = None

    def last_number(self, token_glob: str = "*") -> int:
        """Return the zero-based number of the latest commit whose token matches the glob, or -1 if none does."""
        name = self.folder.last_name(f"{COMMIT_COLUMN}=*-{token_glob}")
        return commit_number(name) if name else -1

    def append(
        self, df: DataFrame, token: str | None = None, max_file_rows: int | None = None
    ) -> str | None:
        """Append ``df`` and return the new commit's name, or None if the token is already committed."""
        token = token or uuid4().hex
        is_consecutive = self._newest is not None and _is_next_batch(
            token, self._newest[1]
        )
        if not is_consecutive and self.last_number(token) >= 0:
            # Still evaluate the batch, since a stateful stream saves its state only during evaluation.
            df.write.format("noop").mode("append").save()
            return None
        number = (self._newest[0] if is_consecutive else self.last_number()) + 1
        writer = (
            df.select(*self.schema.names)
            .write.format(self._fmt)
            .options(**{**_MICROSECOND_TIMESTAMP_OPTIONS, **self._options})
        )
        name = f"{COMMIT_COLUMN}={_zero_pad(number)}-{token}"
        self.folder.publish(
            name, writer.option("maxRecordsPerFile", max_file_rows or 0).save
        )
        self._newest = number, token
        return name

    def read(self, before: int | None = None) -> DataFrame:
        """Read all commits, or those with a number below ``before``."""
        df = self._load([self.folder.path])
        return (
            df
            if before is None
            else df.filter(F.col(COMMIT_COLUMN) < _zero_pad(before))
        ).drop(COMMIT_COLUMN)

    def read_last_commit(self) -> DataFrame:
        return self.read_commits(self.recent_commits(1)).drop(COMMIT_COLUMN)

    def recent_commits(self, count: int) -> list[str]:
        """Return the folder names of the latest commits, oldest first."""
        return self.folder.names(f"{COMMIT_COLUMN}=*", last=count)

    def read_commits(self, names: Sequence[str]) -> DataFrame:
        """Read the given commits without listing the others. The ``commit`` column sorts in commit order."""
        return self._load([self.folder.child(name) for name in names])

    def _load(self, paths: list[str]) -> DataFrame:
        schema = StructType(
            [*self.schema.fields, StructField(COMMIT_COLUMN, StringType())]
        )
        return self.spark.read.load(
            paths, self._fmt, schema, basePath=self.folder.path, **self._options
        )


def commit_number(name: str) -> int:
    return int(name.partition("=")[2].partition("-")[0])


def affected_periods_filter(batch: DataFrame, period_col: str) -> Column:
    """Return a predicate matching the hours or dates in the batch's ``period_col`` column.

    The predicate is pushed down, so the scan skips files and pages of other periods. Parquet checks pages
    against only the minimum and maximum of an IN list, which a single bad clock can put decades
    apart, so range predicates are added as well.
    """
    periods = batch.select(period_col).distinct().toArrow()[period_col]
    values = sorted(periods.drop_null().to_pylist())
    predicate = F.col(period_col).isin(values)
    if values:
        predicate &= _in_any_range(F.col(period_col), _covering_ranges(values))
    return predicate | F.col(period_col).isNull() if periods.null_count else predicate


def _covering_ranges(values: Sequence) -> list[tuple]:
    """Group ascending values into at most ``_MAX_RANGES`` ranges, splitting at the largest gaps."""
    largest_gap_indices = sorted(
        range(1, len(values)), key=lambda index: values[index - 1] - values[index]
    )
    boundaries = [0, *sorted(largest_gap_indices[: _MAX_RANGES - 1]), len(values)]
    return [(values[start], values[end - 1]) for start, end in pairwise(boundaries)]


def _in_any_range(value: Column, ranges: Sequence[tuple]) -> Column:
    """Combine range predicates into a balanced OR tree, since Parquet's filter cost grows with depth."""
    middle = len(ranges) // 2
    return (
        _in_any_range(value, ranges[:middle]) | _in_any_range(value, ranges[middle:])
        if middle
        else value.between(*ranges[0])
    )


def _is_next_batch(token: str, previous_token: str) -> bool:
    writer_id, _, batch_id = previous_token.rpartition(".")
    return batch_id.isdigit() and token == f"{writer_id}.{int(batch_id) + 1}"


def _zero_pad(number: int) -> str:
    return f"{number:010d}"


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    settings: StreamSettings,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each batch and an idempotency token that is stable across retries.

    The token includes a writer ID stored in the checkpoint, so batches from a new checkpoint are
    never mistaken for those from an old one.
    """
    writer_id = Folder(df.sparkSession, settings.checkpoint).remember(
        "writer_id", uuid4().hex
    )

    def handle_with_token(batch: DataFrame, batch_id: int) -> None:
        handler(batch, f"{writer_id}.{batch_id}")

    return start_stream(
        df, lambda writer: writer.foreachBatch(handle_with_token), settings, mode
    )


def batch_number(token: str) -> int:
    """Extract the zero-based batch ID from a ``for_each_batch`` token."""
    return int(token.rpartition(".")[2])


def sink_batches(
    df: DataFrame,
    path: str,
    settings: StreamSettings,
    transform: Callable[[DataFrame], DataFrame],
) -> LiveTable:
    """Apply ``transform`` to each batch and append the result, keeping no state between batches."""
    table = BatchTable(df.sparkSession, path, transform(df).schema)
    query = for_each_batch(
        df, lambda batch, token: table.append(transform(batch), token), settings
    )
    return LiveTable(query, table.read)


def sink_numbered_batches(
    df: DataFrame, path: str, settings: StreamSettings
) -> LiveTable:
    """Append a stream to a table, recording each row's batch ID in ``batch_no``."""

    def with_batch_number(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.withColumn("batch_no", F.lit(batch_id).cast("long"))

    table = BatchTable(df.sparkSession, path, with_batch_number(df, 0).schema)

    def append(batch: DataFrame, token: str) -> None:
        table.append(with_batch_number(batch, batch_number(token)), token)

    return LiveTable(for_each_batch(df, append, settings), table.read)


def sink_split(
    df: DataFrame,
    branches: Mapping[str, Callable[[DataFrame], DataFrame]],
    settings: StreamSettings,
) -> list[LiveTable]:
    """Compute each batch once and fan it out to several tables. ``branches`` maps each path to its transform."""
    tables = [
        (BatchTable(df.sparkSession, path, transform(df).schema), transform)
        for path, transform in branches.items()
    ]

    def append_all(batch: DataFrame, token: str) -> None:
        with cached(batch):
            for table, transform in tables:
                table.append(transform(batch), token)

    query = for_each_batch(df, append_all, settings)
    return [LiveTable(query, table.read) for table, _ in tables]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame inside a ``with`` block. Cached blocks are recomputed if an executor is lost."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
