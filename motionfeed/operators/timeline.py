"""Time-series operators over each key's ordered rows, such as the readings of a device.

To avoid sorting a whole key in one task, rows are partitioned into time slices that are processed
independently. A hot key, such as a device that sends a third of all rows, is spread over as many
tasks as it has slices. All times are epoch microseconds.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from motionfeed.functions.rows import all_of
from motionfeed.functions.times import MINUTE, floor_to
from motionfeed.session import shuffle_partitions

SLICE_WIDTH = 10 * MINUTE

Aggregations = Mapping[str, Callable[[str], Column]]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    lookback: int,
    width: int = SLICE_WIDTH,
) -> DataFrame:
    """Add ``previous``: the preceding row's time and ``columns``, or null if it is more than ``lookback`` earlier.

    Timestamp ties are ordered by ``columns``. Rows within ``lookback`` of the end of their
    slice are replicated into the next one, so a single shuffle is enough.
    """
    source_slice = floor_to(F.col(time_col), width)
    slices = F.sequence(source_slice, F.col(time_col) + lookback, F.lit(width))
    previous = F.lag(F.struct(time_col, *columns)).over(
        Window.partitionBy(*keys, "_slice").orderBy(time_col, *columns)
    )
    return (
        df.withColumn("_slice", F.explode(slices))
        .withColumn("previous", previous)
        .filter(F.col("_slice") == source_slice)
        .withColumn(
            "previous",
            F.when(
                F.col(time_col) - F.col("previous")[time_col] <= lookback,
                F.col("previous"),
            ),
        )
        .drop("_slice")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    match_cols: Sequence[str],
    max_gap: int | None,
    width: int = SLICE_WIDTH,
    min_samples: int = 1,
) -> DataFrame:
    """Group consecutive rows into runs of at least ``min_samples``, using the ``merge_spans`` rules.

    Rows must be unique by key and time.
    """
    spans = df.withColumns(
        {"first": F.col(time_col), "last": F.col(time_col), "samples": F.lit(1)}
    )
    merger = _RunMerger(keys, match_cols, max_gap, totals={})
    has_min_samples = F.col("samples") >= min_samples
    partial_runs = merger.within_slices(spans, width).filter(
        has_min_samples | F.col("_slice").isNull()
    )
    return merger.across_slices(partial_runs).filter(has_min_samples)


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    match_cols: Sequence[str],
    max_gap: int | None,
    aggregations: Aggregations,
    width: int = SLICE_WIDTH,
) -> DataFrame:
    """Merge adjacent spans that have equal ``match_cols`` and are at most ``max_gap`` apart.

    Spans run from ``first`` to ``last`` and must not overlap within a key. ``aggregations`` maps
    additional columns to functions that can re-aggregate their own partial results, such as sum.
    The output also includes ``next_first``, the start of the key's next span.
    """
    merger = _SpanMerger(keys, match_cols, max_gap, aggregations)
    return merger.across_slices(merger.within_slices(spans, width))


@dataclass(frozen=True)
class _SpanMerger:
    """Merges spans within slices, then across them. A span is ``_open`` until compared with its predecessor."""

    keys: Sequence[str]
    same: Sequence[str]
    max_gap: int | None
    totals: Aggregations

    def within_slices(self, spans: DataFrame, width: int) -> DataFrame:
        """Merge spans within each slice. Only the first and last can merge further, so they get a null ``_slice``."""
        initial_state = {"_open": F.lit(True), "next_first": F.lit(None).cast("long")}
        partial_spans = self._merge(
            spans.withColumns(
                {"_slice": floor_to(F.col("first"), width), **initial_state}
            )
        )
        is_interior = ~F.col("_open") & F.col("next_first").isNotNull()
        return partial_spans.withColumn("_slice", F.when(is_interior, F.col("_slice")))

    def across_slices(self, partial_spans: DataFrame) -> DataFrame:
        """Merge each key's boundary spans (null ``_slice``). Each slice contributes at most two."""
        return self._merge(partial_spans).drop("_slice", "_open")

    def _merge(self, spans: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys, "_slice").orderBy("first")
        gap = F.col("first") - F.lag("last").over(window)
        within_gap = gap.isNotNull() if self.max_gap is None else gap <= self.max_gap
        col_matches = [
            F.col(name).eqNullSafe(F.lag(name).over(window)) for name in self.same
        ]
        marked_spans = spans.withColumns(
            {
                "_start": F.when(
                    all_of([F.col("_open"), within_gap, *col_matches]), None
                ).otherwise(F.col("first")),
                "_leads": gap.isNull(),
                "next_first": F.coalesce("next_first", F.lead("first").over(window)),
            }
        )
        return self._collapse(marked_spans, window)

    def _collapse(self, marked_spans: DataFrame, window: WindowSpec) -> DataFrame:
        """Aggregate each run of spans into one row. A non-null ``_start`` marks the beginning of a run."""
        run_start = F.max("_start").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            marked_spans.withColumn("first", run_start)
            .groupBy(*self.keys, "_slice", "first", *self.same)
            .agg(
                F.max("last").alias("last"),
                F.max_by("next_first", "last").alias("next_first"),
                F.bool_or("_leads").alias("_open"),
                *[
                    aggregate(name).alias(name)
                    for name, aggregate in self.totals.items()
                ],
            )
        )


class _RunMerger(_SpanMerger):
    """Merges spans whose only aggregate is the ``samples`` count, using no more memory than a single sort."""

    def _collapse(self, marked_spans: DataFrame, window: WindowSpec) -> DataFrame:
        """Keep the last span of each run, deriving ``samples`` from the increase in a running count.

        A groupBy would hold an entry for every run in a task, and in a fast-changing signal each row is a run.
        """
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        is_start = F.col("_start").isNotNull()
        counted = marked_spans.withColumn(
            "_seen", F.sum("samples").over(running_window)
        )
        prior_samples = F.max(F.when(is_start, F.col("_seen") - F.col("samples"))).over(
            running_window
        )
        runs = counted.withColumns(
            {
                "first": F.max("_start").over(running_window),
                "_before": prior_samples,
                "_ends": F.lead(is_start, 1, True).over(window),
            }
        )
        return runs.filter("_ends").select(
            *self.keys,
            "_slice",
            "first",
            *self.same,
            "last",
            "next_first",
            (F.col("_before") == 0).alias("_open"),
            (F.col("_seen") - F.col("_before")).alias("samples"),
        )


def with_trailing_stats(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: int,
    width: int = SLICE_WIDTH,
) -> DataFrame:
    """Add ``history``: the rolling count, mean and population standard deviation of ``value_col``.

    Rows must be unique by key and time. The window for a row at time ``t`` is ``[t - lookback, t)``.
    With time bucketed into blocks of ``lookback``, it is the tail of the previous block plus the head
    of the current one. Both are running aggregates, so unlike a sliding window frame, the cost per
    row does not grow with the sampling rate.

    Rows are shuffled by slice before being replicated into the next block, so only those within
    ``lookback`` of the end of their slice are shuffled twice.
    """
    width = max(width, lookback)
    source_slice = floor_to(F.col(time_col), width)
    slices = F.sequence(source_slice, F.col(time_col) + lookback, F.lit(width))
    replicated = (
        df.withColumn("_slice", F.explode_outer(slices))
        # Without an explicit count, AQE would coalesce partitions based on their size before the rows are doubled.
        .repartition(shuffle_partitions(df.sparkSession), *keys, "_slice")
        .withColumn("_lent", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "_at", F.col(time_col) + F.when(F.col("_lent"), lookback).otherwise(0)
        )
        .withColumn("_block", floor_to(F.col("_at"), lookback))
    )
    is_replica = F.col("_lent")
    block_window = Window.partitionBy(*keys, "_slice", "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_moments = (
        replicated.withColumn(
            "_tail",
            _moments(
                F.when(is_replica, F.col(value_col)),
                block_window.orderBy(F.desc("_at"), is_replica.desc()),
            ),
        )
        .filter(~is_replica)
        .withColumn("_head", _moments(F.col(value_col), block_window.orderBy(time_col)))
    )
    # Combine variances with the Chan-Golub-LeVeque pairwise formula to avoid catastrophic cancellation.
    head, tail = F.col("_head"), F.col("_tail")
    samples = head["n"] + tail["n"]
    head_frac = F.try_divide(head["n"], samples)
    delta = head["mean"] - tail["mean"]
    variance = (
        head_frac * head["var"]
        + (1 - head_frac) * tail["var"]
        + head_frac * (1 - head_frac) * delta * delta
    )
    history = F.struct(
        samples.alias("samples"),
        (tail["mean"] + head_frac * delta).alias("mean"),
        F.sqrt(variance).alias("std"),
    )
    return with_moments.filter(F.col("_slice").eqNullSafe(source_slice)).select(
        *df.columns, history.alias("history")
    )


def _moments(values: Column, window: WindowSpec) -> Column:
    moments = {"n": F.count, "mean": F.avg, "var": F.var_pop}
    return F.struct(
        *[
            F.nvl(func(values).over(window), F.lit(0)).alias(name)
            for name, func in moments.items()
        ]
    )
