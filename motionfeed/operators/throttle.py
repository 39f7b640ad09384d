"""Per-key throttling: keep an event, then suppress later events for the same key during a quiet period.

An event following a gap longer than the quiet period is always kept. Most bursts between such gaps
fit within one period and are handled with window functions.

In longer bursts each decision depends on the previous one, but the work can still be split by time
slice. The first event kept in a slice must be one of a few candidates at its start, so each slice
independently computes where the path of kept events from each candidate ends. A short sequential
pass selects the actual path for each slice, and the slices then replay their paths in parallel.

At millisecond resolution with a 10-second quiet period, an hour has at most 3.6 million events and 10,001 paths.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionfeed.functions.times import HOUR, floor_to
from motionfeed.session import runs_on_executors


def throttle(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight_col: str,
    quiet: int,
    width: int = HOUR,
) -> DataFrame:
    """Keep each key's first event, and every event more than ``quiet`` after the last one kept.

    Events must be unique by key and ``time_col``, in microseconds. Each kept event's ``weight_col``
    becomes the sum of its own weight and those of the events it suppresses.
    """
    bursts = _with_bursts(events, keys, time_col, weight_col, quiet, width)
    is_short = F.col("_last") - F.col("_opening") <= quiet
    throttled_short = bursts.where(
        is_short & (F.col(time_col) == F.col("_opening"))
    ).withColumn(weight_col, F.col("_total"))
    throttled_long = _throttle_across_slices(
        bursts.where(~is_short).select(events.columns),
        keys,
        time_col,
        weight_col,
        quiet,
        width,
    )
    return throttled_long.unionByName(throttled_short.select(events.columns))


def _with_bursts(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight_col: str,
    quiet: int,
    width: int,
) -> DataFrame:
    """Add each event's burst start (``_opening``), end (``_last``) and weight (``_total``), computed per slice.

    Slices are padded by two quiet periods on each side, enough to cover short bursts fully and detect long ones.
    """
    event_time, padding = F.col(time_col), 2 * quiet
    slices = F.sequence(
        floor_to(event_time - padding, width), event_time + padding, F.lit(width)
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    continues_burst = F.coalesce(
        event_time - F.lag(time_col).over(slice_window) <= quiet, F.lit(False)
    )
    burst_window = Window.partitionBy(*keys, "_slice", "_opening")
    return (
        events.withColumn("_slice", F.explode(slices))
        .withColumn("_opening", F.when(~continues_burst, event_time))
        .withColumn("_opening", F.max("_opening").over(slice_window))
        .withColumns(
            {
                "_last": F.max(time_col).over(burst_window),
                "_total": F.sum(weight_col).over(burst_window),
            }
        )
        .where(floor_to(event_time, width) == F.col("_slice"))
    )


def _throttle_across_slices(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight_col: str,
    quiet: int,
    width: int,
) -> DataFrame:
    slices = F.sequence(
        floor_to(F.col(time_col) - quiet, width), F.col(time_col), F.lit(width)
    )
    start = F.col("_slice")
    times = F.col("_events")[time_col]
    # Each slice also includes the events just past its end, which its last kept event may suppress.
    sliced = (
        events.withColumn("_slice", F.explode(slices))
        .groupBy(*keys, "_slice")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(time_col, *events.drop(*keys, time_col).columns)
                )
            ).alias("_events")
        )
    )
    paths = _apply_numpy_udf(
        _find_candidate_paths,
        "array<struct<first long, last long>>",
        quiet,
        times,
        start,
        start + width,
    )
    # Process one row per slice in sorted order, so a key's full history is never held in memory.
    candidates = sliced.select(*keys, "_slice", paths.alias("_paths")).repartition(
        *keys
    )
    schema = candidates.select(*keys, "_slice", start.alias("_first")).schema
    selected_paths = candidates.sortWithinPartitions(*keys, "_slice").mapInArrow(
        partial(_link_paths, quiet, keys), schema
    )
    udf_args = [times, F.col("_events")[weight_col], "_first", start + width]
    kept_events = _apply_numpy_udf(
        _select_kept_events, "array<struct<index int, total long>>", quiet, *udf_args
    )
    return (
        sliced.join(selected_paths, [*keys, "_slice"])
        .withColumn("_kept", kept_events)
        .select(
            *keys,
            F.inline(
                F.transform(
                    "_kept",
                    lambda x: F.col("_events")[x.index].withField(weight_col, x.total),
                )
            )
        )
    )


def _apply_numpy_udf(
    func: Callable, return_type: str, quiet: int, *columns: Column | str
) -> Column:
    """Apply a NumPy function to each row's arrays using an Arrow-batched pandas UDF."""

    def apply(*batch: pd.Series) -> pd.Series:
        return pd.Series([func(quiet, *row) for row in zip(*batch)])

    return F.pandas_udf(runs_on_executors(apply), return_type)(*columns)


def _find_candidate_paths(
    quiet: int, times: np.ndarray, start: int, end: int
) -> list[dict]:
    """Return the first and last kept timestamps for each candidate starting event in a slice."""
    slice_size = np.searchsorted(times, end)
    next_idx = np.searchsorted(times, times + quiet, side="right")
    successors = np.where(next_idx < slice_size, next_idx, np.arange(len(times)))
    first_idx = last_idx = np.arange(
        min(slice_size, np.searchsorted(times, start + quiet) + 1)
    )
    while (successors[last_idx] != last_idx).any():
        last_idx = successors[last_idx]
    return [
        {"first": first, "last": last}
        for first, last in zip(times[first_idx], times[last_idx])
    ]


def _link_paths(
    quiet: int, keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Chain each key's paths across slices, and yield the start time of each slice's selected path."""
    current_key, suppressed_until = None, None
    for batch in batches:
        first_times, last_times = (
            column.to_numpy() for column in batch["_paths"].values.flatten()
        )
        offsets = batch["_paths"].offsets.to_numpy()
        row_indices = []
        path_indices = []
        for row_idx, row_key in enumerate(batch.select(keys).to_pylist()):
            path_idx, end = offsets[row_idx : row_idx + 2]
            if row_key == current_key:
                path_idx += np.searchsorted(
                    first_times[path_idx:end], suppressed_until, side="right"
                )
            if path_idx < end:
                current_key = row_key
                suppressed_until = last_times[path_idx] + quiet
                row_indices.append(row_idx)
                path_indices.append(path_idx)
        slices = batch.select([*keys, "_slice"]).take(pa.array(row_indices, pa.int64()))
        yield slices.append_column("_first", pa.array(first_times[path_indices]))


def _select_kept_events(
    quiet: int, times: np.ndarray, weights: np.ndarray, first: int, end: int
) -> list[dict]:
    """Throttle a slice starting at time ``first``, and return each kept event's index and total weight."""
    kept_events = []
    idx = np.searchsorted(times, first)
    while idx < len(times) and times[idx] < end:
        next_idx = np.searchsorted(times, times[idx] + quiet, side="right")
        kept_events.append({"index": idx, "total": weights[idx:next_idx].sum()})
        idx = next_idx
    return kept_events
