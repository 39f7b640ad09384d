"""Content-based corpus sharding that co-locates identical text windows in the same small shard.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) assigns each window an anchor: its minimum k-gram
hash. Identical windows have the same anchor. Consecutive windows usually share an anchor and are grouped into
a segment. A segment whose anchor is unique in the corpus contains no duplicate windows and is never copied.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionfeed.llm.arrays import counts_to_offsets, concat_ranges, mark_run_starts
from motionfeed.llm.frames import (
    BATCH_BYTES,
    DOC_KEY,
    Columns,
    select_keyed_texts,
    map_groups,
    bind_once,
    materialize_step,
)
from motionfeed.operators.joins import join_per_key

# ``start`` is in the same units as the window size; ``offset`` and ``length`` are in bytes.
SEGMENT_SCHEMA = "doc_id long, version int, anchor long, repeats boolean, start int, offset int, length int"
SEGMENTS_PER_SHARD = 512

_POSITION_MASK = np.uint64(2**32 - 1)
_MAX_RUN_LENGTH = 1024


@dataclass
class Segments:
    """Runs of windows that share an anchor. ``repeats`` flags runs in which the anchor occurs at multiple positions."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    repeats: np.ndarray

    def columns(
        self, batch: pa.RecordBatch, offset: np.ndarray, length: np.ndarray
    ) -> Columns:
        """Return the segments of a document batch as columns matching ``SEGMENT_SCHEMA``."""
        segment_columns = {
            "anchor": self.anchor.view(np.int64),
            "repeats": self.repeats,
            "start": self.start,
        }
        return (
            {key: batch[key].take(self.row) for key in DOC_KEY}
            | segment_columns
            | {"offset": offset, "length": length}
        )


def find_anchor_positions(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the sliding-window argmin over ``span`` hashes, comparing the high 32 bits and taking the leftmost on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_span = 1
    while current_span < span:
        step = min(current_span, span - current_span)
        minima = np.minimum(minima[:-step], minima[step:])
        current_span += step
    return (minima & _POSITION_MASK).view(np.int64)


def winnow(hashes: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Segments:
    """Group each row's windows into segments. ``hashes`` holds the k-gram hash at each position in the batch.

    Periodic text has the same anchor in consecutive windows, so it produces long segments rather than one per period.
    """
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    window_offsets = counts_to_offsets(counts)
    positions = find_anchor_positions(hashes, window - gram + 1)[
        concat_ranges(offsets[:-1], counts)
    ]
    run_starts = np.flatnonzero(mark_run_starts(positions))
    row = np.searchsorted(window_offsets, run_starts, side="right") - 1
    start = run_starts - window_offsets[row]
    anchor = hashes[positions[run_starts]]
    first_runs = np.flatnonzero(mark_run_starts(row, anchor, start // _MAX_RUN_LENGTH))
    sizes = np.diff(run_starts[first_runs], append=window_offsets[-1])
    return Segments(
        row[first_runs],
        start[first_runs],
        sizes,
        anchor[first_runs],
        np.diff(first_runs, append=len(run_starts)) > 1,
    )


def filter_shared_segments(segments: DataFrame, segments_per_shard: int) -> DataFrame:
    """Keep segments whose anchor occurs more than once, and add the number of ``shards`` that the anchor needs."""
    if segments_per_shard < 2:
        raise ValueError("a shard must hold at least two segments")
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("repeats").cast("int") + 1).alias("uses")
    )
    num_shards = F.ceil(F.col("uses") / segments_per_shard).cast("int").alias("shards")
    return join_per_key(
        segments.drop("repeats"),
        anchor_counts.filter(F.col("uses") > 1).select("anchor", num_shards),
        ["anchor"],
    )


def extract_shared_segments(
    docs: DataFrame, segments: DataFrame, segments_per_shard: int
) -> DataFrame:
    """Join segments with a shared anchor to their documents and extract each segment's ``text`` as binary."""
    segment_set = F.collect_set(
        F.struct("anchor", "shards", "start", "offset", "length")
    ).alias("segments")
    doc_segments = (
        filter_shared_segments(
            materialize_step(segments, "segments"), segments_per_shard
        )
        .groupBy(DOC_KEY)
        .agg(segment_set)
    )
    texts = (
        select_keyed_texts(docs)
        .withColumn("text", F.col("text").cast("binary"))
        .dropDuplicates(DOC_KEY)
    )

    def slice_text(text: Column) -> Column:
        return F.transform(
            "segments",
            lambda seg: seg.withField(
                "text", F.substring(text, seg.offset + 1, seg.length)
            ),
        )

    return texts.join(
        materialize_step(doc_segments, "shared-segments"), DOC_KEY
    ).select(*DOC_KEY, F.inline(bind_once("text", slice_text)))


def search_shards(
    segments: DataFrame,
    search: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    output_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Partition shared segments into shards, apply ``search`` to each and materialize the results.

    A shard holds one anchor's segments in corpus order, with columns ``DOC_KEY``, ``start`` and ``text``. Skewed
    anchors are salted across multiple shards, and their rows are flagged as ``crowded``. For those shards,
    ``search`` must emit anything it cannot resolve locally so that a later pass can process it.
    """
    salt = F.pmod(
        F.hash(*DOC_KEY, F.floor(F.col("start") / _MAX_RUN_LENGTH)), "shards"
    ).alias("salt")
    shards = segments.select(
        "anchor",
        salt,
        (F.col("shards") > 1).alias("crowded"),
        *DOC_KEY,
        "start",
        "text"
    )
    return materialize_step(
        map_groups(
            shards,
            ["anchor", "salt"],
            [*DOC_KEY, "start"],
            search,
            output_schema,
            batch_bytes,
        ),
        "findings",
    )
