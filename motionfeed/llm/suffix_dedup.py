"""Byte-level substring deduplication using suffix arrays. Every occurrence of a long duplicate is removed.

The corpus is partitioned into shards by ``anchors``. Each shard's suffix array is built by two-stage sorting (Itoh
and Tanaka, SPIRE 1999), and adjacent suffixes with a long common prefix identify the duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionfeed.llm.anchors import (
    SEGMENT_SCHEMA,
    SEGMENTS_PER_SHARD,
    Segments,
    extract_shared_segments,
    search_shards,
    filter_shared_segments,
    winnow,
)
from motionfeed.llm.arrays import (
    mix64,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    window_hashes,
)
from motionfeed.llm.frames import (
    DOC_KEY,
    Columns,
    restore_document_columns,
    select_keyed_texts,
    map_batches,
    bind_once,
    collect_merged_spans,
    join_findings,
)
from motionfeed.llm.words import from_bytes, uint64_windows, to_bytes

MIN_BYTES = 200

# Sorting needs about ``min_bytes`` of memory per input byte, so shards are processed in small batches.
_SORT_BATCH_BYTES = 2**16
_MATCH_SCHEMA = "doc_id long, version int, start int, end int, anchor long, repeats boolean, text binary"


def find_repeated_byte_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Return ``DOC_KEY`` and ``spans`` (maximal byte ranges ``[start, end)``) for each document with duplicates.

    A byte of the UTF-8 text is in a span if it lies in a ``min_bytes`` substring that also occurs elsewhere, in the
    same or another document. All occurrences count, including the first and overlapping ones. Substrings never
    cross document boundaries, so texts shorter than ``min_bytes`` have no duplicates.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    segments = map_batches(
        select_keyed_texts(docs),
        partial(_build_segments, min_bytes),
        SEGMENT_SCHEMA,
        batch_bytes=2**17,
    )
    shared_segments = extract_shared_segments(docs, segments, segments_per_shard)
    span_dfs = []
    # Each shard of a hot anchor forwards its distinct substrings to the next pass, keyed by a longer anchor. Once
    # the anchor covers the whole substring, each pass shrinks a hot anchor's group by a factor of the shard size.
    for next_gram in chain([max(8, min_bytes - min_bytes // 12)], repeat(min_bytes)):
        shard_results = search_shards(
            shared_segments,
            partial(_find_shard_matches, min_bytes, next_gram),
            _MATCH_SCHEMA,
            _SORT_BATCH_BYTES,
        )
        span_dfs.append(
            shard_results.filter(F.col("anchor").isNull()).select(
                *DOC_KEY, "start", "end"
            )
        )
        unresolved = shard_results.filter(F.col("anchor").isNotNull())
        if not unresolved.count():
            return collect_merged_spans(reduce(DataFrame.union, span_dfs))
        shared_segments = filter_shared_segments(unresolved, segments_per_shard)


def compute_byte_dedup(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **tuning_options: int
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, duplicate ``spans`` (possibly empty) and ``kept`` bytes."""
    docs_with_spans = _with_spans(
        docs.select("doc_id", "text"),
        find_repeated_byte_spans(docs, min_bytes, **tuning_options),
    )
    n_bytes = F.length("data").cast("long").alias("n_bytes")
    deduped_text = bind_once(
        "data", lambda data: _remove_byte_spans(data, F.col("spans"))
    )
    return docs_with_spans.select(
        "doc_id", n_bytes, "spans", deduped_text.cast("binary").alias("kept")
    )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **tuning_options: int
) -> DataFrame:
    """Remove duplicate byte spans from the documents. A character partly covered by a span is removed entirely."""
    docs_with_spans = _with_spans(
        docs, find_repeated_byte_spans(docs, min_bytes, **tuning_options)
    )
    deduped_text = bind_once(
        "data",
        lambda data: _remove_byte_spans(
            data,
            F.transform("spans", lambda span: _expand_to_char_boundaries(data, span)),
        ),
    )
    return restore_document_columns(
        docs_with_spans,
        docs,
        F.when(F.size("spans") > 0, deduped_text).otherwise(F.col("text")),
    )


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of ``data`` by at least their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison. They fill the end of
    the bucket for their first byte. Scanning the buckets in order then induces the L-type suffixes: each is its
    first byte followed by a smaller suffix that the scan has already visited.
    """
    size = len(data)
    # A suffix's type is determined by comparing its first byte with the next byte that differs.
    run_ends = np.append(np.flatnonzero(data[1:] != data[:-1]), size - 1)
    is_s_type_run = np.append(data[run_ends[:-1]] < data[run_ends[1:]], False)
    is_s_type = np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1))
    bucket_offsets = counts_to_offsets(np.bincount(data, minlength=256))
    suffix_array = np.empty(size, np.int64)

    # Put shorter suffixes first so the stable sort keeps them ahead of longer ones that match their zero padding.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    s_starts = bucket_offsets[1:] - s_counts
    prefixes = from_bytes(
        _get_suffix_prefixes(data, s_suffixes, depth),
        depth * np.arange(len(s_suffixes) + 1),
    )
    suffix_array[concat_ranges(s_starts, s_counts)] = s_suffixes[
        pc.array_sort_indices(prefixes).to_numpy()
    ]

    bucket_heads = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce(successors: np.ndarray) -> None:
        l_suffixes = successors[follows_l_type[successors]] - 1
        first_bytes = data[l_suffixes]
        l_counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(bucket_heads, l_counts)] = l_suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += l_counts

    induce(np.array([size]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            pending_suffixes = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce(pending_suffixes)
        induce(suffix_array[s_starts[byte] : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes, capped at ``depth``."""
    prefixes = _get_suffix_prefixes(data, suffixes, depth)
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return np.minimum(lcp, len(data) - np.maximum(suffixes[1:], suffixes[:-1]))


def _get_suffix_prefixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)[
        suffixes
    ]


def _build_segments(min_bytes: int, batch: pa.RecordBatch) -> Columns:
    segments = _winnow_bytes(
        *to_bytes(batch["text"]), min_bytes, gram=8 * max(1, min_bytes // 24)
    )
    return segments.columns(
        batch, offset=segments.start, length=segments.windows + min_bytes - 1
    )


def _winnow_bytes(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, gram: int
) -> Segments:
    chunk_hashes = mix64(uint64_windows(data))
    hashes = window_hashes(chunk_hashes, gram // 8, step=8)
    if gram % 8:
        hashes = hashes[: -(gram % 8)] + chunk_hashes[gram - 8 :]
    return winnow(hashes, offsets, min_bytes, gram)


def _find_shard_matches(
    min_bytes: int, next_gram: int, batch: pa.RecordBatch, _shards: np.ndarray
) -> Iterator[Columns]:
    """Find duplicate substrings in a batch of shards, using one suffix array over their distinct segments."""
    encoded = batch["text"].dictionary_encode()
    row_to_segment = encoded.indices.to_numpy()
    _, first_rows, segment_counts = np.unique(
        row_to_segment, return_index=True, return_counts=True
    )
    data, offsets = to_bytes(encoded.dictionary)
    byte_to_segment = offsets_to_row_indices(offsets)

    suffixes = build_suffix_array(data, min_bytes)
    suffixes = suffixes[suffixes + min_bytes <= offsets[1:][byte_to_segment[suffixes]]]
    is_new_substring = np.append(
        True, build_lcp_array(data, suffixes, min_bytes) < min_bytes
    )
    substring_ids = np.cumsum(is_new_substring) - 1
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = (
        np.bincount(substring_ids, segment_counts[byte_to_segment[suffixes]])[
            substring_ids
        ]
        > 1
    )

    def build_span_columns(
        rows: np.ndarray, first_windows: np.ndarray, last_windows: np.ndarray
    ) -> Columns:
        shift = (
            batch["start"].to_numpy()[rows] - offsets[byte_to_segment[first_windows]]
        )
        return {key: batch[key].take(rows) for key in DOC_KEY} | {
            "start": first_windows + shift,
            "end": last_windows + shift + min_bytes,
        }

    first_windows, last_windows = _find_run_bounds(is_duplicate)
    run_offsets = np.searchsorted(first_windows, offsets)
    run_counts = np.diff(run_offsets)[row_to_segment]
    run_indices = concat_ranges(run_offsets[row_to_segment], run_counts)
    resolved_spans = build_span_columns(
        offsets_to_row_indices(counts_to_offsets(run_counts)),
        first_windows[run_indices],
        last_windows[run_indices],
    )
    yield resolved_spans | dict.fromkeys(
        ["anchor", "repeats", "text"], pa.nulls(len(run_indices))
    )

    has_hot_anchor = batch["crowded"].to_numpy(zero_copy_only=False)[first_rows]
    if has_hot_anchor.any():
        is_first_occurrence = np.zeros(len(data), bool)
        is_first_occurrence[
            np.minimum.reduceat(suffixes, np.flatnonzero(is_new_substring))
        ] = True
        first_windows, last_windows = _find_run_bounds(
            is_first_occurrence & has_hot_anchor[byte_to_segment]
        )
        next_segments = _winnow_bytes(
            *_copy_ranges(data, first_windows, last_windows + min_bytes),
            min_bytes,
            next_gram
        )
        first_windows = first_windows[next_segments.row] + next_segments.start
        last_windows = first_windows + next_segments.windows - 1
        anchor_cols = {
            "anchor": next_segments.anchor.view(np.int64),
            "repeats": next_segments.repeats,
        }
        text = from_bytes(*_copy_ranges(data, first_windows, last_windows + min_bytes))
        yield build_span_columns(
            first_rows[byte_to_segment[first_windows]], first_windows, last_windows
        ) | anchor_cols | {"text": text}


def _find_run_bounds(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2] - 1


def _copy_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return data[concat_ranges(starts, ends - starts)], counts_to_offsets(ends - starts)


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    data = F.coalesce("text", F.lit("")).cast("binary")
    return join_findings(docs, spans).withColumns(
        {"data": data, "spans": F.coalesce("spans", F.array())}
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``data`` before, between and after the spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length("data"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "")


def _expand_to_char_boundaries(data: Column, span: Column) -> Column:
    return F.struct(
        _align_to_char_boundary(data, span.start, -1).alias("start"),
        _align_to_char_boundary(data, span.end, 1).alias("end"),
    )


def _align_to_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Move a byte position to a UTF-8 character boundary of ``data``, at most three bytes in ``direction``."""
    is_continuation = [
        F.substring(data, position + step * direction + 1, 1).between(b"\x80", b"\xbf")
        for step in range(3)
    ]
    return position + direction * F.when(~is_continuation[0], 0).when(
        ~is_continuation[1], 1
    ).when(~is_continuation[2], 2).otherwise(3)
