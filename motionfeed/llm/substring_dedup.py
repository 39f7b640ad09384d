"""Word-level substring deduplication using seed-and-extend matching.

Documents are joined on winnowed ``anchors``, and each occurrence of an anchor is a seed. Instead of being compared
pairwise, all seeds of an anchor are extended together, one word at a time in both directions, and split into
equivalence classes where their words differ. The cost is therefore linear in the number of copies of a passage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionfeed.llm.anchors import (
    SEGMENT_SCHEMA,
    SEGMENTS_PER_SHARD,
    find_anchor_positions,
    extract_shared_segments,
    search_shards,
    winnow,
)
from motionfeed.llm.arrays import (
    mix64,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_indices,
    mark_run_starts,
    to_struct_array,
    window_hashes,
)
from motionfeed.llm.frames import (
    DOC_KEY,
    Columns,
    restore_document_columns,
    batch_udf,
    select_keyed_texts,
    map_batches,
    merge_spans,
    collect_merged_spans,
    join_findings,
)
from motionfeed.llm.words import Words, from_bytes, split_words
from motionfeed.operators.joins import join_per_key

MIN_WORDS = 20

_SOURCE_KEY = ["source_id", "source_version"]
_MATCH_SCHEMA = "doc_id long, version int, start int, end int, source_id long, source_version int, shift int, digest binary"


def find_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Return the sequences of at least ``min_words`` words that also occur earlier in the corpus.

    Each row means that words ``[start, end)`` of a document (``DOC_KEY``) match those at ``source_start`` in document
    ``source_id``. Earlier means a smaller id, or a smaller start in the same document; texts that share an id
    are ordered by ``version``. Every duplicate window is matched to one earlier occurrence, and a row is a maximal
    run of windows aligned with the same source. Words are delimited by ASCII whitespace and must match exactly.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    segments = map_batches(
        select_keyed_texts(docs), partial(_build_segments, min_words), SEGMENT_SCHEMA
    )
    shared_segments = extract_shared_segments(docs, segments, segments_per_shard)
    shard_results = search_shards(
        shared_segments, partial(_find_shard_matches, min_words), _MATCH_SCHEMA
    )
    local_matches = shard_results.filter(F.col("digest").isNull()).drop("digest")
    merged_matches = merge_spans(
        local_matches.unionByName(_matches_across_shards(shard_results)),
        *_SOURCE_KEY,
        "shift"
    )
    return merged_matches.select(
        *DOC_KEY,
        "start",
        "end",
        "source_id",
        (F.col("start") + F.col("shift")).alias("source_start")
    )


def compute_word_dedup(
    docs: DataFrame, min_words: int = MIN_WORDS, **tuning_options: int
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, duplicate word ``spans`` (possibly empty) and ``kept`` text.

    The first occurrence of a passage is kept. Words are removed with their trailing whitespace; all other
    whitespace is preserved.
    """
    deduped = _apply_word_dedup(
        docs.select("doc_id", "text"), min_words, tuning_options
    )
    return deduped.select("doc_id", "cut.n_words", "spans", "cut.kept")


def remove_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, **tuning_options: int
) -> DataFrame:
    """Remove duplicate passages from the documents, keeping the first occurrence of each."""
    deduped_text = F.when(F.col("text").isNotNull(), F.col("cut.kept"))
    return restore_document_columns(
        _apply_word_dedup(docs, min_words, tuning_options), docs, deduped_text
    )


def _choose_seed_length(min_words: int) -> int:
    """Choose an anchor length that makes chance matches rare while leaving room for winnowing."""
    return max(1, 2 * min_words // 5)


def _build_segments(min_words: int, batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    seed_length = _choose_seed_length(min_words)
    segments = winnow(
        window_hashes(words.hashes(), seed_length),
        words.offsets,
        min_words,
        seed_length,
    )
    first_words = words.offsets[segments.row] + segments.start
    byte_starts = words.starts[first_words]
    byte_ends = words.ends[first_words + segments.windows + min_words - 2]
    return segments.columns(
        batch,
        offset=byte_starts - words.origins[segments.row],
        length=byte_ends - byte_starts,
    )


def _find_shard_matches(
    min_words: int, batch: pa.RecordBatch, shards: np.ndarray
) -> Iterator[Columns]:
    """Extend the seeds in a batch of shards and match each duplicate window to an earlier occurrence."""
    words = split_words(batch["text"])
    seed_length = _choose_seed_length(min_words)
    hashes = words.hashes()
    max_extension = min_words - seed_length
    window_counts = words.counts - min_words + 1
    windows = concat_ranges(words.offsets[:-1], window_counts)
    window_rows = offsets_to_row_indices(counts_to_offsets(window_counts))
    anchors = find_anchor_positions(
        window_hashes(hashes, seed_length), max_extension + 1
    )[windows]
    is_new_seed = mark_run_starts(anchors)
    seed_ids = np.cumsum(is_new_seed) - 1
    seed_rows = window_rows[is_new_seed]
    left_classes, right_classes = _extend_seeds(
        words,
        anchors[is_new_seed],
        seed_rows,
        offsets_to_row_indices(shards)[seed_rows],
        seed_length,
        max_extension,
    )

    # Two windows are equal if their seeds are at the same offset and share an equivalence class at both window ends.
    seed_offsets = anchors - windows
    window_keys = (
        left_classes[seed_offsets, seed_ids] * len(seed_rows)
        + right_classes[max_extension - seed_offsets, seed_ids]
    ) * (max_extension + 1) + seed_offsets
    doc_id, version = (batch[key].to_numpy()[window_rows] for key in DOC_KEY)
    start = batch["start"].to_numpy()[window_rows] + concat_ranges(0, window_counts)
    sources = _find_earlier_matches(window_keys, doc_id, version)
    is_duplicate = sources != np.arange(len(sources))
    shift = start[sources] - start

    def build_match_columns(
        indices: np.ndarray, lengths: np.ndarray | int, digests: pa.Array
    ) -> Columns:
        location_cols = {
            "doc_id": doc_id[indices],
            "version": version[indices],
            "start": start[indices],
        }
        source_cols = {
            "source_id": doc_id[sources[indices]],
            "source_version": version[sources[indices]],
        }
        return (
            location_cols
            | source_cols
            | {
                "end": start[indices] + lengths,
                "shift": shift[indices],
                "digest": digests,
            }
        )

    run_starts = np.flatnonzero(
        mark_run_starts(
            window_rows, is_duplicate, doc_id[sources], version[sources], shift
        )
    )
    lengths = np.diff(run_starts, append=len(window_rows)) + min_words - 1
    is_duplicate_run = is_duplicate[run_starts]
    yield build_match_columns(
        run_starts[is_duplicate_run],
        lengths[is_duplicate_run],
        pa.nulls(is_duplicate_run.sum()),
    )

    unresolved = np.flatnonzero(
        ~is_duplicate & batch["crowded"].to_numpy(zero_copy_only=False)[window_rows]
    )
    if len(unresolved):
        digest_halves = [
            window_hashes(word_hashes, min_words)[windows[unresolved]]
            for word_hashes in (hashes, mix64(hashes))
        ]
        digests = from_bytes(
            np.column_stack(digest_halves).view(np.uint8).ravel(),
            16 * np.arange(len(unresolved) + 1),
        )
        yield build_match_columns(unresolved, min_words, digests)


def _extend_seeds(
    words: Words,
    seeds: np.ndarray,
    rows: np.ndarray,
    shards: np.ndarray,
    seed_length: int,
    max_extension: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds' equivalence class ids after each left and right extension step.

    ``left_classes[n]`` is equal for seeds that still match when extended ``n`` words to the left.
    """
    codes = words.codes()
    row_starts = words.offsets[rows]
    row_ends = words.offsets[rows + 1]
    unique_sentinels = len(codes) + np.arange(len(seeds))

    def refine_classes(class_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        next_codes = np.where(
            (row_starts <= positions) & (positions < row_ends),
            codes.take(positions, mode="clip"),
            unique_sentinels,
        )
        return (
            pa.array(class_ids << 32 | next_codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    seed_classes = shards
    for position in range(seed_length):
        seed_classes = refine_classes(seed_classes, seeds + position)
    left_classes = [seed_classes]
    right_classes = [seed_classes]
    for distance in range(max_extension):
        left_classes.append(refine_classes(left_classes[-1], seeds - 1 - distance))
        right_classes.append(
            refine_classes(right_classes[-1], seeds + seed_length + distance)
        )
    return np.array(left_classes), np.array(right_classes)


def _find_earlier_matches(
    window_keys: np.ndarray, doc_id: np.ndarray, version: np.ndarray
) -> np.ndarray:
    """Map each window to its previous occurrence in the same document, falling back to its first occurrence overall.

    Preferring the nearest occurrence lets matches in periodic text merge into a single span.
    """
    order = np.argsort(window_keys, kind="stable")
    first_occurrences = order[run_start_indices(mark_run_starts(window_keys[order]))]
    sources = np.empty_like(order)
    sources[order] = np.where(
        mark_run_starts(window_keys[order], doc_id[order], version[order]),
        first_occurrences,
        np.roll(order, 1),
    )
    return sources


def _matches_across_shards(shard_results: DataFrame) -> DataFrame:
    """For hot anchors split across shards, match each window's first occurrence per shard to its first overall."""
    candidates = shard_results.filter(F.col("digest").isNotNull()).select(
        "digest", F.struct(*DOC_KEY, "start").alias("place"), "end"
    )
    sources = candidates.groupBy("digest").agg(
        F.min("place").alias("source"), F.count("*").alias("shards")
    )
    duplicates = join_per_key(
        candidates, sources.filter(F.col("shards") > 1), ["digest"]
    ).filter("place != source")
    source_cols = [
        F.col("source.doc_id").alias("source_id"),
        F.col("source.version").alias("source_version"),
    ]
    return duplicates.select(
        "place.*",
        "end",
        *source_cols,
        (F.col("source.start") - F.col("place.start")).alias("shift")
    )


def _apply_word_dedup(
    docs: DataFrame, min_words: int, tuning_options: dict[str, int]
) -> DataFrame:
    spans = collect_merged_spans(
        find_repeats(docs, min_words, **tuning_options).select(*DOC_KEY, "start", "end")
    )
    docs_with_spans = join_findings(docs, spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return docs_with_spans.withColumn(
        "cut",
        batch_udf(_remove_word_spans, "struct<n_words: long, kept: string>")(
            "text", "spans"
        ),
    )


def _remove_word_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words, deduped_texts = split_words(texts), []
    for row, row_spans in enumerate(spans.to_pylist()):
        word_starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
        text_end = words.origins[row + 1] - 1
        boundaries = [
            word_starts[index] if index < len(word_starts) else text_end
            for span in row_spans
            for index in (span["start"], span["end"])
        ]
        boundaries = [words.origins[row], *boundaries, text_end]
        deduped_texts.append(
            b"".join(
                words.data[start:end].tobytes()
                for start, end in zip(boundaries[0::2], boundaries[1::2])
            )
        )
    return to_struct_array(
        n_words=words.counts,
        kept=pa.array(deduped_texts, pa.binary()).view(pa.string()),
    )
