"""Benchmark decontamination: detect training documents that leak benchmark items.

The items' word n-grams are indexed with BM25 weights. Each document queries the index through ``wand``, and
each candidate item is verified by measuring how much of its question and answer the document contains.
The corpus is only scanned, never shuffled. Case and punctuation are ignored throughout.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionfeed.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    window_hashes,
)
from motionfeed.llm.frames import Columns, batch_udf, map_batches, materialize_step
from motionfeed.llm.wand import InvertedIndex
from motionfeed.llm.words import ngram_hashes, split_terms
from motionfeed.operators.joins import join_per_key

K1, B = 1.2, 0.75

_SCORE_SCALE = 2**24
_LEAKS_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and index settings for leak detection.

    The overlap of a question or answer is the fraction of its words covered by n-grams of ``gram`` words that
    appear anywhere in the document. An item is leaked if either overlap reaches ``min_overlap`` and at least
    ``min_words`` words overlap in total (or all words, for a shorter item).

    The same n-grams are the index terms, split into entries of at most ``entry_words``. An entry's retrieval
    threshold is the minimum BM25 score a leak can have, so the result matches verifying every item. A leak's
    ``score`` is the highest fraction of an entry's full score that the document achieves.

    Each broadcast index covers about ``index_bytes`` of item text, and exceeds that by at most one item.
    A larger benchmark uses several indexes, with one corpus scan each, and gives the same result.
    """

    entry_words: int = 64
    gram: int = 4
    min_overlap: float = 0.6
    min_words: int = 10
    index_bytes: int = 8 * 2**20


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each ``text`` into ``question`` and ``answer`` at its last question mark, or else two thirds in."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\S+"), 0)
    tokenized = benchmark.select("item_id", words.alias("words"))
    question_ends = F.transform(
        "words", lambda word, index: F.when(word.endswith("?"), index + 1)
    )
    question_length = F.coalesce(
        F.array_max(question_ends), F.ceil(F.size("words") * 2 / 3).cast("int")
    )
    question = F.concat_ws(" ", F.slice("words", 1, question_length))
    answer = F.concat_ws(" ", F.slice("words", question_length + 1, F.size("words")))
    return tokenized.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its ``leaks`` sorted by ``item_id``.

    ``items`` has the columns ``item_id``, ``question`` and ``answer``. A null question or answer is treated as
    empty and has no overlap, an item without words is never leaked, and duplicate items count once.
    """
    annotated = _with_leaks(docs.select("doc_id", "text"), items, search)
    return annotated.select(
        "row.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.sort_array("leaks").alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that leak any benchmark item."""
    return _with_leaks(docs, items, search).filter(F.size("leaks") == 0).select("row.*")


def build_bm25_postings(
    items: DataFrame, entry_words: int, ngram_width: int = 1
) -> DataFrame:
    """Build a BM25-weighted posting for each ``term`` of each index entry (``item``, ``part``).

    A term is an n-gram of ``ngram_width`` words, or the whole item if it is shorter. ``uses`` is the term
    frequency in the entry, and ``impact`` is the term's scaled fraction of the entry's ``total`` weight.
    """

    def extract_terms(batch: pa.RecordBatch) -> Columns:
        words = split_terms(batch["text"])
        hashes = words.hashes()
        widths = np.clip(words.counts, 1, ngram_width)
        ngram_counts = words.counts - widths + 1
        row_indices = offsets_to_row_indices(counts_to_offsets(ngram_counts))
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        terms = np.zeros(len(row_indices), np.uint64)
        for width in np.unique(widths).tolist():
            mask = widths[row_indices] == width
            terms[mask] = window_hashes(hashes, width)[starts[mask]]
        part = (
            concat_ranges(0, ngram_counts)
            * -(-ngram_counts // entry_words)[row_indices]
            // ngram_counts[row_indices]
        )
        return {
            "item": batch["item"].take(row_indices),
            "part": part,
            "term": terms.view(np.int64),
        }

    occurrences = map_batches(
        items.select("item", "text"), extract_terms, "item long, part long, term long"
    )
    term_counts = materialize_step(
        occurrences.groupBy("item", "part", "term").agg(F.count("*").alias("uses")),
        "term-counts",
    )
    n_entries, n_occurrences = term_counts.agg(
        F.count_distinct("item", "part"), F.sum("uses")
    ).first()
    entry_window = Window.partitionBy("item", "part")
    idf = F.log(1 + (n_entries - F.col("count") + 0.5) / (F.col("count") + 0.5))
    length_norm = K1 * (
        1 - B + B * F.sum("uses").over(entry_window) * n_entries / (n_occurrences or 1)
    )
    weight = F.ceil(
        _SCORE_SCALE * idf * F.col("uses") * (K1 + 1) / (F.col("uses") + length_norm)
    )
    weighted = join_per_key(
        term_counts, term_counts.groupBy("term").count(), ["term"]
    ).withColumn("weight", weight)
    impact = F.ceil(F.col("weight") / F.col("total") * _SCORE_SCALE).alias("impact")
    with_totals = weighted.withColumn("total", F.sum("weight").over(entry_window))
    return with_totals.select("total", "item", "part", "term", "uses", impact)


def _with_leaks(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    question, answer = (
        F.make_valid_utf8(F.coalesce(name, F.lit("")))
        for name in ("question", "answer")
    )
    text = F.concat_ws(" ", question, answer)
    items = items.select(
        F.col("item_id").cast("long"), question.alias("question"), text.alias("text")
    )
    items = materialize_step(
        items.distinct().withColumn("item", F.xxhash64("*")), "items"
    )
    postings = materialize_step(
        build_bm25_postings(items, search.entry_words, search.gram), "postings"
    )
    annotated = docs.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    n_shards = _count_indexes(items, search.index_bytes)
    for shard_id in range(n_shards):
        in_shard = F.pmod("item", F.lit(n_shards)) == shard_id
        shard = _IndexedItems(
            items.filter(in_shard).toArrow().sort_by("item"),
            postings.filter(in_shard).toArrow(),
            search,
        )
        shard_leaks = batch_udf(
            partial(_detect_batch_leaks, shard, search), _LEAKS_SCHEMA
        )(F.make_valid_utf8("row.text"))
        # Materialize between shards so that a task never holds two indexes in memory.
        annotated = (
            materialize_step(annotated, "leaks") if shard_id else annotated
        ).withColumn("leaks", F.concat("leaks", shard_leaks))
    return annotated


def _count_indexes(items: DataFrame, index_bytes: int) -> int:
    def has_oversized_shard(n_shards: int) -> bool:
        size = F.sum(F.octet_length("text")) - F.max(F.octet_length("text"))
        shard_sizes = items.groupBy(F.pmod("item", F.lit(n_shards))).agg(
            size.alias("size")
        )
        return shard_sizes.filter(F.col("size") > index_bytes).count() > 0

    n_shards = 1
    while has_oversized_shard(n_shards):
        n_shards *= 2
    return n_shards


class _IndexedItems:
    """A shard of benchmark items with their word hashes, inverted index and per-entry score thresholds."""

    def __init__(self, items: pa.Table, postings: pa.Table, search: LeakSearchConfig):
        # Entries with similar total weights have similar impacts, so sorting by total keeps block-max bounds tight.
        keys = np.column_stack(
            [postings[name].to_numpy() for name in ("total", "item", "part")]
        )
        entries, entry_ids = np.unique(keys, axis=0, return_inverse=True)
        self.index = InvertedIndex(
            postings["term"].to_numpy().view(np.uint64),
            entry_ids,
            postings["impact"].to_numpy(),
        )
        self.item_of_entry = np.searchsorted(items["item"].to_numpy(), entries[:, 1])
        words = split_terms(items["text"].combine_chunks())
        self.ids = items["item_id"].to_pylist()
        self.words = words.hashes()
        self.offsets = words.offsets
        self.question_words = split_terms(items["question"].combine_chunks()).counts
        self.widths = np.unique(
            np.minimum(words.counts[words.counts > 0], search.gram)
        ).tolist()

        # Lower bound: some entry has at least an even share of a leak's n-grams, each worth its minimum impact or more.
        min_item_matches = _min_matching_ngrams(
            words.counts, self.question_words, search
        )[self.item_of_entry]
        min_entry_matches = -(
            -min_item_matches // np.bincount(self.item_of_entry)[self.item_of_entry]
        )
        min_impacts = np.full(len(entries), _SCORE_SCALE)
        np.minimum.at(
            min_impacts,
            entry_ids,
            postings["impact"].to_numpy() // postings["uses"].to_numpy(),
        )
        self.thresholds = np.maximum(min_entry_matches * min_impacts, 1)


def _min_matching_ngrams(
    item_lengths: np.ndarray, question_lengths: np.ndarray, search: LeakSearchConfig
) -> np.ndarray:
    """Return, for each item, the minimum number of n-grams a document must match to leak it."""
    shorter_part_lengths = np.minimum(question_lengths, item_lengths - question_lengths)
    min_overlap_words = (
        search.min_overlap
        * np.where(shorter_part_lengths > 0, shorter_part_lengths, item_lengths)
    ).astype(np.int64)
    return -(
        -np.maximum(min_overlap_words, np.minimum(search.min_words, item_lengths))
        // search.gram
    )


def _detect_batch_leaks(
    items: _IndexedItems, search: LeakSearchConfig, texts: pa.Array
) -> pa.Array:
    words = split_terms(texts)
    hashes = words.hashes()
    leaks = [[] for _ in range(len(texts))]
    for row, scores in _retrieve_candidates(items, hashes, words.offsets).items():
        doc_words, ngrams_by_width = (
            hashes[words.offsets[row] : words.offsets[row + 1]],
            {},
        )
        for item, score in scores.items():
            item_words = items.words[items.offsets[item] : items.offsets[item + 1]]
            width = min(search.gram, len(item_words))
            if width not in ngrams_by_width:
                ngrams_by_width[width] = set(window_hashes(doc_words, width).tolist())
            matches = [
                ngram in ngrams_by_width[width]
                for ngram in window_hashes(item_words, width).tolist()
            ]
            covered = np.convolve(matches, np.ones(width)) > 0
            if covered.sum() < min(search.min_words, len(item_words)):
                continue
            parts = np.split(covered, [items.question_words[item]])
            question_overlap, answer_overlap = (
                part.sum() / max(len(part), 1) for part in parts
            )
            if max(question_overlap, answer_overlap) >= search.min_overlap:
                overlaps = {
                    "question_overlap": question_overlap,
                    "answer_overlap": answer_overlap,
                }
                leaks[row].append(
                    {
                        "item_id": items.ids[item],
                        "score": min(score / _SCORE_SCALE, 1.0),
                    }
                    | overlaps
                )
    return pa.array(leaks)


def _retrieve_candidates(
    items: _IndexedItems, hashes: np.ndarray, offsets: np.ndarray
) -> dict[int, dict]:
    """Query the index with each text's n-grams and return its best score per candidate item."""
    best_scores = {}
    for width in items.widths:
        ngrams, ngram_offsets = ngram_hashes(hashes, offsets, width)
        term_ids = items.index.vocabulary.get_indexer(ngrams)
        in_vocabulary = np.flatnonzero(term_ids >= 0)
        for row, entry, score in items.index.retrieve(
            offsets_to_row_indices(ngram_offsets)[in_vocabulary],
            term_ids[in_vocabulary],
            items.thresholds,
        ):
            scores = best_scores.setdefault(row, {})
            item = items.item_of_entry[entry]
            scores[item] = max(score, scores.get(item, 0))
    return best_scores
