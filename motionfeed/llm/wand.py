"""Threshold retrieval with block-max WAND (Ding and Suel, SIGIR 2011), vectorized over batches of queries.

All posting lists are split into blocks at the same entry ids, as in Dimopoulos, Nepomnyachiy and Suel (SIGIR 2013).
This lets all block upper bounds be summed in one pass, so cursors only visit blocks that can contain a match.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from motionfeed.llm.arrays import (
    counts_to_offsets,
    chunk_by_weight,
    concat_ranges,
    run_start_indices,
    mark_run_starts,
)

BLOCK_ENTRIES = 4

_BOUNDS_PER_BATCH = 2**16
_NO_PIVOT = 2**31


class InvertedIndex:
    """Posting lists that store an integer impact score for each (hashed term, entry) pair."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        order = np.lexsort([entries, term_ids])
        term_ids = term_ids[order]
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.vocabulary = pd.Index(vocabulary)
        self.postings = term_ids << 32 | self.entries
        block_starts = np.flatnonzero(
            mark_run_starts(term_ids, self.entries // BLOCK_ENTRIES)
        )
        self.block_offsets = np.append(block_starts, len(term_ids))
        self.block_numbers = self.entries[block_starts] // BLOCK_ENTRIES
        self.block_maxima = np.maximum.reduceat(self.impacts, block_starts).astype(
            float
        )
        self.term_blocks = np.searchsorted(
            term_ids[block_starts], np.arange(len(vocabulary) + 1)
        )
        self.n_blocks = self.block_numbers.max(initial=0) + 1

    def retrieve(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int | np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield every (query, entry, score) that scores at least ``threshold``, given as a scalar or per entry.

        Query ``query_ids[i]`` contains the term at vocabulary index ``term_ids[i]``. Duplicate terms count once.
        """
        thresholds = np.broadcast_to(threshold, self.entries.max(initial=-1) + 1)
        min_thresholds = np.minimum.reduceat(
            thresholds, np.arange(0, len(thresholds), BLOCK_ENTRIES)
        )
        query_terms = np.sort(query_ids << 32 | term_ids)
        query_terms = query_terms[mark_run_starts(query_terms)]
        query_ids = query_terms >> 32
        term_ids = query_terms & (2**32 - 1)
        is_first = mark_run_starts(query_ids)
        offsets = np.append(np.flatnonzero(is_first), len(query_terms))
        query_indices = np.cumsum(is_first) - 1
        block_counts = self.term_blocks[term_ids + 1] - self.term_blocks[term_ids]
        for start, end in chunk_by_weight(
            np.diff(counts_to_offsets(block_counts)[offsets]) + self.n_blocks,
            _BOUNDS_PER_BATCH,
        ):
            batch = slice(offsets[start], offsets[end])
            blocks = concat_ranges(
                self.term_blocks[term_ids[batch]], block_counts[batch]
            )
            search_ids = (
                np.repeat(
                    (query_indices[batch] - start) * self.n_blocks, block_counts[batch]
                )
                + self.block_numbers[blocks]
            )
            upper_bounds = np.bincount(search_ids, self.block_maxima[blocks])[
                search_ids
            ]
            candidates = np.flatnonzero(
                upper_bounds >= min_thresholds[self.block_numbers[blocks]]
            )
            for search_id, entry, score in self._walk(
                search_ids[candidates], blocks[candidates], min_thresholds
            ):
                if score >= thresholds[entry]:
                    yield query_ids[
                        offsets[start + search_id // self.n_blocks]
                    ], entry, score

    def _walk(
        self, search_ids: np.ndarray, blocks: np.ndarray, min_thresholds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Run WAND within each block, using the minimum threshold of its entries.

        A search is one query over one range of entries, with a cursor for each term.
        """
        cursors = self.block_offsets[blocks]
        while len(cursors):
            order = np.argsort(search_ids << 32 | self.entries[cursors])
            search_ids = search_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self.entries[cursors]
            is_first = mark_run_starts(search_ids)
            search_starts = np.flatnonzero(is_first)
            search_indices = np.cumsum(is_first) - 1
            threshold = min_thresholds[self.block_numbers[blocks]]

            # The pivot is the first entry at which the cumulative upper bound reaches the threshold.
            upper_bounds = np.append(0, np.cumsum(self.block_maxima[blocks]))
            reaches_threshold = (
                upper_bounds[1:] - upper_bounds[run_start_indices(is_first)]
                >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(reaches_threshold, entries, _NO_PIVOT), search_starts
            )
            cursor_pivots = pivots[search_indices]

            # Score the pivot once no cursor is behind it. Until then, advance the lagging cursors to the pivot.
            is_scored = (entries == cursor_pivots) & (entries[search_starts] == pivots)[
                search_indices
            ]
            scores = np.add.reduceat(self.impacts[cursors] * is_scored, search_starts)
            hits = scores >= threshold[search_starts]
            yield from zip(
                search_ids[search_starts[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )
            lagging = (entries < cursor_pivots) & (cursor_pivots < _NO_PIVOT)
            targets = (
                self.postings[cursors[lagging]] + (cursor_pivots - entries)[lagging]
            )
            cursors[lagging] = np.searchsorted(self.postings, targets)
            cursors += is_scored
            active = (cursor_pivots < _NO_PIVOT) & (
                cursors < self.block_offsets[blocks + 1]
            )
            search_ids = search_ids[active]
            blocks = blocks[active]
            cursors = cursors[active]
