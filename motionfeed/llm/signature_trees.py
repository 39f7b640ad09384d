"""Signature trees for finding similar pairs between two blocks of sets without an all-pairs comparison."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from motionfeed.llm.arrays import offsets_to_row_indices

FANOUT = 4
_WORDS_PER_BATCH = 2**19


@dataclass
class Level:
    """One tree level. Each node stores the OR of its leaves' token bitmaps and their min and max set sizes."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        group_starts = np.arange(0, len(self.bitmaps), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts, axis=0),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


def build_token_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a bitmap for each set, with one bit per token that appears in at least two sets.

    Tokens never collide on a bit, so bitmaps do not saturate and intersecting two gives the sets' exact overlap.
    """
    _, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared_mask = is_shared[token_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[token_ids[shared_mask]]
    bitmaps = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    word_indices = (
        offsets_to_row_indices(offsets)[shared_mask] * bitmaps.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitmaps.reshape(-1),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray, capacity: int) -> list[Level]:
    """Build a signature tree as a list of levels, leaves first. Trees of equal ``capacity`` have equal height."""
    levels = [Level(bitmaps, sizes, sizes)]
    while FANOUT ** (len(levels) - 1) < capacity:
        levels.append(levels[-1].parents())
    return levels


def find_similar_leaves(
    left: list[Level], right: list[Level], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Traverse two trees together and yield the leaf pairs that meet the Jaccard ``threshold``, with their overlaps.

    The overlap of any two sets under a node pair is bounded by the overlap of the nodes' bitmaps and by each node's
    largest set size. The pair is pruned if that bound misses the threshold even for the smallest sets. A self-join
    yields each pair once.
    """
    left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
    pairs_per_batch = max(1, _WORDS_PER_BATCH // left[0].bitmaps.shape[1])
    stack = [(len(left) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, left_nodes, right_nodes = stack.pop()
        left_level = left[height]
        right_level = right[height]
        overlap = np.bitwise_count(
            left_level.bitmaps[left_nodes] & right_level.bitmaps[right_nodes]
        ).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(
            overlap,
            np.minimum(
                left_level.largest[left_nodes], right_level.largest[right_nodes]
            ),
        )
        union = (
            np.maximum(left_level.smallest[left_nodes], overlap)
            + np.maximum(right_level.smallest[right_nodes], overlap)
            - overlap
        )
        is_candidate = overlap * threshold.denominator >= union * threshold.numerator
        if left is right:
            is_candidate &= (
                left_nodes <= right_nodes if height else left_nodes < right_nodes
            )
        left_nodes = left_nodes[is_candidate]
        right_nodes = right_nodes[is_candidate]
        if not height:
            yield left_nodes, right_nodes, overlap[is_candidate]
            continue
        left_nodes = (left_nodes[:, None] * FANOUT + left_child).ravel()
        right_nodes = (right_nodes[:, None] * FANOUT + right_child).ravel()
        in_bounds = (left_nodes < len(left[height - 1].bitmaps)) & (
            right_nodes < len(right[height - 1].bitmaps)
        )
        left_nodes = left_nodes[in_bounds]
        right_nodes = right_nodes[in_bounds]
        for start in range(0, len(left_nodes), pairs_per_batch):
            stack.append(
                (
                    height - 1,
                    left_nodes[start : start + pairs_per_batch],
                    right_nodes[start : start + pairs_per_batch],
                )
            )
