"""Weighted finite-state transducers compiled from a SentencePiece model, vectorized over batches of texts.

text ∘ ``Normalizer`` ∘ ``Lexicon`` is a lattice of all segmentations of a text, and the tokenization is
its shortest path in the tropical semiring. A unigram model weights each piece by its negative log probability.
A BPE model is also composed with ``BpeAcceptor``, which leaves a single path with finite weight.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from motionfeed.llm.arrays import GOLDEN_RATIO_64, run_start_indices, mark_run_starts
from motionfeed.llm.words import to_bytes

# Terminates each input. This byte never occurs in valid UTF-8, so no transition consumes it.
END_MARKER = b"\xff"
_MEMO_BITS = 20
_VECTORIZED_SCAN_BYTES = 512


def build_longest_match_pattern(symbols: Iterable[str]) -> bytes:
    """Return a regex that matches the longest symbol at a position, or an empty pattern if there are no symbols."""
    return b"|".join(
        map(re.escape, sorted(map(str.encode, symbols), key=len, reverse=True))
    )


@dataclass(frozen=True)
class Normalizer:
    """A deterministic transducer that normalizes characters, then spaces. The word marker ▁ becomes a space.

    Matches of the ``verbatim`` pattern are exempt from character normalization.
    """

    charsmap: bytes
    verbatim: bytes
    squeezes_spaces: bool
    adds_space: bool

    def apply(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        prefix = pc.if_else(pc.equal(texts, ""), "", " " * self.adds_space)
        if self.charsmap:
            texts = self._rewrite(texts)
        if self.squeezes_spaces:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.binary_join_element_wise(
            prefix, pc.replace_substring(texts, "▁", " "), ""
        )
        return pc.ascii_rtrim(texts, " ") if self.squeezes_spaces else texts

    def _rewrite(self, texts: pa.Array) -> pa.Array:
        """Replace leftmost-longest matches using the model's character map, which is stored as a double-array trie."""
        trie_size = int.from_bytes(self.charsmap[:4], "little")
        units = np.frombuffer(self.charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        outputs = self.charsmap[4 + trie_size :]
        offsets = units >> 10 << (units >> 6 & 8)
        labels = units & 0x800000FF
        is_final = units >> 8 & 1 == 1
        data, _ = to_bytes(texts, END_MARKER)
        starts, states, length, matches = (
            np.arange(len(data)),
            np.full(len(data), offsets[0]),
            0,
            {},
        )
        while len(starts):
            next_bytes = data[starts + length]
            active = (labels[states ^ next_bytes] == next_bytes) & (
                next_bytes != END_MARKER[0]
            )
            starts, arcs, length = (
                starts[active],
                (states ^ next_bytes)[active],
                length + 1,
            )
            states, final = arcs ^ offsets[arcs], is_final[arcs]
            replacements = [
                outputs[pos : outputs.index(0, pos)]
                for pos in (units[states[final]] & 0x7FFFFFFF).tolist()
            ]
            matches.update(
                (start, (length, output))
                for start, output in zip(starts[final].tolist(), replacements)
            )
        source, parts, consumed = data.tobytes(), [], 0
        if self.verbatim:
            verbatim_matches = re.finditer(b"(?=(%s))" % self.verbatim, source)
            matches.update(
                (match.start(), (len(match[1]), match[1])) for match in verbatim_matches
            )
        for start, (length, output) in sorted(matches.items()):
            if start >= consumed:
                parts += source[consumed:start], output
                consumed = start + length
        return pa.array(
            b"".join([*parts, source[consumed:]]).split(END_MARKER)[:-1], pa.string()
        )


@dataclass
class Lattice:
    """An acyclic transducer whose states are byte positions. Arc ``i`` emits ``pieces[i]``."""

    size: int
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def shortest_path(
        self, weights: np.ndarray, transition_cost: Callable | None
    ) -> np.ndarray:
        """Return the arcs of the minimum-weight path. ``transition_cost(previous, piece)`` adds to an arc's weight.

        States that no arc spans are cut vertices on every path, so the segments between them are solved in
        parallel. Keeping one path per state is exact, since ``transition_cost`` lets only one path reach it.
        """
        max_targets = np.zeros(self.size, np.int32)
        np.maximum.at(max_targets, self.sources, self.targets)
        is_cut = np.append(0, np.maximum.accumulate(max_targets)) <= np.arange(
            self.size + 1
        )
        depths = self.sources - run_start_indices(is_cut).astype(np.int32)[self.sources]
        is_shallow = depths < _VECTORIZED_SCAN_BYTES
        order = np.flatnonzero(is_shallow)[
            np.argsort(depths[is_shallow].astype(np.uint16), kind="stable")
        ]
        distance = np.full(self.size + 1, np.inf)
        backpointers = np.full(self.size + 1, -1)
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(depths[order])).tolist(), len(order)]
        ):
            arcs = order[start:end]
            sources = self.sources[arcs]
            targets = self.targets[arcs]
            pieces = self.pieces[arcs]
            path_costs = weights[pieces]
            if start:
                path_costs += distance[sources] + (
                    transition_cost(self.pieces[backpointers[sources]], pieces)
                    if transition_cost
                    else 0
                )
            shorter = np.flatnonzero(path_costs < distance[targets])
            distance[targets[shorter]], backpointers[targets[shorter]] = (
                path_costs[shorter],
                arcs[shorter],
            )
        self._relax_in_turn(
            np.flatnonzero(~is_shallow),
            weights,
            transition_cost,
            distance.data,
            backpointers.data,
        )
        on_path = np.zeros(len(depths), bool)
        states = np.flatnonzero(is_cut & (backpointers >= 0))
        while len(states):
            on_path[backpointers[states]] = True
            states = self.sources[backpointers[states]]
            states = states[~is_cut[states]]
        return np.flatnonzero(on_path)

    def _relax_in_turn(
        self,
        arcs: np.ndarray,
        weights: np.ndarray,
        transition_cost: Callable | None,
        distance: memoryview,
        backpointers: memoryview,
    ) -> None:
        """Relax arcs sequentially in the rare long segments (e.g. separator lines or DNA), caching repeated costs."""

        @lru_cache(2**16)
        def get_allowed_arcs(
            previous: int, packed_candidates: bytes
        ) -> list[tuple[int, float]]:
            candidates = np.frombuffer(packed_candidates, self.pieces.dtype)
            costs = weights[candidates] + (
                transition_cost(np.full(len(candidates), previous), candidates)
                if transition_cost
                else 0
            )
            return [
                (index, cost)
                for index, cost in enumerate(costs.tolist())
                if cost < np.inf
            ]

        arcs = arcs[np.argsort(self.sources[arcs], kind="stable")]
        offsets = np.append(
            np.flatnonzero(mark_run_starts(self.sources[arcs])), len(arcs)
        )
        arc_pieces = self.pieces[arcs].data
        arc_ids = arcs.data
        sources = self.sources.data
        targets = self.targets.data
        pieces = self.pieces.data
        for start, end in pairwise(offsets.data):
            source = sources[arc_ids[start]]
            for index, cost in get_allowed_arcs(
                pieces[backpointers[source]], arc_pieces[start:end].tobytes()
            ):
                arc = arc_ids[start + index]
                path_cost = distance[source] + cost
                if path_cost < distance[targets[arc]]:
                    distance[targets[arc]], backpointers[targets[arc]] = path_cost, arc


class Lexicon:
    """The Kleene closure of a byte-to-piece trie, with a fallback arc for each out-of-vocabulary character."""

    def __init__(self, piece_to_id: Mapping[str, int], fallback_id: int):
        states, transitions = {b"": 0}, []
        for piece_bytes in map(str.encode, piece_to_id):
            for length in range(1, len(piece_bytes) + 1):
                if piece_bytes[:length] not in states:
                    states[piece_bytes[:length]] = len(states)
                    transitions.append(
                        states[piece_bytes[: length - 1]] << 8 | piece_bytes[length - 1]
                    )
        self._transitions = pd.Index(transitions, np.int64)
        self._outputs = np.full(len(states), -1, np.int32)
        self._outputs[[states[piece.encode()] for piece in piece_to_id]] = list(
            piece_to_id.values()
        )
        self._fallback = fallback_id

    def compose(self, data: np.ndarray) -> Lattice:
        """Build the lattice for concatenated texts, each terminated by ``END_MARKER``."""
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)).astype(
            np.int32
        )
        is_text = data[char_offsets[:-1]] != END_MARKER[0]
        char_starts = char_offsets[:-1][is_text]
        widths = np.zeros(len(data), np.int32)
        widths[char_starts] = np.diff(char_offsets)[is_text]
        arcs = []
        starts = char_starts
        states = np.zeros(len(char_starts), np.int64)
        length = 0
        while len(starts):
            states = (
                self._transitions.get_indexer(states << 8 | data[starts + length]) + 1
            )
            active = np.flatnonzero(states)
            length = length + 1
            starts, states = starts[active], states[active]
            outputs = self._outputs[states]
            final = np.flatnonzero(outputs >= 0)
            sources = starts[final]
            arcs.append((sources, sources + length, outputs[final]))
            widths[sources[widths[sources] == length]] = 0
        unk_starts = np.flatnonzero(widths).astype(np.int32)
        arcs.append(
            (
                unk_starts,
                unk_starts + widths[unk_starts],
                np.full(len(unk_starts), self._fallback, np.int32),
            )
        )
        return Lattice(len(data), *map(np.concatenate, zip(*arcs)))


class BpeAcceptor:
    """An acceptor for exactly the piece sequences that BPE produces. Its state is the previous piece.

    A sequence is valid if applying BPE to the characters of each adjacent pair reproduces that pair (Berglund,
    Martens and van der Merwe, CIAA 2024). There are too many pairs to enumerate, so arc weights are computed lazily.
    """

    def __init__(self, piece_to_id: Mapping[str, int], scores: np.ndarray):
        ranks = {
            piece: -scores[piece_id].item() for piece, piece_id in piece_to_id.items()
        }
        self.reachable = {}
        self._first_steps = np.zeros(len(scores), np.int64)
        steps = []
        merges = {}
        for piece, piece_id in piece_to_id.items():
            for split in range(1, len(piece)):
                if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                    merges[
                        piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]
                    ] = ranks[piece]
            if all(character in piece_to_id for character in piece) and (
                history := _merge_history(piece, ranks)
            ):
                self.reachable[piece], self._first_steps[piece_id] = piece_id, len(
                    steps
                )
                steps += [
                    (rank, piece_to_id[left], piece_to_id[right])
                    for rank, left, right in history
                ]
        self._next_ranks, self._left_edges, self._right_edges = map(
            np.array, zip(*steps)
        )
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_ranks = np.array([*merges.values(), np.inf])
        self._memo = None

    def weigh(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition costs: 0 where a piece may follow the previous one, infinity otherwise."""
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1)
        pairs = previous.astype(np.int64) << 31 | pieces
        slots = (
            pairs.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        cached = self._memo[slots]
        misses = np.flatnonzero(cached >> 1 != pairs)
        if len(misses):
            self._memo[slots[misses]] = cached[misses] = pairs[
                misses
            ] << 1 | self._stay_apart(previous[misses], pieces[misses])
        return np.where(cached & 1, 0.0, np.inf)

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in rank order, and return True where no cross-boundary merge takes priority."""
        is_valid = np.ones(len(left_ids), bool)
        pair_indices = np.arange(len(left_ids))
        left = self._first_steps[left_ids]
        right = self._first_steps[right_ids]
        while len(pair_indices):
            left_rank = self._next_ranks[left]
            right_rank = self._next_ranks[right]
            boundary_key = self._right_edges[left] << 32 | self._left_edges[right]
            boundary_rank = self._merge_ranks[self._merges.get_indexer(boundary_key)]
            merges_across = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pair_indices[merges_across]] = False
            active = ~merges_across & (np.minimum(left_rank, right_rank) < np.inf)
            left_is_next = left_rank <= right_rank
            pair_indices = pair_indices[active]
            left = (left + left_is_next)[active]
            right = (right + ~left_is_next)[active]
        return is_valid


def _merge_history(
    piece: str, ranks: Mapping[str, float]
) -> list[tuple[float, str, str]]:
    """Return (rank, first symbol, last symbol) before each merge that builds a piece, or [] if it is unreachable."""
    symbols, history = list(piece), []
    while len(symbols) > 1:
        rank, pos = min(
            (ranks.get(left + right, np.inf), pos)
            for pos, (left, right) in enumerate(pairwise(symbols))
        )
        if rank == np.inf:
            return []
        history.append((rank, symbols[0], symbols[-1]))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*history, (np.inf, piece, piece)]
