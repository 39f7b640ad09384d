"""Vectorized tokenization and n-gram hashing for text batches, without per-token Python objects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motionfeed.llm.arrays import mix64, counts_to_offsets, concat_ranges, window_hashes

# Byte lookup tables: 1 for word bytes, 0 for delimiters.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The Latin-1, general and CJK punctuation blocks.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def to_bytes(texts: pa.Array, ending: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 buffer and offsets of ``texts``, appending ``ending`` to each. Nulls are treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    if ending:
        texts = pc.binary_join_element_wise(texts, ending, b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Extract byte ranges, which must be sorted and non-overlapping."""
    boundaries = np.append(np.column_stack([starts, ends]), len(data))
    return from_bytes(data, boundaries).take(np.arange(0, len(boundaries) - 1, 2))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a zero-padded uint64 view of the eight bytes at each offset, including ``len(data)``."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


@dataclass
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``origins[t]`` and word ``offsets[t]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        chunks = uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_word_idx] - 1) // 8
        byte_pos = 8 * concat_ranges(1, tail_chunk_counts)
        word_idx = np.repeat(long_word_idx, tail_chunk_counts)
        tails = (
            chunks[self.starts[word_idx] + byte_pos]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_pos, 8)]
        )
        np.add.at(hashes, word_idx, mix64(tails ^ mix64(byte_pos)))
        return mix64(hashes + mix64(lengths))

    def stems(self, prefix_len: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the first ``prefix_len`` bytes (at most 8) of each word longer than that. Return hashes and offsets."""
        is_longer = self.ends - self.starts > prefix_len
        return (
            mix64(
                uint64_windows(self.data)[self.starts[is_longer]]
                & LOW_BYTE_MASKS[prefix_len]
            ),
            counts_to_offsets(is_longer)[self.offsets],
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words in this batch. Two words share a code if and only if they are equal."""
        return (
            slice_bytes(self.data, self.starts, self.ends)
            .dictionary_encode()
            .indices.to_numpy()
        )


def split_words(texts: pa.Array, word_byte_table: bytes = NOT_SPACE) -> Words:
    """Tokenize into maximal runs of the bytes flagged in ``word_byte_table``. Splits on ASCII whitespace by default."""
    data, text_offsets = to_bytes(texts, ending=b" ")
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(data.tobytes().translate(word_byte_table), bool),
            prepend=False,
        )
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def split_terms(texts: pa.Array) -> Words:
    """Tokenize into lowercase search terms, dropping punctuation."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        _ALPHANUMERIC,
    )


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int, whole_if_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row's word n-grams, and return the hashes with their offsets.

    Rows with fewer than ``n`` words produce no n-grams. With ``whole_if_short``, a short, non-empty
    row instead produces a single n-gram of all its words.
    """
    word_counts = np.diff(offsets)
    ngram_counts = np.maximum(word_counts - n + 1, (word_counts > 0) & whole_if_short)
    padded_offsets = counts_to_offsets(word_counts + n - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    return window_hashes(padded, n)[
        concat_ranges(padded_offsets[:-1], ngram_counts)
    ], counts_to_offsets(ngram_counts)
