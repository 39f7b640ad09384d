"""Order MinHash fingerprints (Marçais et al., Bioinformatics 2019), a locality-sensitive hash for edit distance.

Plain MinHash treats a text as a set of k-mers, so it cannot distinguish it from a reordered or repeated copy.
Order MinHash treats each occurrence of a k-mer as a distinct element, and each signature slot hashes the few
lowest-ranked elements in the order they appear in the text.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionfeed.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_start_indices,
    mark_run_starts,
    sort_rows,
    to_list_array,
)
from motionfeed.llm.frames import batch_udf
from motionfeed.llm.words import LOW_BYTE_MASKS, uint64_windows, to_bytes

_HALF_BITS = np.uint64(32)
_RANK_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of ``slots`` hashes, each combining ``picks`` k-mers of ``k`` UTF-8 bytes.

    A text shorter than ``k``, including an empty or null one, is a single k-mer. Equal texts have equal signatures.
    """

    k: int = 8
    picks: int = 2
    slots: int = 64

    def __post_init__(self):
        if not 1 <= self.k <= 8 or self.picks < 1 or self.slots < 1:
            raise ValueError("k must be from 1 to 8, and picks and slots positive")

    def signatures(self, *text_columns: Column | str) -> Column:
        """Return an array with the signature of each text column. Duplicate texts in a batch are hashed once."""
        return batch_udf(self._sign_columns, "array<array<int>>")(*text_columns)

    def _sign_columns(self, *columns: pa.Array) -> pa.ListArray:
        encoded = pa.concat_arrays(columns).fill_null("").dictionary_encode()
        row_major_indices = (
            encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        )
        signatures = to_list_array(
            self.sign(encoded.dictionary)[row_major_indices].ravel(),
            np.arange(len(row_major_indices) + 1) * self.slots,
        )
        return to_list_array(signatures, np.arange(len(columns[0]) + 1) * len(columns))

    def sign(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix with one signature for each text."""
        kmers, positions, elements, offsets = self._elements(texts)
        permutations = mix64(np.arange(self.slots)).astype(np.uint32)[:, None] | 1
        selected = np.empty((len(texts), self.slots, self.picks), np.int64)
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            slots_per_batch = max(1, _RANK_BATCH_SIZE // (end - start))
            for slot in range(0, self.slots, slots_per_batch):
                ranks = (
                    permutations[slot : slot + slots_per_batch] * elements[start:end]
                )
                for pick in range(self.picks):
                    min_indices = ranks.argmin(axis=1)
                    ranks[np.arange(len(ranks)), min_indices] = 2**32 - 1
                    selected[row, slot : slot + slots_per_batch, pick] = (
                        start + min_indices
                    )
        in_text_order = np.take_along_axis(
            selected, positions[selected].argsort(axis=2), axis=2
        )
        slot_hashes = np.zeros(selected.shape[:2], np.uint64)
        for pick in range(self.picks):
            slot_hashes = mix64(slot_hashes + kmers[in_text_order[:, :, pick]])
        return slot_hashes.astype(np.uint32).view(np.int32)

    def _elements(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the k-mer hashes, their positions, the (k-mer, occurrence) hashes and the per-text offsets."""
        # 0xFF never occurs in UTF-8, so a padded short text cannot equal another text.
        data, byte_offsets = to_bytes(texts, ending=b"\xff" * self.k)
        counts = np.maximum(np.diff(byte_offsets) - 2 * self.k + 1, 1)
        offsets = counts_to_offsets(counts)
        positions = concat_ranges(byte_offsets[:-1], counts)
        keys = mix64(
            uint64_windows(data)[positions] & LOW_BYTE_MASKS[self.k]
        ) << _HALF_BITS | positions.view(np.uint64)
        sort_rows(keys, offsets)
        kmers = keys >> _HALF_BITS
        occurrence = np.arange(len(keys)) - run_start_indices(
            mark_run_starts(kmers, np.repeat(offsets[:-1], counts))
        )
        elements = (
            mix64(occurrence.view(np.uint64) * GOLDEN_RATIO_64 + kmers).astype(
                np.uint32
            )
            | 1
        )
        return kmers, keys.astype(np.uint32), elements, offsets


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots in two signatures: 1 for equal texts, near 0 for unrelated ones."""
    return F.size(
        F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False)
    ) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per slot."""
    digits = F.transform(
        signature, lambda slot: F.lpad(F.hex(slot.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``signature`` and hex-encoded ``fingerprint``, without a shuffle."""
    signatures = docs.select("doc_id", hasher.signatures("text")[0].alias("signature"))
    return signatures.withColumn("fingerprint", signature_to_hex(F.col("signature")))
