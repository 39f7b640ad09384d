from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from motionfeed.llm.arrays import GOLDEN_RATIO_64, mix64
from motionfeed.llm.fingerprints import (
    OrderMinHash,
    fingerprint_documents,
    signature_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    rows_by_id,
)


def reference_signature(text, hasher):
    def hash64(value):
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    data = (text or "").encode().ljust(hasher.k, b"\xff")
    kmer_counts = Counter()
    elements = []
    for position in range(len(data) - hasher.k + 1):
        kmer = (
            hash64(int.from_bytes(data[position : position + hasher.k], "little"))
            % 2**32
        )
        elements.append(
            (
                hash64(kmer_counts[kmer] * int(GOLDEN_RATIO_64) + kmer) | 1,
                position,
                kmer,
            )
        )
        kmer_counts[kmer] += 1
    signature = []
    for slot in range(hasher.slots):
        multiplier, slot_hash = hash64(slot) | 1, 0
        min_elements = (
            sorted(elements, key=lambda element: element[0] * multiplier % 2**32) * 2
        )[: hasher.picks]
        for _, _, kmer in sorted(min_elements, key=lambda element: element[1]):
            slot_hash = hash64(slot_hash + kmer)
        signature.append(slot_hash % 2**32)
    return signature


def agreement(left, right):
    signatures = OrderMinHash(slots=512).sign(pa.array([left, right]))
    return np.mean(signatures[0] == signatures[1])


def test_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 50), random_text(2, 2500)]
    hasher = OrderMinHash(slots=12)
    results = rows_by_id(
        fingerprint_documents(make_documents(spark, texts, clashing=True), hasher)
    )
    for doc_id, text in enumerate(texts):
        assert results[doc_id]["fingerprint"] == "".join(
            f"{slot:08x}" for slot in reference_signature(text, hasher)
        )


def test_similarity_decreases_with_edit_count():
    text = random_text(3, 400)
    scores = [
        agreement(text, apply_random_edits(text, 0, n_edits))
        for n_edits in (0, 10, 60, 300)
    ]
    assert (
        1
        == scores[0]
        > scores[1]
        > scores[2]
        > scores[3]
        > agreement(text, random_text(4, 400))
    )


def test_similarity_is_sensitive_to_kmer_order_and_repetition():
    first = random_text(5, 300)
    second = random_text(6, 300)
    assert 0.35 < agreement(first + second, second + first) < 0.65
    assert agreement(first, first * 3) < 0.2


def test_long_text_is_not_truncated():
    text = random_text(7, 40_000)
    assert (
        0.3 < agreement(text + random_text(8, 5000), text + random_text(9, 5000)) < 0.9
    )


def test_signature_similarity_compares_columns_row_wise(spark):
    pairs = spark.createDataFrame(
        [(0, None, ""), (1, "same text", "same text"), (2, "same text", "another")]
    )
    signatures = pairs.select("_1", OrderMinHash().signatures("_2", "_3").alias("both"))
    assert dict(
        signatures.select(
            "_1", signature_similarity(F.col("both")[0], F.col("both")[1])
        ).collect()
    ) == {0: 1, 1: 1, 2: 0}


def test_preserves_row_count_and_handles_empty_input(spark):
    assert (
        len(
            fingerprint_documents(
                make_documents(spark, ["a", "a", "b"], [1, 1, None])
            ).collect()
        )
        == 3
    )
    assert fingerprint_documents(make_documents(spark, [])).collect() == []
