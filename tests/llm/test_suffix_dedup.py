import hashlib
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from motionfeed.llm.queries import repeated_byte_removal
from motionfeed.llm.suffix_dedup import (
    build_lcp_array,
    compute_byte_dedup,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents,
    random_text,
    repetitive_texts,
    rows_by_id,
    sample_rows,
)


def brute_force(texts, min_bytes):
    """Yield each text's repeated spans and the bytes remaining after their removal."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[pos : pos + min_bytes])
        for data in encoded
        for pos in range(len(data) - min_bytes + 1)
    )
    for data in encoded:
        removed = np.zeros(len(data), bool)
        for pos in range(len(data) - min_bytes + 1):
            if counts[hash(data[pos : pos + min_bytes])] > 1:
                removed[pos : pos + min_bytes] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield [{"start": start, "end": end} for start, end in spans], np.frombuffer(
            data, np.uint8
        )[~removed].tobytes()


@given(
    st.lists(st.sampled_from([0, 1, 2, 200, 255]), min_size=1, max_size=60).map(bytes),
    st.sampled_from([1, 3, 64]),
)
def test_suffix_array_is_sorted_and_lcp_array_matches_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(("min_bytes", "segments_per_shard"), [(200, 3), (31, 512)])
def test_spans_match_brute_force_with_and_without_anchor_skew(
    spark, min_bytes, segments_per_shard
):
    texts = repetitive_texts()
    results = rows_by_id(
        compute_byte_dedup(
            make_documents(spark, texts),
            min_bytes,
            segments_per_shard=segments_per_shard,
        )
    )
    assert [
        (results[n]["spans"], results[n]["kept"]) for n in range(len(texts))
    ] == list(brute_force(texts, min_bytes))


def test_query_matches_brute_force(spark, data_dir):
    docs = sample_rows(data_dir, "documents")
    results = rows_by_id(repeated_byte_removal(spark, data_dir))
    assert len(results) == len(docs)
    for doc, (spans, remaining) in zip(
        docs, brute_force([doc["text"] for doc in docs], 200)
    ):
        n_bytes = len(doc["text"].encode())
        expected = [
            doc["doc_id"],
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        ]
        assert list(results[doc["doc_id"]].values()) == expected


def test_dedup_respects_utf8_boundaries_and_preserves_other_columns(spark):
    shared = random_text(1, 60)
    unique = random_text(2, 60)
    cases = [
        (1, f"<é{shared}é>", "<>"),
        (2, f"[©{shared}è]", "[]"),
        (2, "a" * 200, "a" * 200),
        (3, "b" * 201, ""),
        (4, None, None),
        (None, shared, shared),
        (5, unique, unique),
    ]
    ids, texts, _ = zip(*cases, cases[-1])
    docs = make_documents(spark, texts, ids, clashing=True)
    result = remove_repeated_bytes(docs)
    assert result.dtypes == docs.dtypes
    assert Counter(map(tuple, result.collect())) == Counter(
        (doc_id, expected, *CONFLICTING_COLUMNS) for doc_id, _, expected in cases
    )


def test_preserves_text_between_thousands_of_repeated_spans(spark):
    passages = [random_text(seed, 60) for seed in range(2000)]
    docs = make_documents(spark, [separator.join(passages) for separator in "#@"])
    assert sorted(map(tuple, remove_repeated_bytes(docs).collect())) == [
        (0, "#" * 1999),
        (1, "@" * 1999),
    ]


def test_empty_input_returns_no_rows(spark):
    assert compute_byte_dedup(make_documents(spark, [])).collect() == []
