from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from motionfeed.llm.arrays import counts_to_offsets
from motionfeed.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from motionfeed.llm.queries import near_duplicate_components
from motionfeed.llm.signature_trees import (
    build_tree,
    find_similar_leaves,
    build_token_bitmaps,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents,
    apply_random_edits,
    random_text,
    repetitive_texts,
    rows_by_id,
    sample_rows,
)


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[pos : pos + size])
        for pos in range(max(len(words) - size + 1, bool(words)))
    )


def links_of(sets, threshold):
    return {
        (left, right): len(sets[left] & sets[right]) / len(sets[left] | sets[right])
        for left, right in combinations(range(len(sets)), 2)
        if min(len(sets[left]), len(sets[right])) + 1
        > float(threshold) * max(len(sets[left]), len(sets[right]))
        and (overlap := len(sets[left] & sets[right]))
        and Fraction(overlap, len(sets[left]) + len(sets[right]) - overlap) >= threshold
    }


def brute_force(texts, config):
    sets = [shingle_set(text, config.words) for text in texts]
    edges = links_of(sets, config.ratio)
    roots = list(range(len(sets)))
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    degrees = Counter(node for edge in edges for node in edge)
    return {
        n: {
            "doc_id": n,
            "n_shingles": len(sets[n]),
            "component_id": roots[n],
            "n_links": degrees[n],
        }
        for n in range(len(sets))
    }


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_tree_traversal_finds_all_similar_pairs(sets, threshold):
    sizes = np.array(list(map(len, sets)))
    mid = len(sets) // 2
    bitmaps = build_token_bitmaps(
        np.array([token for tokens in sets for token in tokens]),
        counts_to_offsets(sizes),
    )
    full_tree, left_tree, right_tree = (
        build_tree(bitmaps[part], sizes[part], len(sets))
        for part in np.s_[:, :mid, mid:]
    )
    self_join_pairs = [
        pair
        for *sides, _ in find_similar_leaves(full_tree, full_tree, threshold)
        for pair in zip(*sides)
    ]
    cross_pairs = [
        pair
        for left_ids, right_ids, _ in find_similar_leaves(
            left_tree, right_tree, threshold
        )
        for pair in zip(left_ids, right_ids + mid)
    ]
    assert sorted(self_join_pairs) == list(links_of(sets, threshold))
    assert sorted(cross_pairs) == [
        (left, right) for left, right in sorted(self_join_pairs) if left < mid <= right
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(3, 0.9, block_sets=(4, 8)),
        JaccardJoinConfig(2, 0.45, common_shingles=0),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    chain = [random_text("chain", 200)]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], seed, 3))
    texts = repetitive_texts() + chain[::-1]
    assert rows_by_id(
        find_similarity_components(make_documents(spark, texts), join)
    ) == brute_force(texts, join)


def test_similar_pairs_use_first_document_of_each_distinct_shingle_set(spark):
    texts = repetitive_texts()
    config = JaccardJoinConfig(block_sets=(4, 8))
    sets = [shingle_set(text, config.words) for text in texts]
    canonical_ids = [
        sets.index(tokens) if tokens else doc_id for doc_id, tokens in enumerate(sets)
    ]
    pairs, members = find_similar_pairs(make_documents(spark, texts), config)
    expected = [
        (*edge, jaccard)
        for edge, jaccard in links_of(sets, config.ratio).items()
        if set(edge) <= set(canonical_ids)
    ]
    assert sorted(map(tuple, pairs.collect())) == expected
    assert dict(members.collect()) == dict(enumerate(canonical_ids))


def test_query_matches_brute_force(spark, data_dir):
    texts = [
        doc["text"]
        for doc in sorted(
            sample_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assert rows_by_id(near_duplicate_components(spark, data_dir)) == brute_force(
        texts, JaccardJoinConfig(3, 0.9)
    )


def test_dedup_keeps_one_document_per_component_and_preserves_other_columns(spark):
    eight_shingle_text = " ".join("abcdefghijkl")
    unrelated_text = random_text(2, 100)
    expected = [
        (3, eight_shingle_text),
        (4, None),
        (5, ""),
        (6, unrelated_text),
        (None, eight_shingle_text),
        (9, "a b c d e f g h i j"),
    ]
    # Sharing 8 of 10 shingles puts the Jaccard similarity exactly at the threshold.
    ids, texts = zip(
        *expected,
        (3, eight_shingle_text),
        (6, eight_shingle_text.upper()),
        (8, eight_shingle_text + " m n"),
    )
    result = drop_near_duplicates(make_documents(spark, texts, ids, clashing=True))
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
