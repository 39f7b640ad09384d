from collections import Counter

import pytest

from motionfeed.expected import load_expected_sql
from motionfeed.llm.queries import repeated_word_removal
from motionfeed.llm.substring_dedup import (
    compute_word_dedup,
    find_repeats,
    remove_repeated_words,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents,
    random_text,
    repetitive_texts,
    rows_by_id,
    run_sql,
    words_of,
)


def find_repeated_positions(texts, window_size):
    seen, positions = set(), set()
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                positions.update(
                    (doc_id, pos) for pos in range(start, start + window_size)
                )
            seen.add(window)
    return positions


@pytest.mark.parametrize(("min_words", "segments_per_shard"), [(20, 3), (5, 512)])
def test_repeats_are_valid_and_match_brute_force_coverage(
    spark, min_words, segments_per_shard
):
    texts, positions = repetitive_texts(), set()
    words = [words_of(text) for text in texts]
    for repeat in find_repeats(
        make_documents(spark, texts), min_words, segments_per_shard
    ).collect():
        repeated_words = words[repeat.doc_id][repeat.start : repeat.end]
        assert len(repeated_words) >= min_words
        assert (
            repeated_words
            == words[repeat.source_id][repeat.source_start :][: len(repeated_words)]
        )
        assert (repeat.source_id, repeat.source_start) < (repeat.doc_id, repeat.start)
        positions.update(
            (repeat.doc_id, pos) for pos in range(repeat.start, repeat.end)
        )
    assert positions == find_repeated_positions(texts, min_words)


def test_extends_matches_in_both_directions(spark):
    passage = random_text(1, 300)
    short_passage = random_text(2, 19)
    texts = [
        f"a b {passage} c {short_passage}",
        f"d {passage} e {short_passage}",
        "to and fro " * 2000,
    ]
    repeats = find_repeats(make_documents(spark, texts)).drop("version").collect()
    assert sorted(map(tuple, repeats)) == [(1, 1, 301, 0, 2), (2, 3, 6000, 2, 0)]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(load_expected_sql("removed_words"), data_dir, "documents")
    assert rows_by_id(repeated_word_removal(spark, data_dir)) == {
        row["doc_id"]: row for row in expected
    }


def test_dedup_preserves_whitespace_and_other_columns(spark):
    shared = random_text(1, 20)
    unique = random_text(2, 60)
    cases = [
        (-7, f" {shared}\n", f" {shared}\n"),
        (2, f"one\n\n{shared} two\tthree", "one\n\ntwo\tthree"),
        (2, shared, ""),
        (4, None, None),
        (None, shared, shared),
        (5, unique, unique),
    ]
    ids, texts, _ = zip(*cases, cases[-1])
    result = remove_repeated_words(make_documents(spark, texts, ids, clashing=True))
    assert Counter(map(tuple, result.collect())) == Counter(
        (doc_id, expected, *CONFLICTING_COLUMNS) for doc_id, _, expected in cases
    )


def test_removes_long_duplicate_as_single_span(spark):
    long_text = random_text(1, 300_000)
    results = rows_by_id(
        compute_word_dedup(make_documents(spark, [long_text, f"{long_text} end"]))
    )
    assert results[0]["kept"] == long_text
    assert (results[1]["spans"], results[1]["kept"]) == (
        [{"start": 0, "end": 300_000}],
        "end",
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_word_dedup(make_documents(spark, [])).collect() == []
