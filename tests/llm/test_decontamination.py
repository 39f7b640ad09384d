import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from motionfeed.llm.decontamination import (
    LeakSearchConfig,
    parse_benchmark_items,
    build_bm25_postings,
    drop_contaminated,
    find_leaks,
)
from motionfeed.llm.queries import benchmark_leaks
from motionfeed.llm.wand import InvertedIndex
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    rows_by_id,
    sample_rows,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 7), st.integers(0, 14)), st.integers(1, 9), max_size=70
    ),
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 7)), max_size=30),
    st.integers(1, 20),
)
def test_wand_matches_exhaustive_scoring(postings, query_terms, threshold):
    index = InvertedIndex(
        *np.array([(*key, impact) for key, impact in postings.items()], np.int64)
        .reshape(-1, 3)
        .T
    )
    queries, terms = np.array(query_terms, np.int64).reshape(-1, 2).T
    terms = index.vocabulary.get_indexer(terms)
    scores = Counter()
    for query, term in set(query_terms):
        scores.update(
            {
                (query, entry): impact
                for (indexed_term, entry), impact in postings.items()
                if indexed_term == term
            }
        )
    expected = sorted(
        (*pair, score) for pair, score in scores.items() if score >= threshold
    )
    assert (
        sorted(index.retrieve(queries[terms >= 0], terms[terms >= 0], threshold))
        == expected
    )


def test_impacts_are_proportional_to_bm25_weights(spark):
    items = spark.createDataFrame(
        [(1, "a a b"), (2, "a c d e f")], "item long, text string"
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 4)
    weights = [
        math.log(1 + 0.5 / 2.5) * 2 / (2 + length_norm),
        math.log(1 + 1.5 / 1.5) / (1 + length_norm),
    ]
    impacts = sorted(
        row.impact for row in build_bm25_postings(items, 64).collect() if row.item == 1
    )
    assert np.divide(impacts, sum(impacts)) == pytest.approx(
        np.divide(weights, sum(weights)), abs=1e-6
    )


def test_verifies_question_and_answer_overlap_regardless_of_index_sharding(spark):
    item_rows = [
        (n, random_text(f"q{n}", 300 if n == 5 else 30), random_text(f"a{n}", 12))
        for n in range(12)
    ]
    items = spark.createDataFrame(
        [*item_rows, item_rows[0], (20, None, None), (21, "Who wrote", "Qwertz")],
        ITEM_SCHEMA,
    )
    item_texts = [f"{question} {answer}" for _, question, answer in item_rows]
    cases = [
        (item_texts[0], [(0, 1, 1)]),
        (
            f"{random_text(1, 30_000)} {item_texts[1].upper().replace(' ', ', ')}",
            [(1, 1, 1)],
        ),
        (f"{random_text(2, 50)} {item_rows[2][1]} {random_text(3, 500)}", [(2, 1, 0)]),
        (
            f"{item_rows[3][1]} {random_text(4, 500)} {item_rows[3][2]}\n{item_texts[4]}",
            [(3, 1, 1), (4, 1, 1)],
        ),
        (apply_random_edits(item_texts[5], 0, 8), [(5, 1, 1)]),
        ("And who wrote Qwertz?", [(21, 1, 1)]),
        (" ".join(reversed(item_texts[6].split())), []),
        *((text, []) for text in [*EDGE_CASE_TEXTS, random_text(5, 5000)]),
    ]
    docs = make_documents(spark, [text for text, _ in cases], clashing=True)
    results = rows_by_id(find_leaks(docs, items))
    for doc_id, (_, expected) in enumerate(cases):
        leaks = results[doc_id]["leaks"]
        assert [
            (x["item_id"], round(x["question_overlap"]), round(x["answer_overlap"]))
            for x in leaks
        ] == expected
        assert results[doc_id]["contaminated"] == bool(expected)
    assert (
        rows_by_id(find_leaks(docs, items, LeakSearchConfig(index_bytes=1500)))
        == results
    )


def brute_force_leaks(text, item_rows, config):
    words, leaks = text.split(), []
    doc_ngrams = {
        tuple(words[pos : pos + width])
        for width in range(1, config.gram + 1)
        for pos in range(len(words))
    }
    for item_id, question, answer in item_rows:
        item_words, question_len = f"{question} {answer}".split(), len(question.split())
        width, covered = min(config.gram, len(item_words)), [False] * len(item_words)
        for pos in range(len(item_words) - width + 1):
            if tuple(item_words[pos : pos + width]) in doc_ngrams:
                covered[pos : pos + width] = [True] * width
        overlaps = [
            sum(part) / max(len(part), 1)
            for part in (covered[:question_len], covered[question_len:])
        ]
        if (
            sum(covered) >= min(config.min_words, len(item_words))
            and max(overlaps) >= config.min_overlap
        ):
            leaks.append((item_id, *overlaps))
    return leaks


def collect_leaks(spark, texts, item_rows, config):
    results = rows_by_id(
        find_leaks(
            make_documents(spark, texts),
            spark.createDataFrame(item_rows, ITEM_SCHEMA),
            config,
        )
    )
    leaks = (results[doc_id]["leaks"] for doc_id in range(len(texts)))
    return [
        [(x["item_id"], x["question_overlap"], x["answer_overlap"]) for x in doc_leaks]
        for doc_leaks in leaks
    ]


def numbered_words(prefix, count, start=0):
    return " ".join(f"{prefix}{number}" for number in range(start, start + count))


def test_detects_answer_only_short_question_and_fragmented_leaks(spark):
    item_rows = [
        (0, numbered_words("q", 48), numbered_words("a", 12)),
        (1, numbered_words("r", 10), numbered_words("b", 150)),
    ]
    fragmented_answer = f" {numbered_words('filler', 200)} ".join(
        numbered_words("a", 4, start) for start in (0, 4, 8)
    )
    texts = [
        item_rows[0][2],
        item_rows[1][1],
        fragmented_answer,
        numbered_words("a", 9),
    ]
    expected = [[(0, 0, 1)], [(1, 1, 0)], [(0, 0, 1)], []]
    assert [
        brute_force_leaks(text, item_rows, LeakSearchConfig()) for text in texts
    ] == expected
    assert collect_leaks(spark, texts, item_rows, LeakSearchConfig()) == expected
    clean_docs = drop_contaminated(
        make_documents(spark, texts), spark.createDataFrame(item_rows, ITEM_SCHEMA)
    )
    assert [row.text for row in clean_docs.collect()] == texts[3:]


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(entry_words=7, gram=3, min_overlap=0.3, min_words=5),
    ],
)
def test_find_leaks_matches_brute_force(spark, search):
    rng = random.Random(1)

    def random_words(count, vocab_size):
        return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(count))

    lengths = [0, 1, 2, 5, 12, 40, 150]
    specs = [
        (question_len, answer_len, size)
        for question_len in lengths
        for answer_len in lengths
        for size in (3, 5000)
    ]
    item_rows = [
        (n, random_words(question_len, size), random_words(answer_len, size))
        for n, (question_len, answer_len, size) in enumerate(specs)
    ]
    texts = []
    for _, question, answer in item_rows:
        item_words = f"{question} {answer}".split()
        ngrams = [
            " ".join(item_words[pos : pos + search.gram])
            for pos in range(0, len(item_words), search.gram)
        ]
        sampled_ngrams = [
            ngram for ngram in ngrams if rng.random() < search.min_overlap
        ]
        texts += [
            question,
            answer,
            f" {random_words(70, 5000)} ".join(sampled_ngrams),
            " ".join(item_words[-11:]),
        ]
    assert collect_leaks(spark, texts, item_rows, search) == [
        brute_force_leaks(text, item_rows, search) for text in texts
    ]


def test_splits_benchmark_items_at_last_question_mark_or_two_thirds(spark):
    benchmark = spark.createDataFrame(
        [(1, "Why? Who? He did"), (2, "a b\nc"), (3, None)], "item_id long, text string"
    )
    assert list(map(tuple, parse_benchmark_items(benchmark).collect())) == [
        (1, "Why? Who?", "He did"),
        (2, "a b", "c"),
        (3, "", ""),
    ]


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].lower()), ""])

    items = {
        item["item_id"]: normalize_text(item)
        for item in sample_rows(data_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalize_text(doc) for doc in sample_rows(data_dir, "documents")
    }
    expected = {
        doc_id: [item for item in items if items[item] in text]
        for doc_id, text in texts.items()
    }
    results = rows_by_id(benchmark_leaks(spark, data_dir))
    assert any(expected.values())
    assert {
        doc_id: [leak["item_id"] for leak in row["leaks"]]
        for doc_id, row in results.items()
    } == expected


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_benchmark(spark):
    item = random_text(1, 20)
    items = spark.createDataFrame([(None, item, None)], ITEM_SCHEMA)
    docs = make_documents(
        spark,
        [item, "clean", "clean", None, item],
        [1, 1, 1, None, None],
        clashing=True,
    )
    row_counts = Counter(map(tuple, drop_contaminated(docs, items).collect()))
    assert row_counts == {
        (1, "clean", *CONFLICTING_COLUMNS): 2,
        (None, None, *CONFLICTING_COLUMNS): 1,
    }
    assert drop_contaminated(docs, items.limit(0)).count() == 5
