import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from motionfeed.llm.quality import (
    Ftrl,
    QualityModel,
    filter_by_quality,
    ngram_features,
    train_quality_model,
)
from motionfeed.llm.queries import quality_scores, toxicity_grades
from motionfeed.llm.toxicity import (
    SEVERITY_SHARES,
    ToxicityModel,
    grade_documents,
    train_toxicity_model,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    rows_by_id,
    sample_rows,
)


def held_out_labels(data_dir):
    return [
        row
        for row in sample_rows(data_dir, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]


def text_with_insults(seed, n_insults):
    # The insults are synthetic test data.
    rng = random.Random(seed)
    words = random_text(seed, 100).split()
    for pos in rng.sample(range(100), n_insults):
        words[pos] = rng.choice(["Blockhead!", "nitwit", "dolt,"])
    return " ".join(words)


def test_ftrl_matches_published_update_rule_and_zeroes_small_weights():
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=0.25)
    state = np.zeros((2, 4))
    optimizer.update(state, np.array([0, 2]), np.array([1.0, 0.1]), 1)
    assert state == pytest.approx(
        np.array([[-0.5, 0, -0.05, -0.5], [0.25, 0, 0.0025, 0.25]])
    )
    weight = (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 0.25)
    assert optimizer.weights(state) == pytest.approx([weight, 0, 0, weight])
    optimizer.update(state, np.array([0]), np.array([1.0]), 0)
    gradient = 1 / (1 + np.exp(-2 * weight))
    assert state[0, 0] == pytest.approx(
        -0.5 + gradient - (np.hypot(0.5, gradient) - 0.5) / 0.5 * weight
    )


def test_ngram_features_are_independent_of_batching():
    texts = ["x x", "x y", *EDGE_CASE_TEXTS]
    weights = np.random.default_rng(0).normal(size=2**18)
    unbatched_scores = [
        ngram_features(pa.array([text], pa.string())).dot(weights)[0] for text in texts
    ]
    assert ngram_features(pa.array(texts)).dot(weights).tolist() == unbatched_scores


def test_predicts_quality_of_held_out_documents(spark, data_dir):
    results = rows_by_id(quality_scores(spark, data_dir))
    labels = held_out_labels(data_dir)
    assert len(results) == len(sample_rows(data_dir, "documents"))
    assert all(results[row["doc_id"]]["held_out"] for row in labels)
    for quality in (0, 1):
        predicted = [
            results[row["doc_id"]]["predicted"]
            for row in labels
            if row["quality"] == quality
        ]
        assert predicted.count(quality) >= 0.95 * len(predicted)


def test_quality_training_handles_edge_cases_and_is_independent_of_partitioning(spark):
    good = [random_text(seed, 80) for seed in range(30)]
    bad = [random_text(seed, 80).upper() for seed in range(30, 60)]
    docs = make_documents(spark, good + bad + EDGE_CASE_TEXTS, clashing=True)
    label_rows = [(n, int(n < 30)) for n in range(62)] + [
        (0, 1),
        (62, None),
        (None, 1),
        (999, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = train_quality_model(docs, labels, max_examples=50)
    assert (
        model.weights
        == train_quality_model(docs.repartition(5), labels, max_examples=50).weights
    ).all()
    assert all(0 <= score <= 1 for (score,) in docs.select(model.score()).collect())
    long_text = random_text(70, 50_000)
    filtered = filter_by_quality(
        make_documents(
            spark,
            [long_text, long_text, long_text.upper()],
            [None, None, 1],
            clashing=True,
        ),
        model,
    )
    assert [tuple(row) for row in filtered.collect()] == [
        (None, long_text, *CONFLICTING_COLUMNS)
    ] * 2


def test_detects_toxicity_in_held_out_documents(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.01", "sf0.1")
    results = rows_by_id(toxicity_grades(spark, large_data_dir))
    labels = held_out_labels(large_data_dir)
    for toxic, min_recall in ((0, 0.99), (1, 0.9)):
        predicted = [
            results[row["doc_id"]]["toxic"] for row in labels if row["toxic"] == toxic
        ]
        assert predicted.count(toxic) >= min_recall * len(predicted)
    assert len({row["grade"] for row in results.values()}) > 2


def test_learns_ordinal_grades_with_single_weight_vector(spark):
    grades = [n % 8 if n % 8 < 4 else 0 for n in range(800)]
    texts = [
        text_with_insults(seed, [0, 2, 8, 25][grade])
        for seed, grade in enumerate(grades)
    ]
    docs = make_documents(
        spark, texts + EDGE_CASE_TEXTS + [random_text(0, 50_000)], clashing=True
    )
    labels = spark.createDataFrame(
        [*enumerate(grades), (800, None), (None, 3)], "doc_id long, grade int"
    )
    model = train_toxicity_model(
        docs, labels.where(F.col("doc_id").isNull() | (F.col("doc_id") >= 200))
    )
    results = rows_by_id(grade_documents(docs, model))
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    assert np.mean([results[n]["grade"] == grades[n] for n in range(200)]) > 0.95
    assert not any(row["toxic"] for doc_id, row in results.items() if doc_id >= 800)
    for row in results.values():
        assert min(row["probabilities"]) >= 0 and sum(
            row["probabilities"]
        ) == pytest.approx(1)
        assert row["severity"] == pytest.approx(np.dot(row["probabilities"], range(4)))


def test_detects_insults_with_unseen_suffixes(spark):
    # The insults are synthetic test data, each with a unique suffix.
    texts = [
        random_text(n, 100) + f" dunder{n}s dunder{n}ish" * (n % 5 == 0)
        for n in range(400)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(100, 400)], "doc_id long, grade int"
    )
    docs = make_documents(spark, texts)
    results = rows_by_id(grade_documents(docs, train_toxicity_model(docs, labels)))
    assert [n for n in range(100) if results[n]["toxic"]] == list(range(0, 100, 5))


def test_saved_models_round_trip_and_cannot_be_overwritten(spark, tmp_path):
    quality_model = QualityModel(np.random.default_rng(0).normal(size=2**18 + 1))
    quality_model.save(spark, str(tmp_path / "quality"))
    assert np.array_equal(
        QualityModel.load(spark, str(tmp_path / "quality")).weights,
        quality_model.weights,
    )
    for vocabulary in ([], [7, 2]):
        toxicity_model = ToxicityModel(
            pd.Index(vocabulary, np.int64),
            np.divide(vocabulary, 3),
            np.array([0.1, 2.5]),
        )
        path = str(tmp_path / f"toxicity-{len(vocabulary)}")
        toxicity_model.save(spark, path)
        assert all(
            map(
                np.array_equal,
                vars(ToxicityModel.load(spark, path)).values(),
                vars(toxicity_model).values(),
            )
        )
    with pytest.raises(AnalysisException, match="already exists"):
        quality_model.save(spark, path)


def test_models_trained_on_empty_input_reject_no_documents(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, ["some text", "some text", None], [1, 1, None])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    quality_model = train_quality_model(empty_docs, labels)
    toxicity_model = train_toxicity_model(empty_docs, labels, "toxic", SEVERITY_SHARES)
    assert [score for (score,) in docs.select(quality_model.score()).collect()] == [
        0.5
    ] * 3
    assert [row.toxic for row in grade_documents(docs, toxicity_model).collect()] == [
        False
    ] * 3
    assert (
        filter_by_quality(empty_docs, quality_model).collect()
        == grade_documents(empty_docs, toxicity_model).collect()
        == []
    )
