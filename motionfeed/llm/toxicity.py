"""Toxicity grading by cumulative-link ordinal regression (McCullagh, 1980) on hashed words and their stems.

All grades share one weight vector: P(grade > k) = sigmoid(features · weights - thresholds[k]). The expected
severity is the sum of these probabilities. Stem features let the model generalize across inflections of a word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.llm.arrays import from_list_array, to_list_array, to_struct_array
from motionfeed.llm.frames import batch_udf
from motionfeed.llm.training import (
    MAX_EXAMPLES,
    SparseRows,
    hash_term_frequencies,
    sample_labelled_examples,
    load_parameters,
    save_parameters,
    sigmoid,
    train_online,
)
from motionfeed.llm.words import split_terms

HASH_BITS = 30
MAX_WORDS = 2**16
STEM_BYTES = (4, 5, 6, 7)

# For binary labels: the minimum fractions of abusive words for a toxic text to get grades 2 and 3.
SEVERITY_SHARES = (0.025, 0.1)

_PRIOR_DOCUMENTS = 4
_MIN_RELEVANCE = 0.3
_ABUSIVE_RELEVANCE = 0.55
_FEATURE_SCALE = 20
_SATURATING_SHARE = 0.02
_INITIAL_THRESHOLD_GAP = 10
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for the selected hashed ``words`` and stems, and the ascending ``thresholds`` between grades."""

    words: pd.Index
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        words, weights, thresholds = load_parameters(
            spark, path, "words", "weights", "thresholds"
        )
        return cls(pd.Index(words), weights, thresholds)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later crawls are graded on the same scale."""
        save_parameters(
            spark,
            path,
            words=self.words.to_numpy(),
            weights=self.weights,
            thresholds=self.thresholds,
        )

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of the expected ``severity``, the median ``grade`` and the per-grade ``probabilities``.

        For a text with no words, the prediction depends only on the thresholds.
        """
        return_type = (
            "struct<severity: double, grade: int, probabilities: array<double>>"
        )
        return batch_udf(self._assess, return_type)(F.make_valid_utf8(text))

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        term_freqs = word_shares(texts)
        features = SparseRows(
            term_freqs.offsets,
            self.words.get_indexer(term_freqs.indices),
            _scale_term_frequencies(term_freqs.values),
        )
        tail_probs = sigmoid(
            features.dot(np.append(self.weights, 0))[:, None] - self.thresholds
        )
        grade_probs = -np.diff(tail_probs, axis=1, prepend=1, append=0)
        probabilities = to_list_array(
            grade_probs.ravel(), np.arange(len(texts) + 1) * grade_probs.shape[1]
        )
        return to_struct_array(
            severity=tail_probs.sum(axis=1),
            grade=(tail_probs > 0.5).sum(axis=1),
            probabilities=probabilities,
        )


def word_shares(texts: pa.Array) -> SparseRows:
    """Return each text's relative term frequencies, with words in the even columns and stems in the odd ones."""
    words = split_terms(texts)
    stems = [(hashes | 1, offsets) for hashes, offsets in map(words.stems, STEM_BYTES)]
    return hash_term_frequencies(
        [(words.hashes() << 1, words.offsets), *stems], words.counts, HASH_BITS
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "grade",
    severity_shares: Sequence[float] = (),
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 3,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents. ``labels[label_col]`` is 0 for non-toxic ones, else 1 or more.

    For binary labels, pass ``severity_shares``: a toxic example gains one grade for each cutoff that its fraction
    of abusive words reaches. Abusive words are those found almost exclusively in toxic examples. With no
    training examples, the model classifies everything as non-toxic.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, word_shares, max_examples
    )
    words, relevance = _select_toxic_terms(examples)
    if severity_shares:
        abusive = words[(relevance >= _ABUSIVE_RELEVANCE) & (words % 2 == 0)]
        severity_udf = batch_udf(
            partial(_compute_severity_levels, abusive, severity_shares), "int"
        )
        examples = examples.withColumn(
            "label",
            (F.col("label") > 0).cast("int") * (1 + severity_udf("indices", "values")),
        )
        max_grade = len(severity_shares) + 1
    else:
        max_grade = examples.agg(F.greatest(F.max("label"), F.lit(1))).first()[0]
    # Scaling down low-relevance features keeps their weights small, which limits overfitting to chance correlations.
    scales = _FEATURE_SCALE * relevance**2
    initial_state = np.zeros((2, len(words) + max_grade))
    initial_state[0] = np.append(
        np.ones(len(words) + 1), np.full(max_grade - 1, _INITIAL_THRESHOLD_GAP)
    )
    parameters = train_online(
        examples, initial_state, partial(_apply_adagrad_step, words, scales), epochs
    )[0]
    return ToxicityModel(
        words,
        parameters[: len(words)] * scales,
        _compute_ordered_thresholds(parameters[len(words) :]),
    )


def grade_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``toxic`` flag (grade above 0) and the prediction fields, without a shuffle."""
    predictions = docs.select("doc_id", model.assess().alias("found"))
    return predictions.select(
        "doc_id", (F.col("found.grade") > 0).alias("toxic"), "found.*"
    )


def _scale_term_frequencies(shares: np.ndarray) -> np.ndarray:
    """Log-scale relative frequencies. Rare words count almost linearly, so scores do not depend on text length."""
    return np.log1p(shares / _SATURATING_SHARE)


def _select_toxic_terms(examples: DataFrame) -> tuple[pd.Index, np.ndarray]:
    """Return the hashed terms most associated with toxic examples, and their relevance from 0 (none) to 1.

    Each term's first toxic example is not counted, since a rare term may appear in one by chance.
    """
    is_toxic = (F.col("label") > 0).cast("int")
    prior = examples.agg((F.sum(is_toxic) + 1) / (F.count("*") + 2)).first()[0] or 0.5
    smoothed_rate = (F.sum("toxic") - 1 + _PRIOR_DOCUMENTS * prior) / (
        F.count("*") - 1 + _PRIOR_DOCUMENTS
    )
    occurrences = examples.select(
        F.explode("indices").alias("word"), is_toxic.alias("toxic")
    )
    scored_terms = occurrences.groupBy("word").agg(
        ((smoothed_rate - prior) / (1 - prior)).alias("relevance")
    )
    top_terms = (
        scored_terms.where(F.col("relevance") >= _MIN_RELEVANCE)
        .orderBy(F.desc("relevance"), "word")
        .limit(MAX_WORDS)
    )
    term_hashes, relevance = top_terms.toArrow().columns
    return pd.Index(term_hashes.to_numpy(), np.int64), relevance.to_numpy()


def _compute_severity_levels(
    abusive: pd.Index, steps: Sequence[float], indices: pa.Array, shares: pa.Array
) -> pa.Array:
    words, offsets = from_list_array(indices)
    is_abusive = SparseRows(
        offsets,
        (abusive.get_indexer(words) >= 0).astype(int),
        from_list_array(shares)[0],
    )
    return pa.array(np.searchsorted(steps, is_abusive.dot(np.arange(2)), side="right"))


def _compute_ordered_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Build the thresholds from the first one and the gaps after it. Softplus keeps the gaps positive."""
    return np.cumsum(np.append(parameters[0], np.logaddexp(0, parameters[1:])))


def _apply_adagrad_step(
    words: pd.Index,
    scales: np.ndarray,
    state: np.ndarray,
    indices: np.ndarray,
    shares: np.ndarray,
    grade: int,
) -> None:
    """Take an AdaGrad step on the negative log-likelihood of one example's grade."""
    parameters, sum_sq_grads = state
    positions = words.get_indexer(indices)
    active = positions[positions >= 0]
    raw_thresholds = parameters[len(words) :]
    features = _scale_term_frequencies(shares[positions >= 0]) * scales[active]
    grade = max(grade, 0)
    cdf = np.concatenate(
        [
            [0],
            sigmoid(
                _compute_ordered_thresholds(raw_thresholds)
                - np.sum(parameters[active] * features)
            ),
            [1],
        ]
    )
    threshold_grad = np.zeros(len(cdf))
    lower, upper = cdf[grade : grade + 2]
    # The likelihood is upper - lower. This form keeps the gradient finite when that difference rounds to 0.
    gap_term = (
        1 / np.expm1(np.logaddexp(0, raw_thresholds[grade]))
        if 0 < grade < len(raw_thresholds)
        else 0
    )
    threshold_grad[grade : grade + 2] = lower + gap_term, upper - 1 - gap_term
    raw_threshold_grad = np.cumsum(threshold_grad[-2:0:-1])[::-1] * np.append(
        1, sigmoid(raw_thresholds[1:])
    )
    update_indices = np.append(active, np.arange(len(words), len(parameters)))
    gradient = np.append(-raw_threshold_grad[0] * features, raw_threshold_grad)
    sum_sq_grads[update_indices] += gradient**2
    parameters[update_indices] -= (
        _LEARNING_RATE * gradient / np.sqrt(1 + sum_sq_grads[update_indices])
    )
