"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). Each word contributes lexical
and word-shape features, so all caps, symbols and repeated words are detected even in unseen vocabulary.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from motionfeed.llm.arrays import mix64, offsets_to_row_indices, mark_run_starts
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
from motionfeed.llm.words import ngram_hashes, split_words

HASH_BITS = 18
NGRAM_WIDTHS = (1, 2)


def _classify_byte(byte: bytes) -> int:
    return [
        byte.islower() or not byte.isascii(),
        byte.isupper(),
        byte.isdigit(),
        byte in b".,",
        True,
    ].index(True)


_BYTE_CLASSES = np.array(
    [_classify_byte(bytes([byte])) for byte in range(256)], np.int16
)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. Its state holds per-weight sums of adjusted (``z``) and squared (``n``) gradients."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one training example. The last weight is the intercept."""
        indices = np.append(indices, -1)
        values = np.append(values, 1.0)
        z, n = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (sigmoid(np.sum(weights * values)) - (label > 0)) * values
        new_n = n + gradient**2
        state[:, indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hashed feature, followed by the intercept."""

    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls(*load_parameters(spark, path, "ngram_weights"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later crawls are scored consistently."""
        save_parameters(spark, path, ngram_weights=self.weights)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. A text without words is scored by the intercept alone."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(ngram_features(texts).dot(self.weights) + self.weights[-1])
            )

        return batch_udf(predict_proba, "double")(text)


def ngram_features(texts: pa.Array) -> SparseRows:
    """Return the square roots of relative n-gram frequencies, so that long and short texts have the same norm."""
    words = split_words(texts)
    word_hashes = words.hashes()
    shapes = mark_run_starts(word_hashes, offsets_to_row_indices(words.offsets)).astype(
        np.int16
    )
    for positions in (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    ):
        shapes = shapes * 8 + _BYTE_CLASSES[words.data[positions]]
    ngrams = [
        ngram_hashes(hashes, words.offsets, width)
        for hashes in (word_hashes, mix64(shapes))
        for width in NGRAM_WIDTHS
    ]
    frequencies = hash_term_frequencies(ngrams, words.counts, HASH_BITS)
    return SparseRows(
        frequencies.offsets, frequencies.indices, np.sqrt(frequencies.values)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 3,
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Fit ``labels.quality`` (0 or 1) on at most ``max_examples`` documents. With no examples, all scores are 0.5."""
    examples = sample_labelled_examples(
        docs, labels, "quality", ngram_features, max_examples
    )
    state = train_online(
        examples, np.zeros((2, 2**HASH_BITS + 1)), optimizer.update, epochs
    )
    return QualityModel(optimizer.weights(state))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``, without a shuffle."""
    return docs.filter(model.score() >= min_score)
