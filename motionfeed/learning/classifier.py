"""A linear discriminant analysis (LDA) classifier for motion windows.

Training only needs per-label sufficient statistics: counts, sums and sums of products.
Spark computes these in one aggregation over a bounded sample. They are additive across
groups, so a single pass can fit models on many training sets. Prediction is a column
expression that also works on streaming DataFrames.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from motionfeed.analytics.motion import SIGNALS, WINDOW_KEY, WINDOW_STATISTICS
from motionfeed.operators.projections import evaluate_once
from motionfeed.storage import Folder
from motionfeed.workspace import materialize

# Clip statistics to a realistic sensor range so that outliers cannot dominate the sums.
# Log standard deviations help separate low-motion activities.
FEATURES = (
    *[f"greatest(-200D, least({name}, 200D))" for name in WINDOW_STATISTICS],
    *[f"ln(least(std_{signal}, 200D) + 0.1D)" for signal in SIGNALS],
)

MAX_TRAINING_WINDOWS = 50_000
MIN_LABEL_SHARE = 0.001
MIN_LABEL_WINDOWS = 10

_RIDGE_PENALTY = 1e-3
_FEATURE_PAIR_INDICES = np.triu_indices(len(FEATURES) + 1)
_CLASSES_SCHEMA = "array<struct<label string, weights array<double>>>"


def _features_with_intercept() -> Column:
    """Return the feature array with a leading 1, so that pairwise products also yield the count and feature sums."""
    return F.expr(f"array(1D, {', '.join(FEATURES)})")


def compute_label_statistics(
    windows: DataFrame,
    *group_columns: str,
    max_windows: int = MAX_TRAINING_WINDOWS,
    min_share: float = MIN_LABEL_SHARE,
    min_windows: int = MIN_LABEL_WINDOWS,
) -> list[Row]:
    """Return the sample size (``windows``) and sufficient statistics (``sums``) by ``group_columns`` and label.

    Labels are free text, so a label is dropped as noise unless it has at least ``min_windows`` windows or, in a
    small table, ``min_share`` of the total. The rest are sampled by hash, stratified by label, up to ``max_windows``
    in total. That limit is exceeded only if the per-label quota would fall below ``min_windows``. Sums are rescaled
    to each label's full count, so rare activities are learned without inflating their class priors.
    """
    labelled = windows.filter(F.col("gt").isNotNull())
    label_counts = materialize(
        labelled.groupBy("gt").agg(F.count("*").alias("_size")), "labels"
    )
    total = label_counts.agg(F.sum("_size")).first()[0] or 0
    label_counts = label_counts.filter(
        F.col("_size") >= min(min_windows, min_share * total)
    )
    quota = max(
        _compute_label_quota(
            [row["_size"] for row in label_counts.collect()], max_windows
        ),
        min_windows,
    )

    # Downsample to a safe margin above the quota first, so that no task sorts every window of a frequent label.
    key_hash = F.xxhash64(*WINDOW_KEY)
    downsampled = labelled.join(F.broadcast(label_counts), "gt").filter(
        key_hash / 2.0**64 + 0.5 <= (2 * quota + 100) / F.col("_size")
    )
    ranked = downsampled.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("gt").orderBy(key_hash))
    )
    sample = ranked.filter(F.col("_rank") <= quota).withColumn(
        "inputs", _features_with_intercept()
    )
    products = ", ".join(
        f"sum(inputs[{i}] * inputs[{j}])" for i, j in zip(*_FEATURE_PAIR_INDICES)
    )
    stats = sample.groupBy(*group_columns, "gt", "_size").agg(
        F.count("*").alias("windows"), F.expr(f"array({products}) sums")
    )
    scaled_sums = F.transform(
        "sums", lambda value: value * F.greatest(F.col("_size") / quota, F.lit(1.0))
    )
    return sorted(
        stats.select(
            *group_columns, "gt", "windows", scaled_sums.alias("sums")
        ).collect()
    )


def _compute_label_quota(label_counts: list[int], budget: int) -> int:
    """Return the maximum sample size per label, redistributing the budget that rare labels do not use."""
    for i, count in enumerate(sorted(label_counts)):
        if count > (even_share := budget // (len(label_counts) - i)):
            return even_share
        budget -= count
    return max(label_counts, default=1)


def _sum_by_label(label_stats: Iterable[Row]) -> dict[str, np.ndarray]:
    """Sum the statistics for each label. The first element of each result is the label's count."""
    totals = {}
    for row in label_stats:
        totals[row.gt] = totals.get(row.gt, 0) + np.array(row.sums)
    return totals


@dataclass(frozen=True)
class ActivityClassifier:
    """A linear classifier with one weight vector per label: an intercept, then a coefficient for each of ``FEATURES``."""

    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, label_stats: Iterable[Row]) -> "ActivityClassifier":
        """Fit Gaussians with a shared covariance matrix to any subset of rows from ``compute_label_statistics``."""
        gram_matrices: dict[str, np.ndarray] = {}
        for row in label_stats:
            matrix = np.zeros((len(FEATURES) + 1,) * 2)
            matrix[_FEATURE_PAIR_INDICES] = matrix.T[_FEATURE_PAIR_INDICES] = row.sums
            gram_matrices[row.gt] = gram_matrices.get(row.gt, 0) + matrix
        if not gram_matrices:
            return cls({})

        stacked = np.array(list(gram_matrices.values()))
        counts = stacked[:, 0, 0]
        means = stacked[:, 0, 1:] / counts[:, None]
        covariance = (
            stacked[:, 1:, 1:].sum(axis=0) - (means.T * counts) @ means
        ) / counts.sum()
        covariance += _RIDGE_PENALTY * np.diag(covariance.diagonal() + _RIDGE_PENALTY)
        coefficients = np.linalg.solve(covariance, means.T).T
        intercepts = np.log(counts) - (coefficients * means).sum(axis=1) / 2
        return cls(
            dict(
                zip(gram_matrices, np.column_stack([intercepts, coefficients]).tolist())
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ActivityClassifier":
        """Load the latest version of the classifier from a directory."""
        folder = Folder(spark, path)
        name = folder.last_generation()
        if name is None:
            raise FileNotFoundError(f"no classifier has been saved in {path}")
        saved = json.loads(folder.read_text(name))
        if tuple(saved["features"]) != FEATURES:
            raise ValueError(f"the classifier in {path} was trained on other features")
        return cls(saved["weights"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a directory as a new version, keeping earlier versions."""
        folder = Folder(spark, path)
        folder.write_text(
            folder.next_generation(),
            json.dumps({"features": FEATURES, "weights": self.weights}),
        )

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add ``predicted_gt``, its probability (``confidence``) and the reported label's probability (``gt_probability``).

        All three are null if the training set was empty. ``gt_probability`` is also null for unseen labels.
        """
        return _predict(
            windows, F.from_json(F.lit(json.dumps(self.classes())), _CLASSES_SCHEMA)
        )

    def classes(self) -> list[dict]:
        return [
            {"label": label, "weights": weights}
            for label, weights in self.weights.items()
        ]


def predict_held_out(windows: DataFrame, group_column: str) -> DataFrame:
    """Return leave-one-group-out predictions, holding out each value of ``group_column`` in turn.

    All classifiers are trained in one pass over the windows and applied in a second.
    """
    label_stats = compute_label_statistics(windows, group_column)
    totals = _sum_by_label(label_stats)
    classifier_rows = []
    for held_out, rows in groupby(label_stats, key=lambda row: row[group_column]):
        held_out_sums = _sum_by_label(rows)
        train_stats = [
            Row(gt=label, sums=total - held_out_sums.get(label, 0))
            for label, total in totals.items()
        ]
        classifier = ActivityClassifier.fit(
            row for row in train_stats if row.sums[0] > 0
        )
        classifier_rows.append(
            {"_group": str(held_out), "_classes": json.dumps(classifier.classes())}
        )
    table = pa.Table.from_pylist(
        classifier_rows, pa.schema({"_group": pa.string(), "_classes": pa.string()})
    )
    classifiers = windows.sparkSession.createDataFrame(table).withColumn(
        "_classes", F.from_json("_classes", _CLASSES_SCHEMA)
    )
    rows = windows.withColumn("_group", F.col(group_column).cast("string")).join(
        classifiers, "_group", "left"
    )
    # Groups with no windows in the training sample are already held out, so they can use the global classifier.
    global_classes = F.from_json(
        F.lit(json.dumps(ActivityClassifier.fit(label_stats).classes())),
        _CLASSES_SCHEMA,
    )
    return _predict(rows, F.coalesce("_classes", global_classes)).drop(
        "_group", "_classes"
    )


def _predict(windows: DataFrame, classes: Column) -> DataFrame:
    def score_class(candidate: Column) -> Column:
        terms = F.zip_with(
            candidate["weights"], "_inputs", lambda weight, value: weight * value
        )
        score = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(score.alias("score"), candidate["label"].alias("label"))

    # Evaluate each step once. Spark would otherwise inline it into the next step's per-element lambda.
    steps = {
        "_inputs": _features_with_intercept(),
        "_scores": F.transform(classes, score_class),
        "_best": F.array_max("_scores"),
    }
    for name, expr in steps.items():
        windows = evaluate_once(windows.withColumn(name, expr), name)
    best = F.col("_best")

    def sum_exp(scores: Column) -> Column:
        return F.aggregate(
            scores, F.lit(0.0), lambda acc, x: acc + F.exp(x["score"] - best["score"])
        )

    gt_score = F.filter("_scores", lambda candidate: candidate["label"] == F.col("gt"))
    output_columns = {
        "predicted_gt": best["label"],
        "confidence": F.try_divide(F.lit(1), sum_exp(F.col("_scores"))),
        "gt_probability": F.when(
            F.size(gt_score) > 0,
            F.try_divide(sum_exp(gt_score), sum_exp(F.col("_scores"))),
        ),
    }
    return windows.withColumns(output_columns).drop(*steps)
