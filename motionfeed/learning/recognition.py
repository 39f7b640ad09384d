"""Activity recognition from motion data alone: training, evaluation and streaming inference on the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.analytics.motion import (
    SAMPLE_COLUMNS,
    WINDOW_KEY,
    filter_motion_samples,
    motion_windows,
    window_start,
)
from motionfeed.functions.rows import all_not_null
from motionfeed.learning.classifier import (
    ActivityClassifier,
    compute_label_statistics,
    predict_held_out,
)
from motionfeed.operators.joins import join_per_key
from motionfeed.operators.readings import decode_messages
from motionfeed.sinks.batches import (
    SMALL_PAGE_OPTIONS,
    BatchTable,
    for_each_batch,
    affected_periods_filter,
)
from motionfeed.sinks.upserts import UpsertTable
from motionfeed.sources.datasets import read_dataset, stream_dataset
from motionfeed.streaming.control import LiveTable, StreamSettings
from motionfeed.streaming.state import hour_start_micros
from motionfeed.workspace import Workspace, materialize


def train_and_predict(
    readings: DataFrame, model_path: str, train_before: str
) -> DataFrame:
    """Train on labelled windows before ``train_before`` (UTC), save the classifier and score all other windows."""
    windows = materialize(motion_windows(readings), "windows")
    is_training = all_not_null("gt") & (
        F.col("window_start") < F.lit(train_before).cast("timestamp_ntz")
    )
    classifier = ActivityClassifier.fit(
        compute_label_statistics(windows.filter(is_training))
    )
    classifier.save(readings.sparkSession, model_path)
    return classifier.predict(windows.filter(~is_training)).select(
        *WINDOW_KEY, "gt", "predicted_gt", "confidence"
    )


def leave_one_model_out(readings: DataFrame) -> DataFrame:
    """For each device model, evaluate a classifier trained only on windows from the other device models."""
    device_models = (
        readings.filter(all_not_null("model"))
        .groupBy("device")
        .agg(F.min("model").alias("model"))
    )
    windows = materialize(
        join_per_key(
            motion_windows(readings).filter(all_not_null("gt")),
            device_models,
            ["device"],
        ),
        "windows",
    )
    test_count = F.count("*")
    correct_count = F.count_if(F.col("predicted_gt") == F.col("gt"))
    return (
        predict_held_out(windows, "model")
        .groupBy("model")
        .agg(
            (windows.count() - test_count).alias("train_windows"),
            test_count.alias("test_windows"),
            correct_count.alias("correct"),
            (correct_count / test_count).alias("accuracy"),
        )
    )


def find_suspect_labels(
    readings: DataFrame, max_probability: float = 0.001, num_folds: int = 5
) -> DataFrame:
    """Return windows whose reported label has a probability of at most ``max_probability``, with the predicted label.

    Devices are hashed into ``num_folds`` folds, each scored by a classifier trained on the others, so a
    consistently mislabelled device cannot bias its own predictions. Windows whose label was not learned
    from the other folds cannot be evaluated and are excluded.
    """
    labelled = motion_windows(readings).filter(all_not_null("gt"))
    windows = materialize(
        labelled.withColumn("fold", F.pmod(F.xxhash64("device"), F.lit(num_folds))),
        "windows",
    )
    predictions = predict_held_out(windows, "fold").filter(
        F.col("gt_probability") <= max_probability
    )
    return predictions.select(
        *WINDOW_KEY, "gt", "gt_probability", "predicted_gt", "confidence"
    )


def score_messages(
    messages: DataFrame, model_path: str, dest: str, settings: StreamSettings
) -> LiveTable:
    """Start a stream that scores each window with a saved classifier, updating predictions as late messages arrive.

    Samples are stored in a table under the checkpoint directory, and each micro-batch reads only the hours
    it affects. Features for the affected windows are recomputed with the same code used in training.
    """
    spark = messages.sparkSession
    classifier = ActivityClassifier.load(spark, model_path)
    samples = decode_messages(messages, SAMPLE_COLUMNS).withColumn(
        "hour", hour_start_micros("creation_time")
    )
    samples_table = BatchTable(
        spark,
        f"{settings.checkpoint}/samples",
        samples.schema,
        options=SMALL_PAGE_OPTIONS,
    )

    def score_readings(readings: DataFrame) -> DataFrame:
        return classifier.predict(motion_windows(readings)).select(
            *WINDOW_KEY, "samples", "gt", "predicted_gt"
        )

    sink = UpsertTable(spark, dest, score_readings(samples).schema, WINDOW_KEY)

    def score_batch(batch: DataFrame, token: str) -> None:
        samples_table.append(
            filter_motion_samples(batch).distinct().sortWithinPartitions("hour"), token
        )
        new_samples = samples_table.read_last_commit()
        candidates = (
            samples_table.read()
            .filter(affected_periods_filter(new_samples, "hour"))
            .select("*", window_start())
        )
        sink.upsert(
            score_readings(
                candidates.join(
                    new_samples.select("device", window_start()),
                    list(WINDOW_KEY),
                    "semi",
                )
            ),
            token,
        )

    return LiveTable(for_each_batch(samples, score_batch, settings), sink.read)


def train_activity_classifier(
    spark: SparkSession, data_dir: str, train_before: str = "2025-03-24"
) -> DataFrame:
    """Train on the stored readings before the final week, then score that week and all unlabelled windows."""
    model_path = Workspace(spark, "train").path("classifier")
    return train_and_predict(
        read_dataset(spark, data_dir, "readings"), model_path, train_before
    )


def evaluate_across_device_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the classifier generalizes to unseen device models, using the stored readings."""
    return leave_one_model_out(read_dataset(spark, data_dir, "readings"))


def find_mislabelled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored windows whose reported activity is most likely wrong."""
    return find_suspect_labels(read_dataset(spark, data_dir, "readings"))


def stream_score_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored readings, stream the captured topic messages and return per-window predictions."""
    workspace = Workspace(spark, "score")
    windows = materialize(
        motion_windows(read_dataset(spark, data_dir, "readings")), "windows"
    )
    ActivityClassifier.fit(compute_label_statistics(windows)).save(
        spark, workspace.path("classifier")
    )
    messages = stream_dataset(spark, data_dir, "topic_messages", spread=True)
    return score_messages(
        messages,
        workspace.path("classifier"),
        workspace.path("predictions"),
        workspace.stream("score"),
    ).finish()
