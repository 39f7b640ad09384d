import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionfeed.analytics.motion import WINDOW_KEY, WINDOW_STATISTICS, motion_windows
from motionfeed.learning.classifier import (
    ActivityClassifier,
    compute_label_statistics,
    predict_held_out,
)
from motionfeed.learning.clusters import cluster_motion_windows, cluster_windows
from motionfeed.learning.recognition import (
    find_suspect_labels,
    evaluate_across_device_models,
    find_mislabelled_windows,
    leave_one_model_out,
    score_messages,
    stream_score_activity,
    train_activity_classifier,
    train_and_predict,
)
from motionfeed.operators.readings import decode_messages
from motionfeed.schemas import READING_SCHEMA
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import materialize
from tests.builders import Feed, make_df, reading, write_tables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def windows(spark, data_dir):
    return materialize(
        motion_windows(read_dataset(spark, data_dir, "readings")), "windows"
    )


def make_window_readings(window_index, amplitude, **columns):
    """Build readings for one window, with the z axis oscillating at the given ``amplitude``."""
    return [
        reading(5 * window_index + n / 2, z=9.81 + amplitude * (-1) ** n, **columns)
        for n in range(8)
    ]


def accuracy(predictions):
    return predictions.agg(
        F.avg((F.col("gt") == F.col("predicted_gt")).cast("int"))
    ).first()[0]


def test_clusters_are_compact_converged_and_deterministic(spark, data_dir, windows):
    result = cluster_motion_windows(spark, data_dir)
    clustered = windows.join(result, list(WINDOW_KEY), "full").toPandas()
    features = clustered[list(WINDOW_STATISTICS)].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[clustered.cluster_id == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)

    assert np.allclose(
        clustered.distance, distances[np.arange(len(clustered)), clustered.cluster_id]
    )
    assert (distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.95
    assert (clustered.distance**2).sum() <= 0.4 * (features**2).sum()
    assert_same_rows(cluster_windows(windows.repartition(5)), result.collect())


@pytest.mark.parametrize("shakes", [[1], [1, 1], [0, 3]])
def test_clustering_handles_fewer_windows_than_clusters(spark, shakes):
    rows = [
        row
        for i, amplitude in enumerate(shakes)
        for row in make_window_readings(i, amplitude)
    ]
    result = cluster_windows(motion_windows(make_df(spark, rows, READING_SCHEMA)))
    assert_same_rows(result.select("distance"), [(0.0,)] * len(shakes))


def test_classifier_scores_last_week_and_unlabelled_windows(spark, data_dir, windows):
    result = train_activity_classifier(spark, data_dir)
    held_out = windows.where(
        "gt IS NULL OR window_start >= TIMESTAMP_NTZ '2025-03-24 00:00:00'"
    )
    assert_same_rows(
        result.select(*WINDOW_KEY, "gt"), held_out.select(*WINDOW_KEY, "gt").collect()
    )
    assert all(row.predicted_gt and 0 < row.confidence <= 1 for row in result.collect())
    assert accuracy(result) >= 0.75


def test_labels_after_cutoff_do_not_leak_and_saved_model_round_trips(spark, tmp_path):
    training = make_window_readings(0, 0, gt="still") + make_window_readings(
        1, 5, gt="shaken"
    )
    readings = make_df(
        spark,
        training
        + make_window_readings(10**5, 0, gt="shaken")
        + make_window_readings(10**5 + 1, 5, gt="unseen"),
        READING_SCHEMA,
    )
    result = train_and_predict(readings, str(tmp_path), "2025-03-10")
    assert_same_rows(
        result.select("gt", "predicted_gt"), [("shaken", "still"), ("unseen", "shaken")]
    )
    reloaded_predictions = ActivityClassifier.load(spark, str(tmp_path)).predict(
        motion_windows(readings)
    )
    assert_same_rows(
        reloaded_predictions.select("predicted_gt"), [("still",), ("shaken",)] * 2
    )

    untrained_predictions = train_and_predict(readings, str(tmp_path), "2000-01-01")
    assert_same_rows(
        untrained_predictions.select("predicted_gt", "confidence"), [(None, None)] * 4
    )


def test_classifier_generalizes_across_device_models(spark, data_dir, windows):
    result = evaluate_across_device_models(spark, data_dir).collect()
    labelled_count = windows.where("gt IS NOT NULL").count()
    assert sum(row.test_windows for row in result) == labelled_count
    assert all(row.train_windows + row.test_windows == labelled_count for row in result)
    assert sum(row.correct for row in result) >= 0.75 * labelled_count


def test_held_out_device_model_is_excluded_from_training(spark):
    m1_rows = make_window_readings(0, 0, gt="only_here")
    other_rows = make_window_readings(
        0, 5, gt="only_there", device="d2", model="m2"
    ) + make_window_readings(0, 5, device="d3", model=None)
    assert_same_rows(
        leave_one_model_out(make_df(spark, m1_rows, READING_SCHEMA)),
        [("m1", 0, 1, 0, 0.0)],
    )
    readings = make_df(spark, m1_rows + other_rows, READING_SCHEMA)
    assert_same_rows(
        leave_one_model_out(readings), [("m1", 1, 1, 0, 0.0), ("m2", 1, 1, 0, 0.0)]
    )


def test_detects_consistently_mislabelled_device(spark, tmp_path):
    rows = [{}, reading(z=float("nan")), *make_window_readings(9, 5, gt=None)]
    for i in range(100):
        device, jitter = f"honest{i}", i / 1000
        rows += make_window_readings(
            0, jitter, device=device, gt="still"
        ) + make_window_readings(1, 5 + jitter, device=device, gt="shaken")
    rows += make_window_readings(
        0, 5, device="wrong", gt="still"
    ) + make_window_readings(1, 5, device="wrong", gt="still")
    mislabelled = find_mislabelled_windows(spark, write_tables(tmp_path, readings=rows))
    assert_same_rows(
        mislabelled.select("device", "gt", "predicted_gt"),
        [("wrong", "still", "shaken")] * 2,
    )


def test_flags_swapped_labels_with_few_false_positives(spark, data_dir, windows):
    # Deliberately mislabel one device's walking readings.
    readings = read_dataset(spark, data_dir, "readings")
    device_row = (
        windows.where("gt = 'walking'")
        .groupBy("device")
        .count()
        .where("count >= 5")
        .agg(F.min("device"))
        .first()
    )
    is_swapped = (F.col("device") == device_row[0]) & (F.col("gt") == "walking")
    suspect_windows = find_suspect_labels(
        readings.withColumn("gt", F.when(is_swapped, "sitting").otherwise(F.col("gt")))
    )
    flagged_keys, swapped_keys = (
        set(df.select(*WINDOW_KEY).collect())
        for df in (suspect_windows, windows.where(is_swapped))
    )
    assert len(flagged_keys & swapped_keys) >= 0.8 * len(swapped_keys)
    assert len(flagged_keys - swapped_keys) <= 0.05 * windows.count()


def test_stream_scoring_classifies_topic_messages(spark, data_dir):
    result = stream_score_activity(spark, data_dir)
    expected = motion_windows(
        decode_messages(read_dataset(spark, data_dir, "topic_messages"))
    )
    assert_same_rows(
        result.drop("predicted_gt"),
        expected.select(*WINDOW_KEY, "samples", "gt").collect(),
    )
    assert accuracy(result) >= 0.75


def test_scoring_is_independent_of_micro_batch_boundaries(
    spark, odd, odd_dir, windows, tmp_path, settings
):
    classifier = ActivityClassifier.fit(compute_label_statistics(windows))
    model_path = str(tmp_path / "model")
    classifier.save(spark, model_path)
    feed = Feed(spark, tmp_path, "topic_messages")
    messages = random.Random(5).sample(
        odd["topic_messages"], len(odd["topic_messages"])
    )
    for batch in (messages[::2], messages[1::2]):
        feed.deliver(*batch)
        result = score_messages(
            feed.stream, model_path, str(tmp_path / "out"), settings
        ).finish()
    batch_predictions = classifier.predict(
        motion_windows(decode_messages(read_dataset(spark, odd_dir, "topic_messages")))
    )
    assert not result.isEmpty()
    assert_same_rows(result, batch_predictions.select(result.columns).collect())


def test_training_ignores_high_cardinality_label_noise(spark):
    row_id = F.col("id")
    windows = spark.range(26_000).select(
        row_id.alias("device"),
        F.lit(0).alias("window_start"),
        (row_id % 3).alias("model"),
        F.when(row_id < 1000, row_id % 2).otherwise(row_id).cast("string").alias("gt"),
        *[(row_id % 2 + row_id % 7 / 100).alias(name) for name in WINDOW_STATISTICS],
    )
    predictions = predict_held_out(windows, "model")
    assert (
        predictions.where(
            F.col("predicted_gt") == (F.col("device") % 2).cast("string")
        ).count()
        == 26_000
    )


def windows_with_a_rare_activity(spark):
    row_id = F.col("id")
    label = F.when(row_id < 20, 2).otherwise(row_id % 2)
    return spark.range(60_000).select(
        row_id.alias("device"),
        F.lit(0).alias("window_start"),
        (row_id % 3).alias("model"),
        label.cast("string").alias("gt"),
        *[(label + row_id % 7 / 100).alias(name) for name in WINDOW_STATISTICS],
    )


def test_rare_activity_is_predicted_with_high_probability(spark):
    rare_predictions = predict_held_out(
        windows_with_a_rare_activity(spark), "model"
    ).where("gt = '2'")
    assert_same_rows(
        rare_predictions.select("predicted_gt", F.col("gt_probability") > 0.5),
        [("2", True)] * 20,
    )


def test_sample_is_bounded_and_preserves_rare_windows_and_label_frequencies(spark):
    label_stats = compute_label_statistics(
        windows_with_a_rare_activity(spark), max_windows=1000
    )
    assert [(row.gt, row.windows) for row in label_stats] == [
        ("0", 490),
        ("1", 490),
        ("2", 20),
    ]
    assert [row.sums[0] for row in label_stats] == pytest.approx([29_990, 29_990, 20])


def test_unseen_label_has_null_probability_and_is_not_flagged(spark):
    seen_rows = make_window_readings(0, 0, gt="still")
    unseen_rows = make_window_readings(0, 5, gt="rowing", device="rower")
    classifier = ActivityClassifier.fit(
        compute_label_statistics(
            motion_windows(make_df(spark, seen_rows, READING_SCHEMA))
        )
    )
    predictions = classifier.predict(
        motion_windows(make_df(spark, seen_rows + unseen_rows, READING_SCHEMA))
    )
    assert_same_rows(
        predictions.select("gt", "gt_probability"), [("still", 1.0), ("rowing", None)]
    )
    still_rows = [
        row
        for i in range(20)
        for row in make_window_readings(0, 0, gt="still", device=f"d{i}")
    ]
    assert find_suspect_labels(
        make_df(spark, still_rows + unseen_rows, READING_SCHEMA)
    ).isEmpty()
