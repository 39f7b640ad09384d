"""Dominant frequency estimation (such as step or pedal rate) from irregularly sampled motion data."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionfeed.analytics.motion import (
    MIN_WINDOW_SAMPLES,
    SAMPLE_COLUMNS,
    WINDOW_KEY,
    filter_motion_samples,
    window_start,
)
from motionfeed.functions.times import SECOND, interval_micros
from motionfeed.schemas import AXES
from motionfeed.session import runs_on_executors
from motionfeed.sources.datasets import read_dataset

# Candidate frequencies, in units of 0.1 Hz.
_CANDIDATE_FREQUENCY_BINS = np.arange(5, 41)
_TIE_TOLERANCE = 1e-9
_STATIONARY_THRESHOLD = 1e-6

_FREQUENCY_SCHEMA = "device string, window_start timestamp_ntz, samples long, frequency_hz double, amplitude double"


def dominant_frequencies(readings: DataFrame) -> DataFrame:
    """Find the dominant frequency below the Nyquist limit in each motion window.

    Fourier sums are computed directly on the samples, without resampling. Each task sorts its samples
    once and sums them incrementally, so it never holds the spectra of all its windows in memory. Frequency
    and amplitude are null for stationary or undersampled windows.
    """
    samples = (
        filter_motion_samples(readings)
        .select(*SAMPLE_COLUMNS)
        .distinct()
        .select("*", window_start())
    )
    key_window = Window.partitionBy(*WINDOW_KEY)
    offset_micros = F.col("micros")
    samples_with_offsets = samples.withColumn(
        "micros", interval_micros(F.col("creation_time") - F.col("window_start"))
    )
    ordered_window = key_window.orderBy(offset_micros)
    ranked_samples = samples_with_offsets.withColumns(
        {
            "number": F.row_number().over(ordered_window),
            "instant": F.dense_rank().over(ordered_window),
        }
    )
    centred_samples = ranked_samples.select(
        *WINDOW_KEY,
        offset_micros,
        "number",
        F.count("*").over(key_window).alias("samples"),
        (F.max("instant").over(key_window) - 1).cast("long").alias("intervals"),
        (
            F.max(offset_micros).over(key_window)
            - F.min(offset_micros).over(key_window)
        ).alias("span"),
        *[(F.col(axis) - F.avg(axis).over(key_window)).alias(axis) for axis in AXES],
    ).filter(F.col("samples") >= MIN_WINDOW_SAMPLES)
    return centred_samples.mapInArrow(_compute_window_frequencies, _FREQUENCY_SCHEMA)


@runs_on_executors
def _compute_window_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce mean-centred samples, sorted by window, to one row per window.

    Partial sums are carried across batch boundaries, so a window can be of any size.
    """
    partial_sums = 0
    for batch in batches:
        is_window_end = batch["number"].to_numpy() == batch["samples"].to_numpy()
        start_indices = np.flatnonzero(np.r_[True, is_window_end[:-1]])
        phases = (
            np.outer(
                2 * np.pi * _CANDIDATE_FREQUENCY_BINS / 10, batch["micros"].to_numpy()
            )
            / SECOND
        )
        basis = np.array([np.cos(phases), np.sin(phases)])
        fourier_sums = np.concatenate(
            [
                np.add.reduceat(basis * batch[axis].to_numpy(), start_indices, axis=2)
                for axis in AXES
            ]
        ).T
        fourier_sums[0] += partial_sums
        partial_sums = 0 if is_window_end[-1] else fourier_sums[-1]
        completed_windows = batch.filter(is_window_end)
        yield _select_peak_frequencies(
            completed_windows, fourier_sums[: len(completed_windows)]
        )


def _select_peak_frequencies(
    windows: pa.RecordBatch, fourier_sums: np.ndarray
) -> pa.RecordBatch:
    """Select the peak frequency for each window.

    ``fourier_sums`` holds the cosine and sine sums of each axis, indexed by window and candidate frequency.
    """
    sample_counts, interval_counts, span_micros = (
        windows[name].to_numpy()[:, None] for name in ("samples", "intervals", "span")
    )
    is_below_nyquist = (
        2 * _CANDIDATE_FREQUENCY_BINS * span_micros < interval_counts * 10 * SECOND
    )
    amplitudes = np.where(
        is_below_nyquist,
        2 * np.sqrt(np.square(fourier_sums).sum(axis=2)) / sample_counts,
        0,
    )
    peak_amplitudes = amplitudes.max(axis=1)
    peak_bins = _CANDIDATE_FREQUENCY_BINS[
        np.argmax(amplitudes >= peak_amplitudes[:, None] - _TIE_TOLERANCE, axis=1)
    ]
    return (
        windows.select([*WINDOW_KEY, "samples"])
        .append_column(
            "frequency_hz",
            pa.array(peak_bins / 10, mask=peak_amplitudes < _STATIONARY_THRESHOLD),
        )
        .append_column(
            "amplitude",
            pa.array(peak_amplitudes, mask=peak_amplitudes < _STATIONARY_THRESHOLD),
        )
    )


def motion_dominant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dominant frequency in each five-second window of the stored readings."""
    return dominant_frequencies(read_dataset(spark, data_dir, "readings"))
