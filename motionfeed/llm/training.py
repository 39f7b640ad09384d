"""Hashed sparse features, and online training on shards whose states are averaged after each epoch.

See McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron" (NAACL 2010).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    mark_run_starts,
    to_list_array,
    to_struct_array,
)
from motionfeed.llm.frames import (
    DOC_KEY,
    Columns,
    batch_udf,
    select_keyed_texts,
    map_partitions,
    materialize_step,
)

MAX_EXAMPLES = 20_000

_EXAMPLES_PER_SHARD = 2_500
_MAX_SHARDS = 32


@dataclass
class SparseRows:
    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_row_indices(self.offsets),
            weights[self.indices] * self.values,
            len(self.offsets) - 1,
        )


def hash_term_frequencies(
    features: Sequence[tuple[np.ndarray, np.ndarray]], n_words: np.ndarray, bits: int
) -> SparseRows:
    """Bucket ragged arrays of hashes into ``2**bits`` columns, and normalize the counts by each text's word count."""
    keys = [
        offsets_to_row_indices(offsets) << bits | hashes.view(np.int64) & (2**bits - 1)
        for hashes, offsets in features
    ]
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(mark_run_starts(keys))
    rows = keys[run_starts] >> bits
    counts = np.diff(run_starts, append=len(keys))
    offsets = np.searchsorted(rows, np.arange(len(n_words) + 1))
    return SparseRows(offsets, keys[run_starts] & (2**bits - 1), counts / n_words[rows])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurize: Callable[[pa.Array], SparseRows],
    max_examples: int,
) -> DataFrame:
    """Materialize the label and features of at most ``max_examples`` labelled document ids, sampled by hash.

    Null labels are ignored. If an id has multiple labels, the maximum is used.
    """
    deduped_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .dropna()
    )
    matched_labels = deduped_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )

    def extract_features(texts: pa.Array) -> pa.StructArray:
        rows = featurize(texts)
        return to_struct_array(
            indices=to_list_array(rows.indices, rows.offsets),
            values=to_list_array(rows.values, rows.offsets),
        )

    features = batch_udf(
        extract_features, "struct<indices: array<int>, values: array<float>>"
    )(F.make_valid_utf8("text"))
    examples = (
        select_keyed_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(*DOC_KEY, "label", features.alias("features"))
    )
    return materialize_step(
        examples.select(*DOC_KEY, "label", "features.*"), "examples"
    )


def train_online(
    examples: DataFrame,
    state: np.ndarray,
    update: Callable[[np.ndarray, np.ndarray, np.ndarray, int], None],
    epochs: int,
) -> np.ndarray:
    """Run ``update(state, indices, values, label)`` over the examples, and return the final state.

    Shard assignment and example order are hash-based, so the result does not depend on the input partitioning.
    Each shard returns one fixed-size state to the driver.
    """
    n_shards = min(-(-examples.count() // _EXAMPLES_PER_SHARD), _MAX_SHARDS)
    if not n_shards:
        return state

    def train_epoch(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, shard_examples in groupby(
            _iter_examples(batches), key=lambda example: example[0]
        ):
            shard_state = state.copy()
            for _, indices, values, label in shard_examples:
                update(shard_state, indices, values, label)
            yield {
                "shard": [shard],
                "state": [shard_state.astype(np.float32).tobytes()],
            }

    sharded = examples.withColumn(
        "shard", F.pmod(F.hash(*DOC_KEY), F.lit(n_shards))
    ).repartitionByRange(n_shards, "shard")
    sharded = sharded.sortWithinPartitions("shard", F.xxhash64(*DOC_KEY)).persist()
    try:
        for _ in range(epochs):
            states = (
                map_partitions(sharded, train_epoch, "shard int, state binary")
                .toArrow()
                .sort_by("shard")["state"]
            )
            total = sum(
                np.frombuffer(serialized.as_buffer(), np.float32).astype(float)
                for serialized in states
            )
            state = total.reshape(state.shape) / len(states)
    finally:
        sharded.unpersist()
    return state


def save_parameters(spark: SparkSession, path: str, **parameters: np.ndarray) -> None:
    """Write a model's arrays as a single-row Parquet table. Fails if the path already exists."""
    row = {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in parameters.items()
    }
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_parameters(spark: SparkSession, path: str, *names: str) -> list[np.ndarray]:
    table = spark.read.parquet(path).select(*names).toArrow()
    return [from_list_array(column.combine_chunks())[0] for column in table.columns]


def _iter_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    for batch in batches:
        (indices, offsets), (values, _) = from_list_array(
            batch["indices"]
        ), from_list_array(batch["values"])
        indices = indices.astype(np.int64)
        values = values.astype(float)
        for shard, label, (start, end) in zip(
            batch["shard"].tolist(), batch["label"].tolist(), pairwise(offsets)
        ):
            yield shard, indices[start:end], values[start:end], label
