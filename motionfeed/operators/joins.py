"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionfeed.functions.rows import all_of
from motionfeed.operators.running import with_prefix_max
from motionfeed.workspace import materialize

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_TASK = 1_000_000
_MAX_SALTED_KEYS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_per_key(
    df: DataFrame, per_key_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with one row per key, allowing AQE to split the skewed partitions of ``df``.

    Skew join optimization only applies if both sides come directly from the join's own shuffles. An
    aggregate on the same keys would reuse its existing partitioning, so that side is rebalanced first.
    """
    return df.join(per_key_df.hint("rebalance"), list(keys), how)


class LookupTable:
    """A lookup table with a few rows per key, sized once to choose a safe join strategy for large inputs.

    Tables of at most ``broadcast_bytes`` are broadcast. Larger ones use a shuffle join with the
    hottest keys salted. The ``weight`` column holds the expected input row count for each key.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        weight: str,
        broadcast_bytes: int = BROADCAST_BYTES,
        rows_per_task: int = ROWS_PER_TASK,
    ):
        self.table = materialize(table, "lookup")
        self._bytes = (
            self.table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
            or 0
        )
        self._is_small = self._bytes <= broadcast_bytes
        self._keys = list(keys)
        self._weight = weight
        self._rows_per_task = rows_per_task

    def is_empty(self) -> bool:
        return self._bytes == 0

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join a batch or streaming DataFrame to the lookup table. Supports inner and left joins."""
        if self._is_small:
            return df.join(F.broadcast(self.table), self._keys, how)
        # Keys beyond the limit rank below all of these by weight, so each holds a negligible share of the rows.
        top_entries = self.table.orderBy(F.desc(self._weight), *self._keys).limit(
            _MAX_SALTED_KEYS
        )
        tasks_per_key = F.ceil(F.max(self._weight) / self._rows_per_task).alias(
            "_shares"
        )
        hot_keys = F.broadcast(
            top_entries.groupBy(self._keys)
            .agg(tasks_per_key)
            .filter(F.col("_shares") > 1)
        )
        num_salts = F.coalesce("_shares", F.lit(1))
        # Salting by partition ID also spreads exact duplicates. The lookup rows are replicated for every salt.
        salted = df.join(hot_keys, self._keys, "left").withColumn(
            "_salt", F.spark_partition_id() % num_salts
        )
        replicated = self.table.join(hot_keys, self._keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop(
            "_shares", "_salt"
        )


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance: int,
) -> DataFrame:
    """Add the key's latest ``value_col`` from ``right`` at or up to ``tolerance`` before each left row, or null.

    ``time_col`` holds microseconds on both sides. Timestamp ties resolve to the greatest value.
    Right values and distinct left timestamps are merged into one timeline per key and
    forward-filled, so a left row never matches more than one right row.
    """
    join_keys = [*keys, time_col]
    right_values = right.select(
        *join_keys,
        F.struct(time_col, value_col).alias("_fact"),
        F.lit(False).alias("_asked"),
    )
    left_times = left.select(*join_keys, F.lit(True).alias("_asked"))
    timeline = (
        right_values.unionByName(left_times, allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(F.max("_fact").alias("_fact"), F.bool_or("_asked").alias("_asked"))
    )
    filled = with_prefix_max(
        materialize(timeline, "timeline"),
        keys,
        time_col,
        "_fact",
        "_earlier",
        block_bits=(29,),
    )
    latest = F.coalesce("_fact", "_earlier")
    matches = filled.filter(
        F.col("_asked") & (F.col(time_col) - latest[time_col] <= tolerance)
    )
    # AQE handles skew in this join when many rows share a key and timestamp.
    return left.join(
        matches.select(*join_keys, latest[value_col].alias(value_col)),
        join_keys,
        "left",
    )
