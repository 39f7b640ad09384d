"""Column expressions for row-level null checks and checksums."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return true if none of the columns is null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def all_null(*columns: str) -> Column:
    return all_of(F.col(name).isNull() for name in columns)


def content_digest(columns: Sequence[str]) -> Column:
    """Aggregate rows into a row count and an order-independent 128-bit checksum.

    Groups with the same multiset of rows have the same digest, so two tables can be compared
    without shuffling either. Null equals null, NaN equals NaN and 0.0 equals -0.0.
    """
    sums = [
        F.sum(checksum.cast("decimal(38, 0)")) for checksum in row_checksums(columns)
    ]
    return F.struct(
        F.count("*").alias("rows"),
        *[total.alias(f"checksum_{n}") for n, total in enumerate(sums, 1)],
    )


def row_checksums(columns: Sequence[str]) -> list[Column]:
    """Return two independent 64-bit hashes of a row."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, "a") from ("a", null).
    hash_inputs = [
        expr for name in columns for expr in (F.col(name).isNull(), F.col(name))
    ]
    return [F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)]
