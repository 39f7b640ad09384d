"""Rename, drop, select and flatten columns of batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order. Renames apply simultaneously, so two names can be swapped."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    return df.drop(*names)


def project(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select expressions or column paths, named and ordered by the mapping's keys."""
    return df.select(
        *[
            (F.col(expr) if isinstance(expr, str) else expr).alias(name)
            for name, expr in columns.items()
        ]
    )


def flatten_struct(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Replace structs with the fields at the dotted ``paths``, each aliased to its leaf name.

    A null struct produces null fields.
    """
    struct_cols = {path.partition(".")[0] for path in paths}
    other_cols = [name for name in df.columns if name not in struct_cols]
    return df.select(
        *other_cols, *[F.col(path).alias(path.rpartition(".")[2]) for path in paths]
    )


def evaluate_once(df: DataFrame, column: str) -> DataFrame:
    """Prevent Spark from inlining an expensive column expression into downstream filters and loops.

    For example, JSON would otherwise be reparsed for each field that a later filter references.
    A generator acts as an optimization barrier, even when it emits a single row.
    """
    return df.withColumn(column, F.explode(F.array(column)))
