"""Upsert tables with one current row per key, readable by path with ``sources.tables.read_table``."""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionfeed.operators.joins import join_null_safe
from motionfeed.sinks.batches import (
    COMMIT_COLUMN,
    BatchTable,
    commit_number,
    for_each_batch,
)
from motionfeed.storage import Folder
from motionfeed.streaming.control import LiveTable, StreamSettings

# Optional column that marks a key as deleted when true. Reads drop both the tombstone rows and the column.
TOMBSTONE_COLUMN = "withdrawn"

_METADATA_FILE = "_upserts.json"
_SNAPSHOT = "snapshot"


class UpsertTable:
    """Merge-on-read upserts on plain Parquet: changes are appended, and reads return the latest row per key.

    The cost of an upsert depends on its own size, not the table's. Once there are more than ``compact_every``
    live commits, the latest are compacted into a snapshot that supersedes them. An older commit is included
    only once the later ones add up to its size, which keeps write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 30,
    ):
        self._log = BatchTable(spark, path, schema)
        self._log.folder.remember(
            _METADATA_FILE,
            json.dumps({"schema": schema.jsonValue(), "keys": list(keys)}),
        )
        self._keys = list(keys)
        self._compact_every = compact_every
        self._live = self._live_commits()

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "UpsertTable | None":
        """Open the upsert table at ``path``, or return None if there is none."""
        folder = Folder(spark, path)
        if not folder.has(_METADATA_FILE):
            return None
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        return cls(
            spark, path, StructType.fromJson(metadata["schema"]), metadata["keys"]
        )

    def has_commits(self) -> bool:
        return bool(self._live)

    def upsert(self, df: DataFrame, token: str | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key. A repeated ``token`` is a no-op."""
        if name := self._log.append(df, token):
            self._live.append(name)
        if len(self._live) > self._compact_every:
            self._compact()

    def revise(self, existing: DataFrame, desired: DataFrame, token: str) -> None:
        """Diff ``existing`` against ``desired`` and write only the inserts, updates and tombstones."""
        values = F.struct(*[name for name in desired.columns if name not in self._keys])
        combined = desired.select(*self._keys, values.alias("new")).unionByName(
            existing.select(*self._keys, values.alias("old")), allowMissingColumns=True
        )
        per_key = combined.groupBy(self._keys).agg(
            F.max("new").alias("new"), F.max("old").alias("old")
        )
        changes = per_key.filter(~F.col("new").eqNullSafe(F.col("old")))
        self.upsert(
            changes.select(
                *self._keys, "new.*", F.col("new").isNull().alias(TOMBSTONE_COLUMN)
            ),
            token,
        )

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current rows. A ``predicate`` on key columns is pushed down to each commit's scan."""
        df = self._newest_rows(self._live_commits(), predicate)
        return (
            df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else df
        )

    def _newest_rows(
        self, commits: list[str], predicate: Column | None = None
    ) -> DataFrame:
        def read_filtered(names: list[str]) -> DataFrame:
            df = self._log.read_commits(names)
            return df if predicate is None else df.filter(predicate)

        base = read_filtered(commits[:1]).drop(COMMIT_COLUMN)
        later_commits = commits[1:]
        if not later_commits:
            return base
        changes = read_filtered(later_commits)
        unchanged = join_null_safe(base, changes.select(self._keys), self._keys, "anti")
        if len(later_commits) > 1:
            values = F.struct(
                *[name for name in base.columns if name not in self._keys]
            )
            latest = changes.groupBy(self._keys).agg(
                F.max_by(values, COMMIT_COLUMN).alias("values")
            )
            changes = latest.select(*self._keys, "values.*")
        return unchanged.unionByName(changes.drop(COMMIT_COLUMN))

    def _compact(self) -> None:
        sizes = [
            Folder(self._log.spark, self._log.folder.child(name)).size()
            for name in self._live
        ]
        eligible_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        commits_to_compact = self._live[
            min(next(eligible_indices, len(sizes)), len(sizes) - 2) :
        ]
        snapshot = self._newest_rows(commits_to_compact).sortWithinPartitions(
            self._keys
        )
        self._log.append(
            snapshot,
            f"{_SNAPSHOT}.{_first_covered_commit(commits_to_compact[0])}.{uuid4().hex}",
        )
        self._live = self._live_commits()

    def _live_commits(self) -> list[str]:
        """Return the commits not superseded by a snapshot, oldest first."""
        count, name_at = self._log.folder.listing(f"{COMMIT_COLUMN}=*")
        live = []
        while count:
            live.append(name_at(count - 1))
            count = _first_covered_commit(live[-1])
        return live[::-1]


def _first_covered_commit(commit: str) -> int:
    """Return the number of the oldest commit a snapshot covers, or a regular commit's own number."""
    return (
        int(commit.split(".")[1])
        if f"-{_SNAPSHOT}." in commit
        else commit_number(commit)
    )


def sink_upserts(
    df: DataFrame, path: str, keys: Sequence[str], settings: StreamSettings
) -> LiveTable:
    """Write a stateful stream's result to a table by upserting the rows that each batch changed."""
    table = UpsertTable(df.sparkSession, path, df.schema, keys)
    return LiveTable(
        for_each_batch(df, table.upsert, settings, mode="update"), table.read
    )
