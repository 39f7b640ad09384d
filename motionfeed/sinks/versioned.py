"""Versioned file-based tables that stay readable while being replaced."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionfeed.storage import Folder

_RECEIPTS = "_receipts"
_INHERITED = "_inherited.json"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered generations, the latest of which holds its current contents.

    A replacement is staged beside the current generation and becomes visible only once complete.
    Earlier generations are retained for active readers and rollback; this class never deletes them. After a
    ``rewrite``, the table still references their unchanged files until the next ``replace``.
    """

    spark: SparkSession
    path: str
    schema: StructType | None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        current = Folder(self.spark, self._current())
        inherited_files = (
            json.loads(current.read_text(_INHERITED)) if current.has(_INHERITED) else []
        )
        return self._load(
            current.path, *(f"{self.path}/{name}" for name in inherited_files)
        )

    def count(self) -> int:
        return self.read().count()

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._writer(df).mode("append").save(self._current())

    def append_once(self, df: DataFrame, token: str) -> None:
        """Append rows idempotently per ``token``. Files are staged first, so a retry can finish moving them in."""
        staging_root = Folder(self.spark, f"{self.path}/_loads")
        current = Folder(self.spark, self._current())
        self._require_unpartitioned()
        if not staging_root.has(token):
            staging_root.publish(token, self._writer(df).save)
        staging_dir = Folder(self.spark, staging_root.child(token))
        for name in staging_dir.names("part-*"):
            current.move_in(staging_dir.child(name), name)

    def replace_matching(self, df: DataFrame, key: str) -> None:
        """Upsert ``df``, which must have one row per ``key``, replacing all existing rows with those keys.

        Only files containing matching keys are rewritten, unless the table is partitioned.
        """
        if self.partition_by:
            self.replace(self.read().join(df.select(key), key, "anti").unionByName(df))
            return
        files = self.files_with(
            lambda existing: existing.join(df.select(key), key, "semi")
        )
        self.rewrite(
            files,
            self.read_files(files).join(df.select(key), key, "anti").unionByName(df),
        )

    def files_with(self, row_filter: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Return the relative paths of the files containing any row that passes ``row_filter``."""
        df = self.read().withColumn(
            "_file", F.substring_index("_metadata.file_path", "/", -2)
        )
        return row_filter(df).select("_file").distinct().toArrow()[0].to_pylist()

    def read_files(self, files: Sequence[str]) -> DataFrame:
        self._require_unpartitioned()
        return (
            self._load(*(f"{self.path}/{name}" for name in files))
            if files
            else self.read().limit(0)
        )

    def rewrite(
        self, files: Sequence[str], df: DataFrame, receipt: DataFrame | None = None
    ) -> None:
        """Replace ``files`` with ``df`` in a new generation that references the other files without copying them.

        A ``receipt`` is committed together with the rows, for a downstream step that must run exactly once.
        """
        self._require_unpartitioned()
        inherited_files = {
            "/".join(path.split("/")[-2:]) for path in self.read().inputFiles()
        } - set(files)

        def write_metadata(path: str) -> None:
            Folder(self.spark, path).write_text(
                _INHERITED, json.dumps(sorted(inherited_files))
            )
            if receipt is not None:
                receipt.write.parquet(f"{path}/{_RECEIPTS}/{uuid4().hex}")

        self._publish(df, write_metadata)

    def replace(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Replace the table's contents with ``df``, which may be derived from this table.

        ``verify`` is called with the written rows before the commit, and can abort it by raising.
        """
        self._publish(df, lambda path: verify and verify(self._load(path)))

    def receipt(self) -> tuple[str, DataFrame] | None:
        """Return the last rewrite's unique token and receipt, or None if it had no receipt."""
        receipts = Folder(self.spark, f"{self._current()}/{_RECEIPTS}")
        token = receipts.last_name("*")
        return token and (token, self.spark.read.parquet(receipts.child(token)))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions that have rows in ``df``, leaving all others unchanged."""
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self._current())

    def _current(self) -> str:
        return Folder(self.spark, self.path).open_generation()

    def _require_unpartitioned(self) -> None:
        if self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned; replace its partitions instead"
            )

    def _publish(self, df: DataFrame, before_commit: Callable[[str], None]) -> None:
        def write(path: str) -> None:
            self._writer(df).save(path)
            before_commit(path)

        folder = Folder(self.spark, self.path)
        folder.publish(folder.next_generation(), write)

    def _load(self, *paths: str) -> DataFrame:
        return self.spark.read.options(**self.options).load(
            list(paths), self.fmt, self.schema
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        projected = df.select(*self.schema.names) if self.schema else df
        return (
            projected.write.format(self.fmt)
            .options(**self.options)
            .partitionBy(*self.partition_by)
        )
