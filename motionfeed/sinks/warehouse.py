"""Warehouse tables backed by an external database or a directory of files.

Options often contain credentials; they are passed to Spark and never printed or logged.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motionfeed.operators.projections import project, rename_columns
from motionfeed.schemas import READING_SCHEMA
from motionfeed.sinks.versioned import VersionedTable
from motionfeed.sources.tables import FILE_FORMATS

# Spark rejects JDBC partitioning options combined with the "query" option.
_PARTITION_OPTIONS = ("partitioncolumn", "lowerbound", "upperbound", "numpartitions")


@dataclass(frozen=True)
class ConnectorTable:
    """A table accessed through ``jdbc`` or any other connector that accepts a ``dbtable`` option.

    ``column_names`` maps schema column names to database column names where they differ. Rows are
    replaced by loading a staging table and copying from it in one transaction, so a failure leaves
    the target unchanged. Non-JDBC connectors need a ``transaction`` callback to run those statements.
    Set Spark's partitioning options to read a large ``jdbc`` table in parallel.
    """

    spark: SparkSession
    table: str
    schema: StructType
    fmt: str
    options: Mapping[str, str] = field(repr=False)
    column_names: Mapping[str, str] = field(default_factory=dict)
    transaction: Callable[[Sequence[str]], None] | None = None

    def read(self) -> DataFrame:
        column_mapping = {
            name: self.column_names.get(name, name) for name in self.schema.names
        }
        return project(
            self._load({**self.options, "dbtable": self.table}), column_mapping
        )

    def count(self) -> int:
        """Return the row count, pushed down to the database to avoid fetching rows."""
        options = {
            key: value
            for key, value in self.options.items()
            if key.lower() not in _PARTITION_OPTIONS
        }
        return int(
            self._load(
                {**options, "query": f"SELECT count(*) AS row_count FROM {self.table}"}
            ).first()[0]
        )

    def append(self, df: DataFrame) -> None:
        self._write(self._renamed(df), self.table)

    def append_whole(self, df: DataFrame) -> None:
        """Append all rows atomically, unlike ``append``, which commits per task."""
        self._through_staging(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        self._through_staging(df, "DELETE FROM {table}")

    def replace_matching(self, df: DataFrame, key: str) -> None:
        """Upsert ``df`` in the database by deleting all rows that match on ``key``, then inserting."""
        column = self._quoted(self.column_names.get(key, key))
        self._through_staging(
            df,
            f"DELETE FROM {{table}} WHERE {column} IN (SELECT {column} FROM {{staging}})",
        )

    def _through_staging(self, df: DataFrame, *pre_actions: str) -> None:
        transaction = self.transaction or (
            self._jdbc_transaction if self.fmt == "jdbc" else None
        )
        if transaction is None:
            raise ValueError(
                f"a {self.fmt} table cannot be changed safely without a way to run a transaction"
            )
        tables = {"table": self.table, "staging": f"{self.table}_{uuid4().hex[:8]}"}
        target_columns = self._load({**self.options, "dbtable": self.table}).columns
        self._write(self._renamed(df).select(*target_columns), tables["staging"])
        transaction(
            [
                sql.format(**tables)
                for sql in (*pre_actions, "INSERT INTO {table} SELECT * FROM {staging}")
            ]
        )
        transaction(["DROP TABLE {staging}".format(**tables)])

    def _jdbc_transaction(self, statements: Sequence[str]) -> None:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.options["url"], properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _quoted(self, column: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return (
            dialects.get(self.options["url"]).quoteIdentifier(column)
            if self.fmt == "jdbc"
            else column
        )

    def _renamed(self, df: DataFrame) -> DataFrame:
        return rename_columns(df.select(*self.schema.names), self.column_names)

    def _load(self, options: Mapping[str, str]) -> DataFrame:
        return self.spark.read.format(self.fmt).options(**options).load()

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.format(self.fmt).options(**self.options).option("dbtable", table).mode(
            "append"
        ).save()


Warehouse = VersionedTable | ConnectorTable


def open_warehouse(
    spark: SparkSession,
    table: str,
    fmt: str,
    options: Mapping[str, str],
    schema: StructType = READING_SCHEMA,
    column_names: Mapping[str, str] | None = None,
) -> Warehouse:
    """Return a warehouse table handle. File formats use the ``table`` subdirectory of the ``path`` option."""
    if fmt not in FILE_FORMATS:
        return ConnectorTable(spark, table, schema, fmt, options, column_names or {})
    if column_names:
        raise ValueError(
            "only a table behind a connector can have column names of its own"
        )
    format_options = {key: value for key, value in options.items() if key != "path"}
    return VersionedTable(
        spark, f"{options['path']}/{table}", schema, fmt, format_options
    )


def append_warehouse(
    df: DataFrame, table: str, fmt: str, options: Mapping[str, str]
) -> None:
    """Append a DataFrame of any schema to a warehouse table, creating the table if needed."""
    open_warehouse(df.sparkSession, table, fmt, options, df.schema).append(df)
