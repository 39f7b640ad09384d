"""Test data builders. All readings, names and locations in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motionfeed.functions.times import datetime_to_micros
from motionfeed.sources.datasets import TABLES, dataset_path
from motionfeed.streaming.control import StreamSettings

# Start of the hour skipped by the daylight saving transition in the test session's time zone.
START = datetime(2025, 3, 9, 2)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def reading(seconds: float = 0, **columns) -> dict:
    defaults = {
        "device": "d1",
        "model": "m1",
        "user_name": "u1",
        "gt": "sitting",
        "x": 0.0,
        "y": 0.0,
        "z": 9.81,
    }
    return {
        "arrival_time": at(int(seconds)),
        "creation_time": at(seconds),
        **defaults,
        **columns,
    }


def record(seconds: float = 0, **keys) -> dict:
    """Build a message payload as a dict, before JSON serialization."""
    micros = datetime_to_micros(at(seconds))
    defaults = {
        "Device": "d1",
        "Index": 0,
        "Model": "m1",
        "gt": "sitting",
        "id": "r1",
        "x": 0.0,
        "y": 0.0,
        "z": 9.81,
    }
    return {
        "Arrival_Time": micros // 1000,
        "Creation_Time": micros * 1000,
        **defaults,
        **keys,
    }


def message(
    sequence_number: int,
    body: dict | bytes | None,
    seconds: float = 0,
    partition: int = 0,
) -> dict:
    return {
        "partition_id": partition,
        "sequence_number": sequence_number,
        "byte_offset": 100 * sequence_number,
        "enqueued_time": at(seconds),
        "body": json.dumps(body).encode() if isinstance(body, dict) else body,
    }


def line(
    line_no: int, text: dict | str, seconds: float = 0, file: str = "a.json"
) -> dict:
    text = json.dumps(text) if isinstance(text, dict) else text
    return {
        "file_name": file,
        "line_no": line_no,
        "landed_at": at(seconds),
        "line_text": text,
    }


def arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), dataset_path(str(data_dir), name)
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(dataset_path(data_dir, name)).to_pylist()


def write_lines(directory: Path, name: str, *lines: dict | str) -> str:
    """Atomically write a JSON Lines file and return its directory."""
    directory.mkdir(exist_ok=True)
    temp_file = directory / f".{name}"
    temp_file.write_text(
        "".join(
            f"{json.dumps(text) if isinstance(text, dict) else text}\n"
            for text in lines
        ),
        "utf-8",
    )
    temp_file.rename(directory / name)
    return str(directory)


def delete_last_commit(settings: StreamSettings) -> None:
    """Delete the last checkpoint commit to simulate a crash after the sink write, so the batch is replayed."""
    commits_dir = Path(settings.checkpoint) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class Feed:
    """A streaming file source for one table in a data directory. Each ``deliver`` call adds one Parquet file."""

    def __init__(self, spark: SparkSession, data_dir: Path, name: str):
        self.path = dataset_path(str(data_dir), name)
        self._schema = TABLES[name]
        Path(self.path).mkdir(parents=True)
        self.stream = spark.readStream.schema(self._schema).parquet(self.path)

    def deliver(self, *rows: dict) -> None:
        temp_file = Path(self.path) / ".arriving"
        pq.write_table(arrow_table(list(rows), self._schema), temp_file)
        temp_file.rename(temp_file.with_name(f"{uuid4().hex}.parquet"))
