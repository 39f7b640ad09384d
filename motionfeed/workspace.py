"""Scratch space on the cluster's shared storage, which survives executor loss."""

import atexit
import shutil
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from motionfeed.session import is_local
from motionfeed.streaming.control import AVAILABLE_NOW, StreamSettings


class Workspace:
    """A unique directory for the tables and checkpoints of a single job run.

    Results are read lazily from the directory, so it is not deleted when the job returns.
    """

    def __init__(self, spark: SparkSession, job_name: str):
        self._run_id = uuid4().hex[:12]
        self._root = f"{shared_folder(spark)}/motionfeed/{job_name}-{self._run_id}"

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def stream(self, name: str, trigger: str | None = AVAILABLE_NOW) -> StreamSettings:
        """Return stream settings with a checkpoint in this workspace and a query name unique to this run."""
        return StreamSettings(
            self.path(f"checkpoints/{name}"), f"{name}_{self._run_id}", trigger
        )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This avoids recomputing it for each consumer, truncates its lineage in a way that survives
    executor loss, and gives the optimizer accurate size statistics.
    """
    path = Workspace(df.sparkSession, label).path("rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``. Only a local session may lack one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="motionfeed-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
