"""Extract shuffle statistics from a query's executed plan."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

_SHUFFLE_STAGE_PATTERN = re.compile(
    r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)\)"
)
_UNITS = {"B": 1, "KiB": 2**10, "MiB": 2**20}


class ShuffleStats(NamedTuple):
    rows: float
    bytes: float


def collect_shuffle_stats(df: DataFrame, capsys) -> list[ShuffleStats]:
    """Run a query and return each shuffle stage's row count (three significant digits) and uncompressed bytes."""
    df.collect()
    df.explain("formatted")
    stages = _SHUFFLE_STAGE_PATTERN.findall(capsys.readouterr().out)
    assert stages
    return [
        ShuffleStats(float(row_count), float(size) * _UNITS[unit])
        for size, unit, row_count in stages
    ]
