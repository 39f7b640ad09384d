"""Start positions for new topic subscriptions."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionfeed.functions.times import datetime_to_micros, from_micros

_LONG_RANGE = range(-(2**63), 2**63)


@dataclass(frozen=True)
class StartPosition:
    """An inclusive lower bound, ``least``, on a message column, applied to every partition.

    ``column`` is ``byte_offset``, ``sequence_number`` or ``enqueued_time`` (bound in epoch microseconds).
    Without a column, the subscription starts at the earliest message, except for partitions in
    ``by_partition``, which maps partition IDs (as strings) to starting sequence numbers.
    """

    column: str | None = None
    least: int = 0
    by_partition: Mapping[str, int] = field(default_factory=dict)

    def delivers(self) -> Column:
        """Return a predicate matching messages at or after this position."""
        if self.by_partition:
            bounds = F.from_json(
                F.lit(json.dumps(self.by_partition)), "map<string, long>"
            )
            return F.coalesce(
                F.col("sequence_number")
                >= bounds[F.col("partition_id").cast("string")],
                F.lit(True),
            )
        if self.column is None:
            return F.lit(True)
        if self.least not in _LONG_RANGE:
            return F.lit(self.least < 0)
        lower_bound = F.lit(self.least)
        return F.col(self.column) >= (
            from_micros(lower_bound) if self.column == "enqueued_time" else lower_bound
        )


EARLIEST = StartPosition()


def start_position(
    offset: int | str | None = None,
    time: datetime | None = None,
    sequence_number: int | None = None,
    inclusive: bool = True,
) -> StartPosition:
    """Build a start position from a byte offset, enqueue time or sequence number, in that order of precedence.

    Non-integer offsets are ignored. Offsets and sequence numbers are zero-based,
    so -1 means the start of the topic.
    """
    increment = 0 if inclusive else 1
    if re.fullmatch(r"-?[0-9]+", str(offset)):
        return StartPosition("byte_offset", int(offset) + increment)
    if time is not None:
        return StartPosition("enqueued_time", datetime_to_micros(time) + increment)
    if sequence_number is not None:
        return StartPosition("sequence_number", sequence_number + increment)
    return EARLIEST
