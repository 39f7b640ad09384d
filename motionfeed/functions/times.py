"""Conversions between Unix epoch values and UTC timestamps.

These use interval arithmetic instead of casts, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def datetime_to_micros(dt: datetime) -> int:
    """Convert a ``datetime`` to epoch microseconds, treating naive values as UTC."""
    epoch = datetime(1970, 1, 1, tzinfo=UTC if dt.tzinfo else None)
    return (dt - epoch) // timedelta(microseconds=1)


_FIRST_MICROS = datetime_to_micros(datetime.min)
_LAST_MICROS = datetime_to_micros(datetime.max)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def to_micros(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    return interval_micros(timestamp - _epoch())


def interval_micros(interval: Column) -> Column:
    """Convert a day-time interval to microseconds."""
    elapsed = interval.cast("interval second")
    seconds = elapsed.cast("long")
    fraction = (elapsed - seconds.cast("interval second")) * SECOND
    return seconds * SECOND + fraction.cast("interval second").cast("long")


def floor_to(value: Column, width: int) -> Column:
    """Round an integer down to the nearest multiple of ``width``."""
    return value - F.pmod(value, F.lit(width))


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware ``timestamp`` to a UTC ``timestamp_ntz``, or null outside years 1 to 9999."""
    micros = F.unix_micros(instant)
    return from_micros(F.when(micros.between(_FIRST_MICROS, _LAST_MICROS), micros))


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the timezone-aware ``timestamp`` that watermarks require."""
    return F.timestamp_micros(to_micros(timestamp))


def epoch_millis_to_timestamp(millis: Column, keep_millis: bool = False) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating toward zero to seconds unless ``keep_millis`` is set.

    Values outside years 1 to 9999 become null rather than failing the job.
    """
    if not keep_millis:
        millis = millis - millis % 1000
    in_range = millis.between(_FIRST_MICROS // MILLISECOND, _LAST_MICROS // MILLISECOND)
    return from_micros(F.when(in_range, millis) * MILLISECOND)


def epoch_nanos_to_timestamp(nanos: Column, exact: bool = False) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncating toward zero to microseconds.

    Timestamps in the stored table are converted via double-precision seconds and can be off by a microsecond.
    The default does the same so that new rows match existing ones. Set ``exact`` to avoid the precision loss.
    """
    if exact:
        return from_micros(F.call_function("div", nanos, F.lit(1000)))
    return from_micros((nanos.cast("double") / 1e9 * 1e6).cast("long"))
