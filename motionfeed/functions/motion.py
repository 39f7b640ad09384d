"""Column expressions for three-axis acceleration data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionfeed.functions.times import SECOND

GRAVITY = 9.81

# A recording ends when a device sends no readings for longer than this.
RECORDING_GAP = 30 * SECOND

_ZERO_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return false for positive and negative infinity, and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def magnitude() -> Column:
    """Return the Euclidean norm of (x, y, z), or null if an axis is null or the norm is not finite."""
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    norm = F.sqrt(x * x + y * y + z * z)
    return F.when(is_finite(norm), norm)


def snap_to_zero(statistic: Column) -> Column:
    """Replace a mean or standard deviation with 0.0 if it is within floating-point tolerance of zero."""
    return F.when(F.abs(statistic) <= _ZERO_TOLERANCE, 0.0).otherwise(statistic)
