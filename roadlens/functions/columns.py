"""Column-level building blocks.

Each helper returns a Spark ``Column`` made only of built-in functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(col: Column | str, low: float, high: float) -> Column:
    """Clamp to ``[low, high]``; a NULL input gives ``low``.

    ``greatest`` skips NULL arguments, so a missing value becomes the lower
    bound, which is how lost GPS readings are treated.
    """
    return F.least(F.greatest(_c(col), F.lit(low)), F.lit(high))


def rate(change: Column | str, elapsed: Column | str) -> Column:
    """``change / elapsed``, 0 when either is NULL or ``elapsed`` is 0."""
    return F.coalesce(F.try_divide(_c(change), _c(elapsed)), F.lit(0.0))


def norm3(x: Column | str, y: Column | str, z: Column | str) -> Column:
    """Euclidean length of a three-axis vector; NULL if an axis is NULL."""
    x, y, z = _c(x), _c(y), _c(z)
    return F.sqrt(x * x + y * y + z * z)


def circular_difference(diff: Column | str, period: float = 360.0) -> Column:
    """Shortest way round a circle for an absolute angle difference."""
    d = _c(diff)
    return F.least(d, F.lit(period) - d)


def sign_int(col: Column | str) -> Column:
    """Sign as an integer -1, 0, 1 (NULL stays NULL)."""
    return F.signum(_c(col)).cast("int")


def trimmed(col: Column | str) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
