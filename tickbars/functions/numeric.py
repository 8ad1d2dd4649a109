"""Numeric guards shared by the bar and alert jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when a double is neither NaN nor infinite (null stays null)."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def change_percent(curr, prev) -> Column:
    """``abs((curr - prev) / prev * 100.0)`` in that order, unrounded.

    Null when there is no previous value or it is zero.  A fall to zero gives
    100.0.  ``try_divide`` keeps ANSI mode from raising on a zero divisor.
    """
    c, p = _col(curr), _col(prev)
    return F.when(p.isNotNull() & (p != F.lit(0.0)), F.abs(F.try_divide(c - p, p) * F.lit(100.0)))


def move_percent(close, open_) -> Column:
    """Signed ``(close - open) / open * 100``; null when ``open`` is zero."""
    c, o = _col(close), _col(open_)
    return F.when(o != F.lit(0.0), F.try_divide(c - o, o) * F.lit(100.0))
