"""Time helpers on epoch-millisecond columns.

All of them are independent of the session time zone: days and hours are
computed from the epoch number itself, so a job gives the same rows whatever
``spark.sql.session.timeZone`` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ms, length_ms: int) -> Column:
    """Start of the epoch-aligned half-open window ``[k*L, (k+1)*L)`` holding ``ms``."""
    return (F.floor(_col(ms) / F.lit(length_ms)) * F.lit(length_ms)).cast("bigint")


def bucket_index(ms, length_ms: int) -> Column:
    """Index ``k`` of the epoch-aligned window holding ``ms`` (floor division)."""
    return F.floor(_col(ms) / F.lit(length_ms)).cast("bigint")


def day_number(ms) -> Column:
    """Days since the epoch of a millisecond instant (floor, so negatives work)."""
    return F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int")


def utc_date(ms) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(day_number(ms))


def utc_hour(ms) -> Column:
    """Start of the UTC hour holding ``ms``, as a timestamp."""
    return F.timestamp_millis(bucket_start(ms, MS_PER_HOUR))


def ts_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp column, truncating sub-millisecond digits."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1000)).cast("bigint")


def ts_utc_date(ts) -> Column:
    """UTC calendar date of a timestamp column."""
    return utc_date(ts_millis(ts))


def day_bounds_ms(day) -> tuple:
    """Epoch-millisecond range ``[start, end)`` of a UTC date given as ``datetime.date``."""
    import datetime as _dt

    start = (day - _dt.date(1970, 1, 1)).days * MS_PER_DAY
    return start, start + MS_PER_DAY
