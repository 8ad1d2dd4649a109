"""The shared ``events`` table read as a trade feed.

``event_type`` is the symbol, ``value`` the price, ``(k + 1) / 8`` the volume
(``k`` being the integer field of the JSON ``props``) and ``ts`` the trade
time.  ``ts`` carries no zone; it is read as UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.timecols import MS_PER_DAY


def ntz_millis(col: str):
    """Epoch milliseconds of a zone-less timestamp read as UTC, truncated."""
    ts = F.col(col)
    return (
        F.unix_date(ts.cast("date")).cast("bigint") * F.lit(MS_PER_DAY)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000)
        + F.floor(F.date_part(F.lit("SECOND"), ts) * F.lit(1000)).cast("bigint")
    )


def events_as_trades(events: DataFrame) -> DataFrame:
    """Trades of the events table; rows lacking ts, type, value or k are left out."""
    k = F.expr("try_cast(get_json_object(props, '$.k') as int)")
    return (
        events.select(
            "event_id",
            F.col("event_type").alias("symbol"),
            F.col("value").alias("price"),
            ((k + F.lit(1)) / F.lit(8.0)).alias("volume"),
            ntz_millis("ts").alias("timestamp"),
        )
        .where(
            F.col("symbol").isNotNull()
            & F.col("price").isNotNull()
            & F.col("volume").isNotNull()
            & F.col("timestamp").isNotNull()
        )
    )
