"""Health checks of the typed trade archive: clocks, lateness and log coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.timecols import bucket_index, bucket_start, utc_date, utc_hour
from tickbars.operators.sequence import previous_value
from tickbars.operators.trades import dedup_trades, finite

# Offsets are scanned in blocks of this many positions per task, so one busy
# log partition is spread over many tasks.
OFFSET_BLOCK = 1 << 20


def clock_bucket_drift(trades: DataFrame, window_seconds: int = 30) -> DataFrame:
    """Per symbol and UTC day: trades whose arrival-clock window differs from their event window."""
    length = int(window_seconds) * 1000
    d = finite(dedup_trades(trades)).select(
        "symbol",
        utc_date("timestamp").alias("day"),
        (bucket_index("arrival_time", length) - bucket_index("timestamp", length)).alias("_shift"),
    )
    return d.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("_shift") != 0).alias("moved"),
        F.count_if(F.col("_shift") < 0).alias("moved_back"),
        F.max(F.abs("_shift")).alias("max_shift"),
    )


def late_trades(trades: DataFrame, delay_ms: int = 10_000, window_seconds: int = 30) -> DataFrame:
    """Per symbol and UTC hour of arrival holding a late trade: how many and how late.

    A trade is late when ``arrival_time - timestamp`` exceeds the delay;
    ``late_before_window`` counts late trades whose event window had already
    ended more than the delay before they arrived (an event-time job with that
    delay would drop them).
    """
    length = int(window_seconds) * 1000
    lag = F.col("arrival_time") - F.col("timestamp")
    late = lag > F.lit(delay_ms)
    window_end = bucket_start("timestamp", length) + F.lit(length)
    d = dedup_trades(trades).select(
        "symbol",
        utc_hour("arrival_time").alias("hour"),
        lag.alias("_lag"),
        late.alias("_late"),
        (late & (F.col("arrival_time") - window_end > F.lit(delay_ms))).alias("_gone"),
    )
    return (
        d.groupBy("symbol", "hour")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if("_late").alias("late"),
            F.max(F.when(F.col("_late"), F.col("_lag"))).alias("max_lag_ms"),
            F.count_if("_gone").alias("late_before_window"),
        )
        .where(F.col("late") > 0)
    )


def landing_offset_gaps(trades: DataFrame) -> DataFrame:
    """Missing offset ranges of each log partition between its least and greatest offset."""
    offsets = trades.select("topic_partition", "topic_offset")
    d = previous_value(
        offsets,
        ["topic_partition"],
        ["topic_offset"],
        "topic_offset",
        F.floor(F.col("topic_offset") / F.lit(OFFSET_BLOCK)),
        "_prev",
        distinct=True,
    )
    return d.where(F.col("topic_offset") - F.col("_prev") > 1).select(
        "topic_partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("topic_offset") - 1).alias("gap_end"),
        (F.col("topic_offset") - F.col("_prev") - 1).alias("missing"),
    )
