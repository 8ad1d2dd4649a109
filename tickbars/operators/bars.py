"""Price bars: trades aggregated per symbol and epoch-aligned tumbling window.

Measures of a bar: ``windowStart`` / ``windowEnd`` are the first and last
trade *timestamps* (event time, whichever clock cut the window),
``avgPrice`` is the unweighted mean price, then min and max price, summed
volume and the trade count.  ``bucketStart`` is the aligned window start on
the clock that cut it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numeric import is_finite
from tickbars.functions.timecols import bucket_start, utc_date
from tickbars.operators.trades import TRADE_KEY, usable
from tickbars.schemas import BAR_ARCHIVE_COLUMNS

BAR_OUT = [
    "symbol",
    "bucketStart",
    "windowStart",
    "windowEnd",
    "avgPrice",
    "minPrice",
    "maxPrice",
    "totalVolume",
    "tradeCount",
]


def bar_measures():
    """The aggregate expressions of one bar, over columns price, volume, timestamp."""
    return [
        F.min("timestamp").alias("windowStart"),
        F.max("timestamp").alias("windowEnd"),
        F.avg("price").alias("avgPrice"),
        F.min("price").alias("minPrice"),
        F.max("price").alias("maxPrice"),
        F.sum("volume").alias("totalVolume"),
        F.count(F.lit(1)).alias("tradeCount"),
    ]


def aggregate_bars(trades: DataFrame, window_seconds: int = 30, clock: str = "timestamp") -> DataFrame:
    """Bars of already clean, distinct trades (no deduplication here).

    Used directly by streaming jobs and by callers that deduplicated
    upstream.  Built-in partial aggregation combines rows map-side, which also
    absorbs hot symbols.
    """
    if window_seconds <= 0:
        raise ValueError("window_seconds must be positive")
    length = int(window_seconds) * 1000
    return (
        trades.withColumn("bucketStart", bucket_start(clock, length))
        .groupBy("symbol", "bucketStart")
        .agg(*bar_measures())
        .select(*BAR_OUT)
    )


def window_bars(trades: DataFrame, window_seconds: int = 30, clock: str = "timestamp") -> DataFrame:
    """Bars of the trade archive: copies once, unusable trades left out.

    One shuffle does both jobs: rows are hash-partitioned on
    ``(symbol, bucketStart)``, and because copies of a trade share symbol and
    window, removing copies and aggregating both run inside that partitioning
    with no second exchange.  A window holds a bounded slice of even the
    busiest symbol, so the partitioning stays even.
    """
    if window_seconds <= 0:
        raise ValueError("window_seconds must be positive")
    length = int(window_seconds) * 1000
    return (
        usable(trades)
        .withColumn("bucketStart", bucket_start(clock, length))
        .repartition("symbol", "bucketStart")
        .dropDuplicates(["symbol", "bucketStart", *TRADE_KEY])
        .groupBy("symbol", "bucketStart")
        .agg(*bar_measures())
        .select(*BAR_OUT)
    )


def late_corrections(
    published: DataFrame, late: DataFrame, trades: DataFrame, window_seconds: int = 30, delay_ms: int = 10_000
) -> DataFrame:
    """Bars that change once the trades that a stream dropped as late are added.

    ``late`` lists the dropped trades, ``trades`` is the archive that holds all
    of them.  Only windows with late trades are built again.  ``lateTrades`` is
    how many they have, ``oldAvgPrice`` the published mean, null for a window
    without a bar.  Windows that end after the newest trade less ``delay_ms``
    are still open and left out, as are bars that have their late trades already.
    """
    length, key = int(window_seconds) * 1000, ["symbol", "bucketStart"]
    newest = usable(trades).agg(F.max("timestamp").alias("t")).first()["t"]
    closed = F.col("bucketStart") + F.lit(length) <= F.lit(newest).cast("bigint") - F.lit(delay_ms)
    windows = (
        late.withColumn("bucketStart", bucket_start("timestamp", length)).where(closed)
        .groupBy(*key).agg(F.count(F.lit(1)).alias("lateTrades"))
    )
    touched = trades.withColumn("bucketStart", bucket_start("timestamp", length)).join(windows, key, "left_semi")
    old = published.select(*key, F.col("avgPrice").alias("oldAvgPrice"), F.col("tradeCount").alias("_had"))
    return (
        window_bars(touched, window_seconds)
        .join(windows, key)
        .join(old, key, "left")
        .where(F.coalesce("_had", F.lit(0)) < F.col("tradeCount"))
        .select(*BAR_OUT, "lateTrades", "oldAvgPrice")
    )


def clean_bars(bars: DataFrame) -> DataFrame:
    """Accumulated bars with a finite average; exact duplicate rows once."""
    return bars.where(is_finite("avgPrice")).dropDuplicates()


def rollup_bars(bars: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Merge bars into coarser epoch-aligned windows without rereading trades.

    A bar joins the coarse window holding its ``windowStart``.  The mean is
    the count-weighted mean of bar means.  Works on rolled-up bars too, so
    rolling up in steps gives the same bars (apart from ``barCount``).
    """
    length = int(window_seconds) * 1000
    counts = "barCount" if "barCount" in bars.columns else None
    return (
        bars.withColumn("bucketStart", bucket_start("windowStart", length))
        .groupBy("symbol", "bucketStart")
        .agg(
            F.min("windowStart").alias("windowStart"),
            F.max("windowEnd").alias("windowEnd"),
            (F.sum(F.col("avgPrice") * F.col("tradeCount")) / F.sum("tradeCount")).alias("avgPrice"),
            F.min("minPrice").alias("minPrice"),
            F.max("maxPrice").alias("maxPrice"),
            F.sum("totalVolume").alias("totalVolume"),
            F.sum("tradeCount").cast("bigint").alias("tradeCount"),
            (F.sum(counts) if counts else F.count(F.lit(1))).cast("bigint").alias("barCount"),
        )
    )


def bars_rollup(bars: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Roll accumulated bars up: duplicates once, non-finite averages left out."""
    if window_seconds % 30:
        raise ValueError("the target length must be a multiple of 30 seconds")
    return rollup_bars(clean_bars(bars), window_seconds)


# Bar invariant checks, in the order their codes are reported.
BAR_CHECKS = ["non_finite", "count", "order", "range", "single", "day"]


def bar_violations(bars: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Distinct bars with an ``reasons`` array of the invariants they break (may be empty)."""
    avg, lo, hi = F.col("avgPrice"), F.col("minPrice"), F.col("maxPrice")
    prices_finite = is_finite(avg) & is_finite(lo) & is_finite(hi)
    scale = F.greatest(F.abs(avg), F.abs(lo), F.abs(hi)) * F.lit(tolerance)
    reasons = F.array_compact(
        F.array(
            F.when(~(prices_finite & is_finite("totalVolume")), F.lit("non_finite")),
            F.when(F.col("tradeCount") < 1, F.lit("count")),
            F.when(F.col("windowStart") > F.col("windowEnd"), F.lit("order")),
            F.when(prices_finite & ((lo - avg > scale) | (avg - hi > scale)), F.lit("range")),
            F.when((F.col("tradeCount") == 1) & ~((lo == avg) & (avg == hi)), F.lit("single")),
            F.when(F.col("day") != utc_date("windowStart"), F.lit("day")),
        )
    )
    return bars.dropDuplicates().withColumn("reasons", reasons)


def bar_archive_validate(bars: DataFrame) -> DataFrame:
    """Every distinct bar breaking an invariant, with its reasons."""
    return (
        bar_violations(bars)
        .where(F.size("reasons") > 0)
        .select("symbol", "windowStart", "windowEnd", "day", "reasons")
    )


def bar_archive_dedup(bars: DataFrame) -> DataFrame:
    """One row per distinct bar (all nine columns equal, NaN equal to NaN)."""
    return bars.select(*BAR_ARCHIVE_COLUMNS).dropDuplicates()
