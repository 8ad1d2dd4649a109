"""Daily bar report: volatility, price range, weighted average and movers.

All measures of a ``(day, symbol)`` come from one aggregation with partial
aggregation (``stddev_samp``, ``min_by`` / ``max_by`` for the open and close),
then one small window per day ranks the symbols.  No join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.numeric import is_finite, move_percent
from tickbars.schemas import REPORT_COLUMNS

OPEN_CLOSE_ORDER = ["windowStart", "windowEnd", "avgPrice"]


def daily_clean_bars(bars: DataFrame) -> DataFrame:
    """Finite-average bars, duplicates once, partitioned by ``(day, symbol)``.

    Removing duplicates inside the partitioning the daily aggregation needs
    costs no second shuffle; a symbol-day holds a bounded number of bars
    (one per window of the day), so the partitioning stays even.
    """
    return bars.where(is_finite("avgPrice")).repartition("day", "symbol").dropDuplicates()


def _weighted_avg():
    return F.sum(F.col("avgPrice") * F.col("tradeCount")) / F.sum("tradeCount")


def daily_volatility(bars: DataFrame) -> DataFrame:
    """Sample standard deviation of bar averages per ``(day, symbol)``; null for one bar."""
    return daily_clean_bars(bars).groupBy("day", "symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.stddev_samp("avgPrice").alias("volatility")
    )


def daily_price_stats(bars: DataFrame) -> DataFrame:
    """Lowest, highest and trade-weighted average price, trades and volume per ``(day, symbol)``."""
    return daily_clean_bars(bars).groupBy("day", "symbol").agg(
        F.min("minPrice").alias("minPrice"),
        F.max("maxPrice").alias("maxPrice"),
        _weighted_avg().alias("avgPrice"),
        F.sum("tradeCount").cast("bigint").alias("trades"),
        F.sum("totalVolume").alias("totalVolume"),
    )


def _mover_rank():
    return F.row_number().over(
        Window.partitionBy("day").orderBy(F.abs("movePercent").desc_nulls_last(), F.col("symbol").asc())
    )


def report_from_bars(bars: DataFrame, order=OPEN_CLOSE_ORDER) -> DataFrame:
    """Report rows of bars that are already clean and carry a ``day`` column."""
    key = F.struct(*order)
    daily = bars.groupBy("day", "symbol").agg(
        F.stddev_samp("avgPrice").alias("volatility"),
        F.min("minPrice").alias("minPrice"),
        F.max("maxPrice").alias("maxPrice"),
        _weighted_avg().alias("avgPrice"),
        F.min_by("avgPrice", key).alias("openPrice"),
        F.max_by("avgPrice", key).alias("closePrice"),
    )
    return (
        daily.withColumn("movePercent", move_percent("closePrice", "openPrice"))
        .withColumn("rank", _mover_rank())
        .select(*REPORT_COLUMNS)
    )


def daily_report(bars: DataFrame) -> DataFrame:
    """One summary row per ``(day, symbol)`` of accumulated bars."""
    return report_from_bars(daily_clean_bars(bars))


def top_movers(bars: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` symbols with the largest absolute open-to-close move of each day.

    The rank filter lets Spark keep only ``n`` rows per day while sorting
    (a window group limit) instead of ranking every symbol.
    """
    key = F.struct(*OPEN_CLOSE_ORDER)
    daily = daily_clean_bars(bars).groupBy("day", "symbol").agg(
        F.min_by("avgPrice", key).alias("openPrice"), F.max_by("avgPrice", key).alias("closePrice")
    )
    return (
        daily.withColumn("movePercent", move_percent("closePrice", "openPrice"))
        .withColumn("rank", _mover_rank())
        .where(F.col("rank") <= n)
        .select("day", "rank", "symbol", "openPrice", "closePrice", "movePercent")
    )
