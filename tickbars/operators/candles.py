"""Chart series without holes: price candles and the value of watch baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.timecols import MS_PER_DAY, MS_PER_HOUR, bucket_start
from tickbars.operators.bars import bars_rollup
from tickbars.operators.sequence import previous_value
from tickbars.operators.trades import TRADE_KEY, finite


def price_candles(trades: DataFrame, candle_seconds: int = 300, longest_gap_ms: int = MS_PER_DAY) -> DataFrame:
    """Open, high, low, close and volume per symbol and window, from its first trade's window to its last's.

    A window without trades repeats the close before it with volume 0.  Where
    two successive trades lie more than ``longest_gap_ms`` apart, the windows
    between them are left out.  Each candle makes the rows of the gap before
    it, so a gap is filled where it ends and no calendar of windows is joined.
    """
    if candle_seconds <= 0:
        raise ValueError("candle_seconds must be positive")
    length = int(candle_seconds) * 1000
    place = F.struct("timestamp", *TRADE_KEY)
    candles = (
        finite(trades)
        .withColumn("_start", bucket_start("timestamp", length))
        # copies of a trade share its window, so one shuffle serves both steps
        .repartition("symbol", "_start")
        .dropDuplicates(["symbol", "_start", *TRADE_KEY])
        .groupBy("symbol", "_start")
        .agg(
            F.min_by("price", place).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", place).alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
            F.min("timestamp").alias("_first"),
            F.max("timestamp").alias("_last"),
        )
    )
    before = F.struct("_start", "close", "_last")
    day = F.floor(F.col("_start") / F.lit(MS_PER_DAY))
    d = previous_value(candles, ["symbol"], ["_start"], before, day, "_before")
    joined = F.col("_first") - F.col("_before._last") <= F.lit(longest_gap_ms)
    since = F.when(joined, F.col("_before._start") + F.lit(length)).otherwise(F.col("_start"))
    d = d.withColumn("candleStart", F.explode(F.sequence(since, F.col("_start"), F.lit(length).cast("bigint"))))
    traded = F.col("candleStart") == F.col("_start")
    return d.select(
        "symbol",
        "candleStart",
        *[F.when(traded, F.col(c)).otherwise(F.col("_before.close")).alias(c) for c in ("open", "high", "low", "close")],
        F.when(traded, F.col("volume")).otherwise(0.0).alias("volume"),
        F.when(traded, F.col("trades")).otherwise(F.lit(0)).cast("bigint").alias("trades"),
    )


def basket_index(bars: DataFrame, baskets: DataFrame) -> DataFrame:
    """Hour by hour, what 100 is worth that was split equally over the symbols of each watch basket.

    Every symbol with an hourly price above 0 gets the same share, which buys it
    at its first price and is cash until then.  ``priced`` counts the members
    with a price in the hour; hours in which none has one give no row.

    A price holds until the symbol's next one, so each makes one row per hour
    that it holds: at most one per symbol and hour, however many trades there were.
    """
    hourly = bars_rollup(bars, MS_PER_HOUR // 1000).where("avgPrice > 0").select("symbol", "bucketStart", "avgPrice")
    newest = hourly.agg(F.max("bucketStart")).scalar()
    of_symbol = Window.partitionBy("symbol").orderBy("bucketStart")
    until = F.coalesce(F.lead("bucketStart").over(of_symbol) - F.lit(MS_PER_HOUR), F.col("_newest"))
    held = (
        hourly.withColumn("_newest", newest)
        .withColumn("_until", until)
        .withColumn("_value", F.lit(100.0) * F.col("avgPrice") / F.first("avgPrice").over(of_symbol))
        .withColumn("_hour", F.explode(F.sequence("bucketStart", "_until", F.lit(MS_PER_HOUR).cast("bigint"))))
        .select("symbol", "_hour", "_value", (F.col("_hour") == F.col("bucketStart")).alias("_priced"))
    )
    members = baskets.select("basket", "symbol").distinct().join(hourly.select("symbol").distinct(), "symbol", "left_semi")
    sizes = members.groupBy("basket").agg(F.count(F.lit(1)).alias("_members"))
    hours = (
        held.join(members, "symbol")
        .groupBy("basket", F.col("_hour").alias("bucketStart"))
        .agg(F.count_if("_priced").alias("priced"), F.sum("_value").alias("_worth"), F.count(F.lit(1)).alias("_bought"))
        .where("priced > 0")
    )
    cash = F.lit(100.0) * (F.col("_members") - F.col("_bought"))
    return hours.join(sizes, "basket").select(
        "basket", "bucketStart", "priced", ((F.col("_worth") + cash) / F.col("_members")).alias("indexValue")
    )
