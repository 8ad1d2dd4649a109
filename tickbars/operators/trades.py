"""Typed trades: redelivery copies, quarantine, baskets and daily activity."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions.numeric import is_finite
from tickbars.functions.timecols import MS_PER_DAY, utc_date

TRADE_KEY = ["topic_partition", "topic_offset"]

# Quarantine reason codes, in the order they are reported.
TRADE_REJECT_REASONS = ["price_not_finite", "volume_not_finite", "volume_negative"]


def dedup_trades(trades: DataFrame) -> DataFrame:
    """One row per landed trade: rows sharing ``(topic_partition, topic_offset)`` are copies.

    The shuffle is on the log position, which spreads evenly even when one
    symbol (and so one log partition) carries most trades.
    """
    return trades.dropDuplicates(TRADE_KEY)


def usable(trades: DataFrame) -> DataFrame:
    """Trades a bar may use: finite price, finite and non-negative volume.

    Zero and negative prices stay: the feed reports them and bars keep them.
    """
    return trades.where(is_finite("price") & is_finite("volume") & (F.col("volume") >= 0))


def finite(trades: DataFrame) -> DataFrame:
    """Trades with finite price and volume; negative volumes stay."""
    return trades.where(is_finite("price") & is_finite("volume"))


def trade_rejects(trades: DataFrame) -> DataFrame:
    """Distinct trades no bar may use, with every failed reason in fixed order."""
    reasons = F.array_compact(
        F.array(
            F.when(~is_finite("price"), F.lit("price_not_finite")),
            F.when(~is_finite("volume"), F.lit("volume_not_finite")),
            F.when(is_finite("volume") & (F.col("volume") < 0), F.lit("volume_negative")),
        )
    )
    return (
        dedup_trades(trades)
        .select("topic_partition", "topic_offset", "symbol", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def basket_members(baskets: DataFrame, basket: str) -> DataFrame:
    """Distinct member symbols of a basket; names and symbols compare exactly."""
    return baskets.where(F.col("basket") == F.lit(basket)).select("symbol").distinct()


def filter_symbols(trades: DataFrame, members: DataFrame) -> DataFrame:
    """Keep rows whose symbol is a member (exact bytes; no trimming or case folding).

    A semi join never repeats rows, whatever the member list repeats.  The
    member list of a watch basket is small, so Spark broadcasts it once its
    measured size is under the broadcast threshold, and shuffles otherwise.
    """
    return trades.join(members, on="symbol", how="left_semi")


def symbol_day_activity(trades: DataFrame) -> DataFrame:
    """Per UTC day of the trade time and symbol: count, volume, first/last time, range, notional."""
    return (
        finite(dedup_trades(trades))
        .groupBy(utc_date("timestamp").alias("day"), "symbol")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("volume").alias("volume"),
            F.min("timestamp").alias("first_trade"),
            F.max("timestamp").alias("last_trade"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.sum(F.col("price") * F.col("volume")).alias("notional"),
        )
    )


TRADE_TYPES = {"symbol": "string", "price": "double", "volume": "double", "timestamp": "bigint"}


def as_trades(records: DataFrame, columns: dict[str, str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Project generic records onto the four typed trade columns, and those to ``keep``.

    ``columns`` maps a trade column to the source column holding it (by
    default the same name); values are cast to the trade types, and one that
    does not convert becomes null.
    """
    columns = columns or {}
    typed = [F.col(columns.get(name, name)).try_cast(typ).alias(name) for name, typ in TRADE_TYPES.items()]
    return records.select(*typed, *keep)


def missing_trades(export: DataFrame, archive: DataFrame) -> DataFrame:
    """Distinct trades that ``export`` holds more often than ``archive``, with how often they are missing (``added``).

    Trades are the same when all four trade columns are equal.  Both sides are
    counted in one aggregation, which combines repeats before the shuffle.
    """
    sides = [side.select(*TRADE_TYPES, F.lit(n).cast("bigint").alias("_n")) for side, n in ((export, 1), (archive, -1))]
    counted = sides[0].unionByName(sides[1]).groupBy(*TRADE_TYPES).agg(F.sum("_n").alias("added"))
    return counted.where("added > 0")


def symbol_ticker(trades: DataFrame, span_ms: int = MS_PER_DAY) -> DataFrame:
    """Per symbol: last price, and change, range, volume and volume-weighted price of the last 24 hours.

    The hours end at the newest trade of all symbols.  A symbol's change starts
    from its last trade before them, however old.
    """
    kept = finite(trades)
    newest = kept.agg(F.max("timestamp")).first()[0]
    since = F.lit(newest).cast("bigint") - F.lit(span_ms)
    recent, place = F.col("timestamp") > since, F.struct("timestamp", *TRADE_KEY)
    price, volume = F.when(recent, F.col("price")), F.when(recent, F.col("volume"))
    board = dedup_trades(kept).groupBy("symbol").agg(
        F.max_by("price", place).alias("lastPrice"),
        F.max("timestamp").alias("lastTime"),
        F.max_by("price", F.when(~recent, place)).alias("openPrice"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
        F.coalesce(F.sum(volume), F.lit(0.0)).alias("volume"),
        F.count(price).alias("trades"),
        F.sum(price * volume).alias("_value"),
    )
    opened = F.nullif(F.col("openPrice"), F.lit(0.0))
    return board.select(
        "symbol",
        "lastPrice",
        "lastTime",
        "openPrice",
        ((F.col("lastPrice") - opened) / opened * 100.0).alias("changePercent"),
        "low",
        "high",
        "volume",
        "trades",
        (F.col("_value") / F.nullif(F.col("volume"), F.lit(0.0))).alias("vwap"),
    )


def _spelling(symbol: str):
    """A symbol without outer spaces and with A-Z in lower case; other characters stay."""
    return F.translate(F.trim(symbol), string.ascii_uppercase, string.ascii_lowercase)


def basket_audit(baskets: DataFrame, trades: DataFrame) -> DataFrame:
    """Trades of every basket member, and traded symbols that differ from it only in case or outer spaces."""
    members = baskets.groupBy("basket", "symbol").agg(F.count(F.lit(1)).alias("listed"))
    traded = dedup_trades(trades).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    spelled = traded.select(F.col("symbol").alias("other"), "n", _spelling("symbol").alias("_spelling"))
    same = F.col("symbol") == F.col("other")
    return (
        members.withColumn("_spelling", _spelling("symbol"))
        .join(spelled, "_spelling", "left")
        .groupBy("basket", "symbol", "listed")
        .agg(
            F.coalesce(F.sum(F.when(same, F.col("n"))), F.lit(0)).alias("trades"),
            F.sort_array(F.collect_list(F.when(~same, F.col("other")))).alias("similar"),
        )
    )


def with_misprints(trades: DataFrame, factor: float = 10.0) -> DataFrame:
    """Distinct usable trades with ``misprint``: priced beyond ``factor`` times the day's median, or below its share.

    The median is exact, per symbol and UTC day; Spark counts equal prices
    before the shuffle, so a task holds a day's distinct prices, not its trades.
    """
    kept = usable(dedup_trades(trades)).withColumn("_day", utc_date("timestamp"))
    middle = kept.groupBy("symbol", "_day").agg(F.median("price").alias("_median"))
    price, median = F.col("price"), F.col("_median")
    far = (price > median * F.lit(factor)) | (price < median / F.lit(factor))
    return kept.join(middle, ["symbol", "_day"]).withColumn("misprint", far).drop("_day", "_median")
