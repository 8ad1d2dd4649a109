"""Approximate answers with bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, DateType

from tickbars.functions.timecols import utc_date, utc_hour
from tickbars.operators.trades import dedup_trades, finite


def approx_distinct_symbols(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trades and an estimate of distinct symbols per UTC hour of arrival (HyperLogLog++)."""
    return trades.groupBy(utc_hour("arrival_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.approx_count_distinct("symbol", rsd).alias("symbols"),
    )


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of price per symbol and UTC day.

    ``percentile_approx`` keeps a mergeable quantile summary per group (partial
    aggregation, so a hot symbol costs no more memory than a quiet one); the
    rank error is at most ``n / accuracy``, and the result is always one of the
    group's prices.
    """
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (
        finite(dedup_trades(trades))
        .groupBy("symbol", utc_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
        .select("symbol", "day", "trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


_COUNTS = StructType(
    [StructField("day", DateType()), StructField("symbol", StringType()), StructField("count", LongType())]
)


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summaries of (day, symbol), at most ``counters`` per day.

    Each Arrow batch is counted with pandas; whenever a day holds more than
    twice the budget, every count drops by the (k+1)-th largest and
    non-positive ones go.  Estimates only ever undercount, by at most
    ``rows / (counters + 1)``.  A row without a symbol holds the day's exact
    number of rows, so that the input is read once.
    """

    def summarize(batches):
        import pandas as pd

        totals: dict = {}
        rows: dict = {}

        def prune(day, budget):
            s = totals[day]
            if len(s) > budget:
                cut = s.nlargest(counters + 1).iloc[-1]
                s = s - cut
                totals[day] = s[s > 0]

        for b in batches:
            if b.empty:
                continue
            for day, n in b.groupby("day", sort=False).size().items():
                rows[day] = rows.get(day, 0) + n
            vc = b.groupby(["day", "symbol"], sort=False).size()
            for day, part in vc.groupby(level=0, sort=False):
                part = part.droplevel(0)
                cur = totals.get(day)
                totals[day] = part if cur is None else cur.add(part, fill_value=0)
                prune(day, 2 * counters)
        for day in list(totals):
            prune(day, counters)
            s = totals[day]
            if len(s):
                yield pd.DataFrame({"day": day, "symbol": s.index.astype(object), "count": s.values.astype("int64")})
        if rows:
            yield pd.DataFrame({"day": list(rows), "symbol": None, "count": list(rows.values())})

    return summarize


def heavy_hitter_symbols(
    trades: DataFrame, report_share: float = 0.015, counters: int = 1000
) -> DataFrame:
    """Symbols carrying the most trades each UTC day, from mergeable frequency summaries.

    Partitions summarize their trades into at most ``counters`` counters per
    day; the summaries are summed per ``(day, symbol)`` and pruned again by
    the (k+1)-th largest sum of the day.  The estimate undercounts by at most
    ``N / (counters + 1)`` (0.1% of the day's trades by default), so
    reporting estimated shares of at least 1.5% reports every symbol with a
    true share of 2% or more and none under 1%.  The day's trade count ``N``
    is exact.
    """
    d = dedup_trades(trades).select(utc_date("timestamp").alias("day"), "symbol")
    summaries = d.mapInPandas(_misra_gries(counters), _COUNTS)
    merged = summaries.groupBy("day", "symbol").agg(F.sum("count").alias("count"))
    whole_day, no_symbol = Window.partitionBy("day"), F.col("symbol").isNull()
    rank = F.row_number().over(whole_day.orderBy(no_symbol, F.col("count").desc()))
    cut = F.max(F.when((F.col("_r") == counters + 1) & ~no_symbol, F.col("count"))).over(whole_day)
    est = (
        merged.withColumn("_r", rank)
        .withColumn("trades", F.max(F.when(no_symbol, F.col("count"))).over(whole_day))
        .withColumn("est_trades", F.col("count") - F.coalesce(cut, F.lit(0)))
        .withColumn("share", F.col("est_trades") / F.col("trades"))
    )
    found = est.where(~no_symbol & (F.col("share") >= F.lit(report_share)))
    return found.select("day", "symbol", "est_trades", "share", "trades")
