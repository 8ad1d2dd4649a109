"""The daily report kept up to date night by night, as late trades arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.timecols import bucket_start, day_bounds_ms, utc_date
from tickbars.operators.bars import bar_measures
from tickbars.operators.report import report_from_bars
from tickbars.operators.trades import TRADE_KEY, usable
from tickbars.plans.jobs import _overwrite_days
from tickbars.session import run_dir

RESTATEMENTS = (
    "runDay date, day date, symbol string, lateTrades bigint, volatility double, minPrice double, maxPrice double, "
    "avgPrice double, openPrice double, closePrice double, movePercent double, oldAvgPrice double"
)
RESTATED = [c.split()[0] for c in RESTATEMENTS.split(", ")]


def report_night(
    spark: SparkSession, trades: DataFrame, run_day: dt.date, report_out: str, restated_out: str, since: dt.date | None = None
) -> None:
    """Bring the report of all days up to ``run_day`` up to date with what arrived until then.

    Only days on which a trade of ``run_day`` falls are reported again, and days
    after ``since``, the night before.  The report is stored by ``day``; under
    ``restated_out``, by ``runDay``, is each earlier day's row that changed, with
    ``lateTrades`` and the average before.  That average is taken from the trades
    that had arrived, not from the stored report, so a night can be run again.
    """
    first, end = day_bounds_ms(run_day)
    known = usable(trades).where((F.col("arrival_time") < F.lit(end)) & (F.col("timestamp") < F.lit(end)))
    late = F.col("arrival_time") >= F.lit(first)
    fresh = F.lit(True) if since is None else F.col("timestamp") >= F.lit(day_bounds_ms(since)[1])
    days = [r.day for r in known.where(late | fresh).select(utc_date("timestamp").alias("day")).distinct().collect()]
    if days:
        # the range reaches the scan, the exact days do not
        known = known.where(F.col("timestamp") >= F.lit(day_bounds_ms(min(days))[0])).where(utc_date("timestamp").isin(days))
    had = F.when(~late, F.col("price"))
    work = run_dir(spark, "report_night")
    (
        known.withColumn("bucketStart", bucket_start("timestamp", 30_000))
        .repartition("symbol", "bucketStart")
        .dropDuplicates(["symbol", "bucketStart", *TRADE_KEY])
        .groupBy("symbol", "bucketStart")
        .agg(*bar_measures(), F.count_if(late).alias("late"), F.sum(had).alias("had"), F.count(had).alias("had_trades"))
        .withColumn("day", utc_date("bucketStart"))
        .write.parquet(f"{work}/bars")
    )
    bars = spark.read.parquet(f"{work}/bars")
    report_from_bars(bars, ["bucketStart"]).write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    changed = (
        bars.where(F.col("day") < F.lit(run_day))
        .groupBy("day", "symbol")
        .agg(F.sum("late").alias("lateTrades"), F.try_divide(F.sum("had"), F.sum("had_trades")).alias("oldAvgPrice"))
        .where("lateTrades > 0")
    )
    restated = report.join(changed, ["day", "symbol"]).select(*[c for c in RESTATED if c != "runDay"])
    restated.write.mode("overwrite").parquet(f"{restated_out}/runDay={run_day}")
    _overwrite_days(report, report_out, days)


def restate_reports(spark: SparkSession, trades: DataFrame, out: str | None = None) -> DataFrame:
    """Run :func:`report_night` for every day on which trades arrived; return all restated rows.

    Under ``out`` are ``report``, the report as it now stands, and ``restated``.
    """
    out = out or run_dir(spark, "report_restatement")
    nights = [r.day for r in trades.select(utc_date("arrival_time").alias("day")).distinct().orderBy("day").collect()]
    for since, night in zip([None, *nights], nights):
        report_night(spark, trades, night, f"{out}/report", f"{out}/restated", since)
    if not nights:
        return spark.createDataFrame([], RESTATEMENTS)
    return spark.read.schema(RESTATEMENTS).parquet(f"{out}/restated").select(*RESTATED)
