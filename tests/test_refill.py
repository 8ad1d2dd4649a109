"""Trades of an export fill the archive's holes, each as often as the export holds it."""

from collections import Counter

from pyspark.sql import functions as F

from tickbars.functions.timecols import utc_date
from tickbars.operators.trades import dedup_trades
from tickbars.plans.refill import EXPORT_COLUMNS, refill_archive
from tickbars.schemas import TRADE_ARCHIVE

NOON = 1_777_896_000_000  # 2026-05-04T12:00:00Z


def test_export_is_added_once_and_bad_rows_are_set_aside(spark, scratch):
    # made-up archive: one trade at two log positions, one of them delivered twice
    held = [("A", 1.5, 2.0, NOON, NOON, 0, 0), ("A", 1.5, 2.0, NOON, NOON, 0, 1), ("A", 1.5, 2.0, NOON, NOON, 0, 1)]
    archive = spark.createDataFrame(held, TRADE_ARCHIVE).withColumn("day", utc_date("timestamp"))
    archive.write.partitionBy("day").parquet(f"{scratch}/archive")
    # made-up export rows, the last seven with one value that does not convert
    at = "2026-05-04T12:00:00.000Z"
    good = [("A", "1.5", "2.0", at)] * 4 + [("B ", "1.0E-5", "0", "2026-05-05T00:00:00.001Z"), ("A", "15e-1", "2", "2026-05-04T12:00:00.001Z")]
    bad = [(None, "1", "1", at), ("A", "x", "1", at), ("A", "1", "NaN", at), ("A", "1d", "1", at), ("A", "1", None, at),
           ("A", "1", "1", "2026-05-04T12:00:00.000"), ("A", "1", "1", "2026-13-04T12:00:00.000Z")]
    export = spark.createDataFrame(good + bad, ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    added = refill_archive(spark, export, f"{scratch}/archive", f"{scratch}/rejects").collect()
    assert sorted(tuple(r) for r in added) == [("A", 1.5, 2.0, NOON, 2), ("A", 1.5, 2.0, NOON + 1, 1), ("B ", 1e-5, 0.0, NOON + 43_200_001, 1)]
    reasons = Counter(r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert reasons == {"instrument": 1, "px": 2, "qty": 2, "executed_at": 2}
    assert refill_archive(spark, export, f"{scratch}/archive").count() == 0
    # positions are distinct, so later jobs count every added trade
    after = dedup_trades(spark.read.parquet(f"{scratch}/archive")).groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r.symbol: r.n for r in after} == {"A": 5, "B ": 1}
