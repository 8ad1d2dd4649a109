"""Published logs can be read back, and rerunning a day replaces it.  All records and prices are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tickbars.functions.timecols import utc_date
from tickbars.operators import models
from tickbars.operators.bars import window_bars
from tickbars.plans.jobs import correct_bars, trade_backfill_job
from tickbars.sources.topics import read_topic, write_topic

DAY = 86_400_000
TRADES = "symbol string, price double, volume double, timestamp bigint, arrival_time bigint, topic_partition int, topic_offset bigint"


def test_log_offsets_increase_over_batches_and_a_repeated_batch_replaces_itself(spark, scratch):
    rows = spark.range(100).select(F.col("id").cast("string").cast("binary").alias("value")).repartition(3)
    for _ in range(2):
        write_topic(rows, f"{scratch}/log", "t")
    write_topic(rows, f"{scratch}/log", "t", batch=2)
    write_topic(rows, f"{scratch}/log", "t", batch=2)
    log = read_topic(spark, f"{scratch}/log")
    assert log.count() == 300 and log.where("offset is null").count() == 0
    assert log.select("partition", "offset").distinct().count() == 300


def test_backfill_of_a_corrected_day_drops_its_alert_and_updates_the_next(spark, scratch):
    def trades(second_day_price):
        prices = [(0, 100.0), (1, second_day_price), (2, 110.0)]
        rows = [("S", p, 1.0, d * DAY, d * DAY, 0, d) for d, p in prices]
        return spark.createDataFrame(rows, TRADES)

    def run(price, **days):
        found = trade_backfill_job(spark, trades(price), bars_out=f"{scratch}/bars", alerts_out=f"{scratch}/alerts", **days)
        return {(r.bucketStart // DAY, r.prevAvgPrice) for r in found.collect()}

    assert run(110.0) == {(1, 100.0)}
    second = dt.date(1970, 1, 2)
    assert run(100.0, start_day=second, end_day=second) == {(2, 100.0)}


def test_late_trades_correct_published_bars_once(spark, scratch):
    # (symbol, price, time, late); the last one's window is still open
    made = [("S", 10.0, 0, False), ("S", 20.0, 5, True), ("S", 7.0, DAY, False), ("T", 3.0, 40_000, True), ("T", 4.0, 3 * DAY, True)]
    rows = [(s, p, 1.0, t, t, 0, i) for i, (s, p, t, _) in enumerate(made)]
    trades = spark.createDataFrame(rows, TRADES)
    late = spark.createDataFrame([r for r, m in zip(rows, made, strict=True) if m[3]], TRADES)
    bars = window_bars(trades.join(late, ["topic_partition", "topic_offset"], "left_anti"))
    bars.withColumn("day", utc_date("bucketStart")).write.partitionBy("day").parquet(f"{scratch}/published")

    found = correct_bars(spark, f"{scratch}/published", late, trades).collect()
    assert {(r.symbol, r.bucketStart, r.avgPrice, r.lateTrades, r.oldAvgPrice) for r in found} == {("S", 0, 15.0, 1, 10.0), ("T", 30_000, 3.0, 1, None)}

    def stored():
        return {tuple(r) for r in spark.read.parquet(f"{scratch}/published").drop("day").collect()}

    after = stored()
    assert after == {tuple(r) for r in window_bars(trades).where(F.col("bucketStart") < 3 * DAY).collect()}
    assert correct_bars(spark, f"{scratch}/published", late, trades).count() == 0 and stored() == after


def test_fall_to_zero_is_an_anomaly_and_a_first_small_step_is_none(spark):
    from tests.test_models import BAR_DDL, _bar

    rows = [_bar(s, i * DAY // 4, 100.0) for s in "AB" for i in range(8)] + [_bar("A", 2 * DAY, 0.0), _bar("B", 2 * DAY, 100.1)]
    found = models.price_anomaly_scores(spark.createDataFrame(rows, BAR_DDL)).where(F.col("windowStart") == 2 * DAY)
    assert {r.symbol: r.anomaly for r in found.collect()} == {"A": True, "B": False}
