"""The report that late trades restate ends up equal to the one made at once."""

import datetime as dt

from pyspark.sql import functions as F

from tickbars.plans import queries as q
from tickbars.plans.restatement import RESTATED, report_night, restate_reports


def _rows(df, digits=6):
    doubles = [n for n, t in df.dtypes if t == "double"]
    return sorted(map(str, df.withColumns({c: F.round(c, digits) for c in doubles}).collect()))


def test_last_report_equals_the_one_from_all_trades_and_nights_can_be_repeated(spark, sf_small, scratch):
    trades = spark.read.parquet(f"{sf_small}/trade_archive.parquet")
    restated = _rows(restate_reports(spark, trades, scratch))
    want = q.daily_report_from_trades(spark, sf_small)
    report = spark.read.parquet(f"{scratch}/report").select(*want.columns)
    assert _rows(report) == _rows(want) and restated
    nights = sorted(r.runDay for r in spark.read.parquet(f"{scratch}/restated").select("runDay").distinct().collect())
    report_night(spark, trades, nights[-1], f"{scratch}/report", f"{scratch}/restated", nights[-1] - dt.timedelta(days=1))
    assert _rows(spark.read.parquet(f"{scratch}/report").select(*want.columns)) == _rows(want)
    assert _rows(spark.read.parquet(f"{scratch}/restated").select(*RESTATED)) == restated


def test_a_late_trade_restates_its_symbol_only(spark, scratch):
    day, key = 86_400_000, "symbol string, price double, volume double, timestamp bigint, arrival_time bigint, topic_partition int, topic_offset bigint"
    # made-up trades: B has none on day 0 before the late one arrives on day 1
    rows = [("A", 10.0, 1.0, 5, 6, 0, 0), ("C", 7.0, 1.0, 5, 6, 0, 1), ("A", 20.0, 1.0, 9, day + 5, 0, 2), ("B", 3.0, 1.0, 9, day + 5, 0, 3)]
    got = restate_reports(spark, spark.createDataFrame(rows + rows[2:3], key), scratch).orderBy("symbol").collect()
    assert [(r.symbol, r.lateTrades, r.avgPrice, r.oldAvgPrice) for r in got] == [("A", 1, 15.0, 10.0), ("B", 1, 3.0, None)]
    assert restate_reports(spark, spark.createDataFrame([], key)).count() == 0
