"""Hand-worked cases: bar boundaries, exact thresholds, zero baselines, report ranks."""

import datetime as dt

from tickbars.functions.timecols import utc_date
from tickbars.operators.bars import aggregate_bars
from tickbars.operators.changes import alerts_from_changes, with_changes
from tickbars.operators.report import report_from_bars

BTC, ETH, ZERO, ONE = "BINANCE:BTCUSDT", "BINANCE:ETHUSDT", "TEST:ZERO", "TEST:ONE"
# made-up trades for the test
TRADES = [
    (BTC, 99.0, 1.0, 1000),  # windowStart is the first trade, not the window start
    (BTC, 101.0, 2.0, 29999),  # last millisecond of the window
    (BTC, 100.0, 0.5, 15000),  # out of order; the mean is unweighted
    (BTC, 102.0, 1.0, 30000),  # next window, exactly +2%
    (BTC, 103.0, 0.25, 61000),  # no alert, but the baseline advances
    (BTC, 51.5, 4.0, 150000),  # compared across empty windows
    (BTC, 51.5, 1.0, 86400000),  # next day, no change
    (BTC, 103.0, 1.0, 86430000),  # +100%
    (ETH, 3000.0, 0.5, 2000),
    (ETH, 2940.0, 0.5, 31000),  # exactly -2%, reported as 2.0
    (ZERO, 10.0, 1.0, 0),  # a first bar never alerts
    (ZERO, 0.0, 1.0, 30000),  # a fall to zero alerts
    (ZERO, 5.0, 1.0, 60000),  # a zero baseline does not
    (ONE, 7.0, 1.0, 5000),  # one bar: null volatility
]


def _bars(spark):
    trades = spark.createDataFrame(TRADES, "symbol string, price double, volume double, timestamp bigint")
    return aggregate_bars(trades, 30)


def test_bars(spark):
    bars = {(r.symbol, r.bucketStart): r for r in _bars(spark).collect()}
    assert len(bars) == 12
    first = bars[(BTC, 0)]
    assert (first.windowStart, first.windowEnd, first.avgPrice, first.minPrice, first.maxPrice) == (1000, 29999, 100.0, 99.0, 101.0)
    assert (first.totalVolume, first.tradeCount) == (3.5, 3)


def test_alerts(spark):
    alerts = alerts_from_changes(with_changes(_bars(spark), ["bucketStart"]), 2.0)
    got = sorted(tuple(r) for r in alerts.collect())
    assert got == sorted([
        (BTC, 30000, 100.0, 102.0, 2.0),
        (BTC, 150000, 103.0, 51.5, 50.0),
        (BTC, 86430000, 51.5, 103.0, 100.0),
        (ETH, 31000, 3000.0, 2940.0, 2.0),
        (ZERO, 30000, 10.0, 0.0, 100.0),
    ])


def test_threshold_is_inclusive_and_unrounded(spark):
    bars = spark.createDataFrame(
        [("A", 0, 0, 0, 100.0), ("A", 30000, 30000, 30000, 102.0), ("B", 0, 0, 0, 5.0), ("B", 30000, 30000, 30000, 5.1)],
        "symbol string, bucketStart bigint, windowStart bigint, windowEnd bigint, avgPrice double",
    )
    got = [r.symbol for r in alerts_from_changes(with_changes(bars, ["bucketStart"]), 2.0).collect()]
    assert got == ["A"]


def test_daily_report(spark):
    bars = _bars(spark).withColumn("day", utc_date("windowStart"))
    rows = {(r.day, r.symbol): r for r in report_from_bars(bars, ["bucketStart"]).collect()}
    d1, d2 = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    want = {
        (d1, ZERO): (5.0, 0.0, 10.0, 5.0, 10.0, 5.0, -50.0, 1),
        (d1, BTC): (25.114322, 51.5, 103.0, 92.75, 100.0, 51.5, -48.5, 2),
        (d1, ETH): (42.426407, 2940.0, 3000.0, 2970.0, 3000.0, 2940.0, -2.0, 3),
        (d1, ONE): (None, 7.0, 7.0, 7.0, 7.0, 7.0, 0.0, 4),
        (d2, BTC): (36.415999, 51.5, 103.0, 77.25, 51.5, 103.0, 100.0, 1),
    }
    assert set(rows) == set(want)
    for k, (vol, lo, hi, avg, op, cl, mv, rank) in want.items():
        r = rows[k]
        assert (r.volatility is None and vol is None) or round(r.volatility, 6) == vol
        assert (r.minPrice, r.maxPrice, r.openPrice, r.closePrice, r.rank) == (lo, hi, op, cl, rank)
        assert abs(r.avgPrice - avg) < 1e-9 and abs(r.movePercent - mv) < 1e-9


def test_hot_symbol_spans_days(spark):
    """A symbol's previous bar is found across many days (the day-split scan)."""
    rows = [("H", float(100 + (i % 3)), 1.0, i * 43_200_000) for i in range(40)]
    trades = spark.createDataFrame(rows, "symbol string, price double, volume double, timestamp bigint")
    got = with_changes(aggregate_bars(trades, 30), ["bucketStart"]).orderBy("bucketStart").collect()
    assert got[0].prevAvgPrice is None
    assert [r.prevAvgPrice for r in got[1:]] == [r.avgPrice for r in got[:-1]]


def test_as_trades_projects_and_casts(spark):
    from tickbars.operators.trades import as_trades

    df = spark.createDataFrame([("A", "1.5", 2, 7, "x")], "s string, p string, volume int, t int, other string")
    row = as_trades(df, {"symbol": "s", "price": "p", "timestamp": "t"}).first()
    assert tuple(row) == ("A", 1.5, 2.0, 7) and row.__fields__ == ["symbol", "price", "volume", "timestamp"]


def test_bar_checks_each_reason(spark):
    from tickbars.operators.bars import bar_archive_validate

    nan = float("nan")
    d1 = dt.date(1970, 1, 1)
    # made-up bars, one per broken invariant, plus a clean one and an exact copy
    rows = [
        ("ok", 0, 10, 5.0, 4.0, 6.0, 1.0, 3, d1),
        ("ok", 0, 10, 5.0, 4.0, 6.0, 1.0, 3, d1),
        ("nan", 0, 10, nan, 4.0, 6.0, 1.0, 3, d1),
        ("count", 0, 10, 5.0, 4.0, 6.0, 1.0, 0, d1),
        ("order", 20, 10, 5.0, 4.0, 6.0, 1.0, 3, d1),
        ("range", 0, 10, 7.0, 4.0, 6.0, 1.0, 3, d1),
        ("single", 0, 10, 5.0, 5.0, 6.0, 1.0, 1, d1),
        ("day", 0, 10, 5.0, 4.0, 6.0, 1.0, 3, dt.date(1970, 1, 2)),
        ("many", 20, 10, 7.0, 4.0, 6.0, float("inf"), 1, dt.date(1970, 1, 2)),
    ]
    ddl = ("symbol string, windowStart bigint, windowEnd bigint, avgPrice double, minPrice double, maxPrice double, "
           "totalVolume double, tradeCount bigint, day date")
    got = {r.symbol: list(r.reasons) for r in bar_archive_validate(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {
        "nan": ["non_finite"],
        "count": ["count"],
        "order": ["order"],
        "range": ["range"],
        "single": ["single"],
        "day": ["day"],
        "many": ["non_finite", "order", "range", "single", "day"],
    }
