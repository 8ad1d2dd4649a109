"""Persisting jobs: reruns, restarts, round trips and laws."""

import datetime as dt

from pyspark.sql import functions as F

from tickbars.plans import jobs
from tickbars.plans import queries as q


def _alerts(df):
    return sorted(tuple(r) for r in df.select("symbol", "windowStart", "prevAvgPrice", "currAvgPrice", "changePercent").collect())


def test_stream_alerts_by_day_with_restarts_equal_batch(spark, sf_small, scratch):
    from tickbars.streaming.alerts import read_alerts, start_spike_alerts

    bars = spark.read.parquet(f"{sf_small}/bar_archive.parquet")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in bars.schema.fields)
    days = sorted(r.day for r in bars.select("day").distinct().collect())
    for day in days:
        bars.where(F.col("day") == F.lit(day)).write.mode("append").parquet(f"{scratch}/src")
        start_spike_alerts(spark, f"{scratch}/src", f"{scratch}/alerts", f"{scratch}/cp", ddl).awaitTermination()
    # a copy of an earlier day delivered again changes nothing
    bars.where(F.col("day") == F.lit(days[0])).write.mode("append").parquet(f"{scratch}/src")
    start_spike_alerts(spark, f"{scratch}/src", f"{scratch}/alerts", f"{scratch}/cp", ddl).awaitTermination()
    got = _alerts(read_alerts(spark, f"{scratch}/alerts"))
    assert got == _alerts(q.spike_alerts(spark, sf_small))


def test_daily_runs_are_idempotent(spark, sf_small, scratch):
    bars = spark.read.parquet(f"{sf_small}/bar_archive.parquet")
    days = sorted(r.day for r in bars.select("day").distinct().collect())
    state, alerts = f"{scratch}/state", f"{scratch}/alerts"
    for day in days:
        jobs.detect_day(spark, bars, day, state, alerts)
    jobs.detect_day(spark, bars, days[len(days) // 2], state, alerts)
    got = _alerts(spark.read.parquet(alerts))
    assert got == _alerts(q.spike_alerts(spark, sf_small))


def test_backfill_rerun_replaces_days(spark, sf_small, scratch):
    trades = spark.read.parquet(f"{sf_small}/trade_archive.parquet")
    first = jobs.trade_backfill_job(spark, trades, f"{scratch}/bars", f"{scratch}/alerts").count()
    again = jobs.trade_backfill_job(spark, trades, f"{scratch}/bars", f"{scratch}/alerts").count()
    assert first == again > 0
    assert spark.read.parquet(f"{scratch}/bars").count() == q.window_bars(spark, sf_small).count()


def test_backfill_of_single_days_gives_the_alerts_of_a_whole_run(spark, sf_small, scratch):
    trades = spark.read.parquet(f"{sf_small}/trade_archive.parquet")
    run = lambda **days: {tuple(r) for r in jobs.trade_backfill_job(spark, trades, f"{scratch}/bars", f"{scratch}/alerts", **days).collect()}
    whole = run()
    days = sorted(r.day for r in spark.read.parquet(f"{scratch}/bars").select("day").distinct().collect())
    assert whole and len(days) > 2
    for day in (days[0], days[len(days) // 2], days[-1]):
        assert run(start_day=day, end_day=day) == whole


def test_report_csv_round_trip_with_awkward_text(spark, scratch):
    from tickbars.schemas import REPORT
    from tickbars.sources.reports import read_report, write_report

    # made-up report rows with separators, quotes, line breaks and extreme doubles
    rows = [
        (dt.date(2026, 5, 4), 'A,"B"\nC', None, 0.1 + 0.2, 1e-300, 123456.789, 1.0, 2.0, None, 1),
        (dt.date(2026, 5, 5), "", 5e-324, -0.0, 1.7976931348623157e308, float("nan"), 3.0, 3.0, 0.0, 2),
        (dt.date(2026, 5, 6), "ZEPHRA:ÆTHUSDZ ", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 20.0, 3),
    ]
    df = spark.createDataFrame(rows, REPORT)
    write_report(df, f"{scratch}/csv")
    back = sorted(read_report(spark, f"{scratch}/csv").collect(), key=lambda r: r.day)
    for got, want in zip(back, rows):
        for a, b in zip(got, want):
            assert a == b or (a != a and b != b), (got, want)
    with open(next(p for p in __import__("glob").glob(f"{scratch}/csv/*.csv"))) as fh:
        assert fh.readline().strip() == "day,symbol,volatility,minPrice,maxPrice,avgPrice,openPrice,closePrice,movePercent,rank"


def test_rollup_in_steps_equals_direct(spark, sf_small):
    from tickbars.operators.bars import bars_rollup, rollup_bars

    bars = spark.read.parquet(f"{sf_small}/bar_archive.parquet")
    direct = bars_rollup(bars, 3600).drop("barCount")
    steps = rollup_bars(bars_rollup(bars, 300), 3600).drop("barCount")
    a = sorted(tuple(r) for r in direct.collect())
    b = sorted(tuple(r) for r in steps.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3] and x[5:] == y[5:] and abs(x[4] - y[4]) <= 1e-9 * abs(x[4])


def test_bar_dedup_twice_changes_nothing(spark, sf_small, scratch):
    bars = spark.read.parquet(f"{sf_small}/bar_archive.parquet")
    once = jobs.dedup_bar_archive(spark, bars, f"{scratch}/one")
    twice = jobs.dedup_bar_archive(spark, once, f"{scratch}/two")
    assert once.count() == twice.count() == bars.distinct().count()
