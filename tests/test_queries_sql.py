"""Jobs over the sample tables, compared with their DuckDB statements."""

import pytest

from tickbars.plans import queries as q

CASES = [
    ("events_window_bars", q.events_window_bars, q.EVENTS_WINDOW_BARS_SQL),
    ("events_spike_alerts", q.events_spike_alerts, q.EVENTS_SPIKE_ALERTS_SQL),
    ("window_bars", q.window_bars, q.WINDOW_BARS_SQL),
    ("window_bars_arrival", q.window_bars_arrival, q.WINDOW_BARS_ARRIVAL_SQL),
    ("trade_archive_dedup", q.trade_archive_dedup, q.TRADE_ARCHIVE_DEDUP_SQL),
    ("symbol_day_activity", q.symbol_day_activity, q.SYMBOL_DAY_ACTIVITY_SQL),
    ("bar_price_change", q.bar_price_change, q.BAR_PRICE_CHANGE_SQL),
    ("spike_alerts", q.spike_alerts, q.SPIKE_ALERTS_SQL),
    ("alerts_daily_counts", q.alerts_daily_counts, q.ALERTS_DAILY_COUNTS_SQL),
    ("spike_threshold_sweep", q.spike_threshold_sweep, q.SPIKE_THRESHOLD_SWEEP_SQL),
    ("daily_volatility", q.daily_volatility, q.DAILY_VOLATILITY_SQL),
    ("daily_price_stats", q.daily_price_stats, q.DAILY_PRICE_STATS_SQL),
    ("top_movers", q.top_movers, q.TOP_MOVERS_SQL),
    ("bars_rollup", q.bars_rollup, q.BARS_ROLLUP_SQL),
    ("bar_gaps", q.bar_gaps, q.BAR_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_mid, name, job, sql):
    from tests.oracle import assert_same

    assert_same(job(spark, sf_mid), sf_mid, sql)


MORE = [
    ("daily_report_job", q.daily_report_job, q.DAILY_REPORT_SQL),
    ("report_export", q.report_export, q.DAILY_REPORT_SQL),
    ("basket_daily_report", q.basket_daily_report, q.BASKET_DAILY_REPORT_SQL),
    ("daily_report_from_trades", q.daily_report_from_trades, q.DAILY_REPORT_FROM_TRADES_SQL),
    ("trade_backfill_job", q.trade_backfill_job, q.TRADE_BACKFILL_SQL),
    ("incremental_daily_alerts", q.incremental_daily_alerts, q.SPIKE_ALERTS_SQL),
    ("clock_bucket_drift", q.clock_bucket_drift, q.CLOCK_BUCKET_DRIFT_SQL),
    ("late_trades", q.late_trades, q.LATE_TRADES_SQL),
    ("landing_offset_gaps", q.landing_offset_gaps, q.LANDING_OFFSET_GAPS_SQL),
    ("trade_rejects", q.trade_rejects, q.TRADE_REJECTS_SQL),
    ("symbol_basket", q.symbol_basket, q.SYMBOL_BASKET_SQL),
    ("bar_archive_dedup", q.bar_archive_dedup, q.BAR_ARCHIVE_DEDUP_SQL),
    ("alert_episodes", q.alert_episodes, q.ALERT_EPISODES_SQL),
    ("bar_archive_validate", q.bar_archive_validate, q.BAR_ARCHIVE_VALIDATE_SQL),
    ("alert_outcomes", q.alert_outcomes, q.ALERT_OUTCOMES_SQL),
    ("symbol_ticker_24h", q.symbol_ticker_24h, q.SYMBOL_TICKER_24H_SQL),
    ("basket_audit", q.basket_audit, q.BASKET_AUDIT_SQL),
    ("misprint_alert_job", q.misprint_alert_job, q.MISPRINT_ALERTS_SQL),
    ("report_restatement_job", q.report_restatement_job, q.REPORT_RESTATEMENTS_SQL),
    ("price_candles", q.price_candles, q.PRICE_CANDLES_SQL),
    ("basket_index", q.basket_index, q.BASKET_INDEX_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE, ids=[c[0] for c in MORE])
def test_more_jobs_match_sql(spark, sf_mid, name, job, sql):
    from tests.oracle import assert_same

    assert_same(job(spark, sf_mid), sf_mid, sql)


def test_report_of_published_bars_equals_that_of_the_bars(spark, sf_small):
    from pyspark.sql import functions as F

    from tickbars.functions.timecols import utc_date
    from tickbars.operators.report import daily_report

    bars = spark.read.parquet(f"{sf_small}/bar_archive.parquet").withColumn("day", utc_date("windowStart"))

    def rows(df):
        return sorted(tuple(r) for r in df.select("day", "symbol", "rank", "openPrice", "closePrice", F.round("avgPrice", 6)).collect())

    got = rows(q.published_bars_report_job(spark, sf_small))
    assert got == rows(daily_report(bars)) and got
