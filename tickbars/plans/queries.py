"""Ready-to-run jobs over a data folder of Parquet tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir/<table>.parquet`` and returns the job's result as a DataFrame.
Jobs whose purpose includes writing (landing, publishing, quarantines,
reports) write under the session's shared checkpoint folder and return
what they wrote, read back.

Beside several jobs is a DuckDB statement (``*_SQL``) stating the same
result over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import bars as bars_ops
from tickbars.operators import changes, report, trades
from tickbars.operators.events import events_as_trades
from tickbars.sources.tables import read_table

EVENT_BAR_SECONDS = 3600


def _trade_archive(spark, data_dir):
    return read_table(spark, data_dir, "trade_archive")


def _bar_archive(spark, data_dir):
    return read_table(spark, data_dir, "bar_archive")


# ---------------------------------------------------------------------------
# The events table as a trade feed
# ---------------------------------------------------------------------------

EVENT_TRADES_SQL = """
  SELECT event_id, event_type AS symbol, value AS price,
         (TRY_CAST(json_extract_string(props, '$.k') AS INT) + 1) / 8.0 AS volume,
         epoch_us(ts) // 1000 AS "timestamp"
  FROM events
  WHERE ts IS NOT NULL AND event_type IS NOT NULL AND value IS NOT NULL
    AND TRY_CAST(json_extract_string(props, '$.k') AS INT) IS NOT NULL
"""

EVENTS_WINDOW_BARS_SQL = f"""
WITH trades AS ({EVENT_TRADES_SQL})
SELECT symbol, "timestamp" // 3600000 * 3600000 AS bucketStart,
       min("timestamp") AS windowStart, max("timestamp") AS windowEnd,
       avg(price) AS avgPrice, min(price) AS minPrice, max(price) AS maxPrice,
       sum(volume) AS totalVolume, count(*) AS tradeCount
FROM trades GROUP BY 1, 2
"""

EVENTS_SPIKE_ALERTS_SQL = f"""
WITH bars AS ({EVENTS_WINDOW_BARS_SQL}),
changes AS (
  SELECT *, lag(avgPrice) OVER (PARTITION BY symbol ORDER BY bucketStart) AS prevAvgPrice FROM bars
)
SELECT symbol, windowStart, prevAvgPrice, avgPrice AS currAvgPrice,
       abs((avgPrice - prevAvgPrice) / prevAvgPrice * 100.0) AS changePercent
FROM changes
WHERE prevAvgPrice <> 0 AND abs((avgPrice - prevAvgPrice) / prevAvgPrice * 100.0) >= 2.0
"""


def events_window_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour bars of the events table taken as trades (repeats included)."""
    events = read_table(spark, data_dir, "events")
    return bars_ops.aggregate_bars(events_as_trades(events), EVENT_BAR_SECONDS)


def events_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of at least 2% between consecutive one-hour bars of the events table."""
    bars = events_window_bars(spark, data_dir)
    alerts = changes.alerts_from_changes(changes.with_changes(bars, ["bucketStart", "windowStart"]), 2.0)
    return alerts.select("symbol", "windowStart", "prevAvgPrice", "currAvgPrice", "changePercent")


# ---------------------------------------------------------------------------
# Trade archive
# ---------------------------------------------------------------------------

_DISTINCT_TRADES = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_partition, topic_offset) AS _n FROM trade_archive
  ) WHERE _n = 1
"""

_USABLE_TRADES = f"""
  SELECT * FROM ({_DISTINCT_TRADES})
  WHERE isfinite(price) AND isfinite(volume) AND volume >= 0
"""

WINDOW_BARS_SQL = f"""
SELECT symbol, "timestamp" // 30000 * 30000 AS bucketStart,
       min("timestamp") AS windowStart, max("timestamp") AS windowEnd,
       avg(price) AS avgPrice, min(price) AS minPrice, max(price) AS maxPrice,
       sum(volume) AS totalVolume, count(*) AS tradeCount
FROM ({_USABLE_TRADES}) GROUP BY 1, 2
"""

WINDOW_BARS_ARRIVAL_SQL = WINDOW_BARS_SQL.replace(
    '"timestamp" // 30000 * 30000 AS bucketStart', "arrival_time // 30000 * 30000 AS bucketStart"
)

TRADE_ARCHIVE_DEDUP_SQL = f"""
SELECT symbol, price, volume, "timestamp", arrival_time, topic_partition, topic_offset
FROM ({_DISTINCT_TRADES})
"""

SYMBOL_DAY_ACTIVITY_SQL = f"""
SELECT CAST(to_timestamp(floor("timestamp" / 1000)) AT TIME ZONE 'UTC' AS DATE) AS day, symbol,
       count(*) AS trades, sum(volume) AS volume,
       min("timestamp") AS first_trade, max("timestamp") AS last_trade,
       min(price) AS low, max(price) AS high, sum(price * volume) AS notional
FROM ({_USABLE_TRADES}) GROUP BY 1, 2
"""


def window_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second event-time bars of the trade archive."""
    return bars_ops.window_bars(_trade_archive(spark, data_dir), 30, "timestamp")


def window_bars_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second bars cut on the arrival (processing) clock, as the live job cuts them."""
    return bars_ops.window_bars(_trade_archive(spark, data_dir), 30, "arrival_time")


def trade_archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed trade, written partitioned by UTC day of the trade time."""
    from tickbars.plans import jobs

    return jobs.dedup_trade_archive(spark, _trade_archive(spark, data_dir))


def trade_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trades with a non-finite price or volume, or a negative volume."""
    return trades.trade_rejects(_trade_archive(spark, data_dir))


def symbol_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, volume, first/last trade, price range and notional per symbol and UTC day."""
    return trades.symbol_day_activity(_trade_archive(spark, data_dir))


def symbol_basket(spark: SparkSession, data_dir: str, basket: str = "core") -> DataFrame:
    """Distinct trades of the members of one watch basket."""
    members = trades.basket_members(read_table(spark, data_dir, "watch_baskets"), basket)
    return trades.filter_symbols(trades.dedup_trades(_trade_archive(spark, data_dir)), members)


# ---------------------------------------------------------------------------
# Bar archive
# ---------------------------------------------------------------------------

_CLEAN_BARS = """
  SELECT DISTINCT symbol, windowStart, windowEnd, avgPrice, minPrice, maxPrice, totalVolume, tradeCount, day
  FROM bar_archive WHERE isfinite(avgPrice)
"""

BAR_PRICE_CHANGE_SQL = f"""
WITH b AS ({_CLEAN_BARS}),
c AS (
  SELECT *, lag(avgPrice) OVER (PARTITION BY symbol
      ORDER BY windowStart, windowEnd, avgPrice, minPrice, maxPrice, totalVolume, tradeCount) AS prevAvgPrice
  FROM b
)
SELECT symbol, windowStart, windowEnd, avgPrice, minPrice, maxPrice, totalVolume, tradeCount, prevAvgPrice,
       CASE WHEN prevAvgPrice IS NULL OR prevAvgPrice = 0 THEN NULL
            ELSE abs((avgPrice - prevAvgPrice) / prevAvgPrice * 100.0) END AS changePercent
FROM c
"""

SPIKE_ALERTS_SQL = f"""
SELECT symbol, windowStart, prevAvgPrice, avgPrice AS currAvgPrice, changePercent
FROM ({BAR_PRICE_CHANGE_SQL}) WHERE changePercent >= 2.0
"""

ALERTS_DAILY_COUNTS_SQL = f"""
SELECT CAST(to_timestamp(floor(windowStart / 1000)) AT TIME ZONE 'UTC' AS DATE) AS day, symbol,
       count(*) AS bars, count(*) FILTER (WHERE changePercent >= 2.0) AS alerts,
       max(changePercent) AS max_change_percent
FROM ({BAR_PRICE_CHANGE_SQL}) GROUP BY 1, 2
"""

SPIKE_THRESHOLD_SWEEP_SQL = f"""
SELECT symbol, t.threshold_pct, count(*) AS bars,
       count(*) FILTER (WHERE changePercent >= t.threshold_pct) AS alerts
FROM ({BAR_PRICE_CHANGE_SQL}) AS c
CROSS JOIN (VALUES (0.5), (1.0), (2.0), (5.0), (10.0)) AS t(threshold_pct)
GROUP BY 1, 2
"""

DAILY_VOLATILITY_SQL = f"""
SELECT day, symbol, count(*) AS bars, stddev_samp(avgPrice) AS volatility
FROM ({_CLEAN_BARS}) GROUP BY 1, 2
"""

DAILY_PRICE_STATS_SQL = f"""
SELECT day, symbol, min(minPrice) AS minPrice, max(maxPrice) AS maxPrice,
       sum(avgPrice * tradeCount) / sum(tradeCount) AS avgPrice,
       CAST(sum(tradeCount) AS BIGINT) AS trades, sum(totalVolume) AS totalVolume
FROM ({_CLEAN_BARS}) GROUP BY 1, 2
"""

DAILY_REPORT_SQL = f"""
WITH d AS (
  SELECT day, symbol, stddev_samp(avgPrice) AS volatility, min(minPrice) AS minPrice,
         max(maxPrice) AS maxPrice, sum(avgPrice * tradeCount) / sum(tradeCount) AS avgPrice,
         arg_min(avgPrice, (windowStart, windowEnd, avgPrice)) AS openPrice,
         arg_max(avgPrice, (windowStart, windowEnd, avgPrice)) AS closePrice
  FROM ({_CLEAN_BARS}) GROUP BY 1, 2
), m AS (
  SELECT *, CASE WHEN openPrice = 0 THEN NULL ELSE (closePrice - openPrice) / openPrice * 100 END AS movePercent
  FROM d
)
SELECT day, symbol, volatility, minPrice, maxPrice, avgPrice, openPrice, closePrice, movePercent,
       CAST(row_number() OVER (PARTITION BY day ORDER BY abs(movePercent) DESC NULLS LAST, symbol) AS INT) AS rank
FROM m
"""

TOP_MOVERS_SQL = f"""
SELECT day, rank, symbol, openPrice, closePrice, movePercent FROM ({DAILY_REPORT_SQL}) WHERE rank <= 3
"""

BARS_ROLLUP_SQL = f"""
SELECT symbol, windowStart // 3600000 * 3600000 AS bucketStart, min(windowStart) AS windowStart,
       max(windowEnd) AS windowEnd, sum(avgPrice * tradeCount) / sum(tradeCount) AS avgPrice,
       min(minPrice) AS minPrice, max(maxPrice) AS maxPrice, sum(totalVolume) AS totalVolume,
       CAST(sum(tradeCount) AS BIGINT) AS tradeCount, count(*) AS barCount
FROM ({_CLEAN_BARS}) GROUP BY 1, 2
"""

BAR_GAPS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bar_archive),
g AS (
  SELECT symbol, windowStart, windowEnd,
         lead(windowStart) OVER (PARTITION BY symbol ORDER BY windowStart, windowEnd) - windowEnd AS gap,
         lead(windowStart) OVER (PARTITION BY symbol ORDER BY windowStart, windowEnd) AS nextStart
  FROM b
)
SELECT symbol, count(*) AS bars, max(gap) AS max_gap_ms,
       arg_max(windowEnd, (gap, -windowStart, -windowEnd)) FILTER (WHERE gap IS NOT NULL) AS gap_after,
       arg_max(nextStart, (gap, -windowStart, -windowEnd)) FILTER (WHERE gap IS NOT NULL) AS gap_until
FROM g GROUP BY symbol HAVING count(*) >= 2
"""


def bar_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct finite bar with its symbol's previous average and the percent change."""
    return changes.bar_price_change(_bar_archive(spark, data_dir))


def spike_alerts(spark: SparkSession, data_dir: str, threshold_pct: float = 2.0) -> DataFrame:
    """Bars whose average moved by at least the threshold from the symbol's previous bar."""
    return changes.spike_alerts(_bar_archive(spark, data_dir), threshold_pct)


def alert_episodes(spark: SparkSession, data_dir: str, threshold_pct: float = 2.0) -> DataFrame:
    """Runs of consecutive alerting bars per symbol, with their span and extremes."""
    return changes.alert_episodes(_bar_archive(spark, data_dir), threshold_pct)


def alerts_daily_counts(spark: SparkSession, data_dir: str, threshold_pct: float = 2.0) -> DataFrame:
    """Bars, alerts and the largest change per symbol and UTC day."""
    return changes.alerts_daily_counts(_bar_archive(spark, data_dir), threshold_pct)


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts per symbol at thresholds 0.5, 1, 2, 5 and 10 percent."""
    return changes.spike_threshold_sweep(_bar_archive(spark, data_dir))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's longest silence between bars and where it happened."""
    return changes.bar_gaps(_bar_archive(spark, data_dir))


def bars_rollup(spark: SparkSession, data_dir: str, window_seconds: int = 3600) -> DataFrame:
    """Accumulated 30-second bars merged into hourly bars."""
    return bars_ops.bars_rollup(_bar_archive(spark, data_dir), window_seconds)


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of bar averages per symbol and day."""
    return report.daily_volatility(_bar_archive(spark, data_dir))


def daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price range and trade-weighted average price per symbol and day."""
    return report.daily_price_stats(_bar_archive(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The three symbols with the largest open-to-close move of each day."""
    return report.top_movers(_bar_archive(spark, data_dir), n)


def bar_archive_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bars breaking a bar invariant; passing bars are written to a clean table."""
    from tickbars.plans import jobs

    return jobs.validate_bar_archive(spark, _bar_archive(spark, data_dir))


def bar_archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bars, written back partitioned by day."""
    from tickbars.plans import jobs

    return jobs.dedup_bar_archive(spark, _bar_archive(spark, data_dir))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

BASKET_DAILY_REPORT_SQL = DAILY_REPORT_SQL.replace(
    "FROM bar_archive WHERE isfinite(avgPrice)",
    "FROM bar_archive WHERE isfinite(avgPrice) AND symbol IN "
    "(SELECT symbol FROM watch_baskets WHERE basket = 'core')",
)

DAILY_REPORT_FROM_TRADES_SQL = f"""
WITH b AS (
  SELECT *, CAST(to_timestamp(floor(windowStart / 1000)) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM ({WINDOW_BARS_SQL})
), d AS (
  SELECT day, symbol, stddev_samp(avgPrice) AS volatility, min(minPrice) AS minPrice,
         max(maxPrice) AS maxPrice, sum(avgPrice * tradeCount) / sum(tradeCount) AS avgPrice,
         arg_min(avgPrice, bucketStart) AS openPrice, arg_max(avgPrice, bucketStart) AS closePrice
  FROM b GROUP BY 1, 2
), m AS (
  SELECT *, CASE WHEN openPrice = 0 THEN NULL ELSE (closePrice - openPrice) / openPrice * 100 END AS movePercent
  FROM d
)
SELECT day, symbol, volatility, minPrice, maxPrice, avgPrice, openPrice, closePrice, movePercent,
       CAST(row_number() OVER (PARTITION BY day ORDER BY abs(movePercent) DESC NULLS LAST, symbol) AS INT) AS rank
FROM m
"""


def daily_report_job(spark: SparkSession, data_dir: str, start_day=None, end_day=None) -> DataFrame:
    """Daily report of the accumulated bars of a day range, written as CSV and read back."""
    from tickbars.plans import jobs
    from tickbars.sources.tables import table_path

    return jobs.daily_report_job(spark, table_path(data_dir, "bar_archive"), None, start_day, end_day)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report over all days exported as CSV files, read back with the report's types."""
    from tickbars.plans import jobs

    return jobs.export_report(spark, report.daily_report(_bar_archive(spark, data_dir)))


def basket_daily_report(spark: SparkSession, data_dir: str, basket: str = "core") -> DataFrame:
    """The daily report of the bars of one watch basket's symbols, ranked within the basket."""
    members = trades.basket_members(read_table(spark, data_dir, "watch_baskets"), basket)
    return report.daily_report(trades.filter_symbols(_bar_archive(spark, data_dir), members))


def daily_report_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report computed from the trade archive through 30-second event-time bars."""
    from tickbars.functions.timecols import utc_date

    bars = bars_ops.window_bars(_trade_archive(spark, data_dir), 30, "timestamp")
    return report.report_from_bars(bars.withColumn("day", utc_date("windowStart")), ["bucketStart"])


# ---------------------------------------------------------------------------
# Backfill and incremental alerting
# ---------------------------------------------------------------------------

TRADE_BACKFILL_SQL = f"""
WITH c AS (
  SELECT *, lag(avgPrice) OVER (PARTITION BY symbol ORDER BY bucketStart) AS prevAvgPrice
  FROM ({WINDOW_BARS_SQL})
)
SELECT symbol, bucketStart, windowStart, prevAvgPrice, avgPrice AS currAvgPrice,
       abs((avgPrice - prevAvgPrice) / prevAvgPrice * 100.0) AS changePercent
FROM c WHERE prevAvgPrice <> 0 AND abs((avgPrice - prevAvgPrice) / prevAvgPrice * 100.0) >= 2.0
"""


def trade_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars and spike alerts recomputed from the trade archive; both tables written, alerts returned."""
    from tickbars.plans import jobs

    return jobs.trade_backfill_job(spark, _trade_archive(spark, data_dir))


def incremental_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike alerts computed one day at a time with per-symbol state carried between runs."""
    from tickbars.plans import jobs

    return jobs.incremental_daily_alerts(spark, _bar_archive(spark, data_dir))


# ---------------------------------------------------------------------------
# Archive health
# ---------------------------------------------------------------------------

CLOCK_BUCKET_DRIFT_SQL = f"""
SELECT symbol, CAST(to_timestamp(floor("timestamp" / 1000)) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS trades,
       count(*) FILTER (WHERE arrival_time // 30000 <> "timestamp" // 30000) AS moved,
       count(*) FILTER (WHERE arrival_time // 30000 < "timestamp" // 30000) AS moved_back,
       max(abs(arrival_time // 30000 - "timestamp" // 30000)) AS max_shift
FROM ({_USABLE_TRADES}) GROUP BY 1, 2
"""

LATE_TRADES_SQL = f"""
SELECT symbol, to_timestamp(arrival_time // 3600000 * 3600) AS hour, count(*) AS trades,
       count(*) FILTER (WHERE arrival_time - "timestamp" > 10000) AS late,
       max(arrival_time - "timestamp") FILTER (WHERE arrival_time - "timestamp" > 10000) AS max_lag_ms,
       count(*) FILTER (WHERE arrival_time - "timestamp" > 10000
                         AND arrival_time - ("timestamp" // 30000 * 30000 + 30000) > 10000) AS late_before_window
FROM ({_DISTINCT_TRADES}) GROUP BY 1, 2 HAVING late > 0
"""

LANDING_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic_partition, topic_offset FROM trade_archive),
p AS (SELECT *, lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS prev FROM o)
SELECT topic_partition, prev + 1 AS gap_start, topic_offset - 1 AS gap_end, topic_offset - prev - 1 AS missing
FROM p WHERE topic_offset - prev > 1
"""

TRADE_REJECTS_SQL = f"""
SELECT topic_partition, topic_offset, symbol,
       list_filter([CASE WHEN NOT isfinite(price) THEN 'price_not_finite' END,
                    CASE WHEN NOT isfinite(volume) THEN 'volume_not_finite' END,
                    CASE WHEN isfinite(volume) AND volume < 0 THEN 'volume_negative' END], lambda x: x IS NOT NULL) AS reasons
FROM ({_DISTINCT_TRADES})
WHERE NOT isfinite(price) OR NOT isfinite(volume) OR volume < 0
"""

SYMBOL_BASKET_SQL = f"""
SELECT symbol, price, volume, "timestamp", arrival_time, topic_partition, topic_offset
FROM ({_DISTINCT_TRADES}) WHERE symbol IN (SELECT symbol FROM watch_baskets WHERE basket = 'core')
"""

BAR_ARCHIVE_DEDUP_SQL = "SELECT DISTINCT * FROM bar_archive"

ALERT_EPISODES_SQL = f"""
WITH c AS ({BAR_PRICE_CHANGE_SQL.replace("SELECT symbol, windowStart, windowEnd, avgPrice, minPrice, maxPrice, totalVolume, tradeCount, prevAvgPrice,", "SELECT *,", 1)}),
a AS (
  SELECT *, coalesce(changePercent >= 2.0, false) AS alert FROM c
), r AS (
  SELECT *, sum(CASE WHEN alert THEN 0 ELSE 1 END) OVER (PARTITION BY symbol
      ORDER BY windowStart, windowEnd, avgPrice, minPrice, maxPrice, totalVolume, tradeCount
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM a
)
SELECT symbol, min(windowStart) AS first_windowStart, max(windowStart) AS last_windowStart,
       count(*) AS alerts, max(changePercent) AS max_change_percent,
       arg_min(prevAvgPrice, (windowStart, windowEnd, avgPrice, minPrice, maxPrice, totalVolume, tradeCount)) AS start_avg,
       arg_max(avgPrice, (windowStart, windowEnd, avgPrice, minPrice, maxPrice, totalVolume, tradeCount)) AS end_avg
FROM r WHERE alert GROUP BY symbol, run
"""


def clock_bucket_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose arrival-clock window differs from their exchange-clock window, per symbol and day."""
    from tickbars.operators import archive

    return archive.clock_bucket_drift(_trade_archive(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str, delay_ms: int = 10_000) -> DataFrame:
    """How late trades reach the log per symbol and hour, to choose a watermark delay."""
    from tickbars.operators import archive

    return archive.late_trades(_trade_archive(spark, data_dir), delay_ms)


def landing_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges of each log partition that the trade archive lacks."""
    from tickbars.operators import archive

    return archive.landing_offset_gaps(_trade_archive(spark, data_dir))


# ---------------------------------------------------------------------------
# Sketches
# ---------------------------------------------------------------------------


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and the estimated number of distinct symbols per hour of arrival."""
    from tickbars.operators import sketches

    return sketches.approx_distinct_symbols(_trade_archive(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of price per symbol and day."""
    from tickbars.operators import sketches

    return sketches.approx_price_quantiles(_trade_archive(spark, data_dir))


def heavy_hitter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbols carrying the most trades each day, from bounded-memory frequency summaries."""
    from tickbars.operators import sketches

    return sketches.heavy_hitter_symbols(_trade_archive(spark, data_dir))


# ---------------------------------------------------------------------------
# The framed trades log
# ---------------------------------------------------------------------------


def _records(spark, data_dir):
    return read_table(spark, data_dir, "topic_records")


def _registry(spark, data_dir):
    return read_table(spark, data_dir, "schema_registry")


def _trade_writers(spark, data_dir):
    from tickbars.operators.topics import writer_schemas
    from tickbars.sources.tables import schema_ids

    return writer_schemas(schema_ids(_registry(spark, data_dir), "trades-value"))


def trades_decode_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records read under their writer schema into the version-2 reader schema."""
    from tickbars.operators import topics

    return topics.decode_versions(_records(spark, data_dir), _trade_writers(spark, data_dir))


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records that cannot become valid trades, with the first failed check."""
    from tickbars.operators import topics

    decoded = topics.decoded_trades(_records(spark, data_dir), _trade_writers(spark, data_dir))
    return topics.decode_rejects(decoded)


def trade_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the framed trades log as a typed table partitioned by day, with a quarantine."""
    from tickbars.plans import jobs

    return jobs.land_trades(spark, _records(spark, data_dir), _registry(spark, data_dir))


def schema_version_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records per day by the writer schema id in their header."""
    from tickbars.operators import topics

    return topics.schema_version_mix(_records(spark, data_dir))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the log spreads over its partitions and which key dominates each."""
    from tickbars.operators import topics

    return topics.partition_load(_records(spark, data_dir))


def topic_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries: records repeating an earlier record's key and value in a partition."""
    from tickbars.operators import topics

    return topics.retry_duplicates(_records(spark, data_dir))


def _published(framed: DataFrame, topic: str) -> DataFrame:
    """Store framed rows, publish them from there to a log folder, and return them as stored."""
    from tickbars.session import run_dir
    from tickbars.sources.topics import write_topic

    spark, base = framed.sparkSession, run_dir(framed.sparkSession, f"{topic}_encode")
    framed.write.parquet(f"{base}/framed")
    stored = spark.read.parquet(f"{base}/framed")
    write_topic(stored.select(*[c for c in ("key", "value") if c in stored.columns]), f"{base}/log", topic)
    return stored


def trades_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct archived trades framed for the trades log and published to a log folder."""
    from tickbars.operators import topics
    from tickbars.sources.tables import schema_id

    registry = _registry(spark, data_dir)
    ids = schema_id(registry, "trades-key"), schema_id(registry, "trades-value")
    framed = topics.encode_trades(trades.dedup_trades(_trade_archive(spark, data_dir)), *ids)
    return _published(framed.select("topic_partition", "topic_offset", "key", "value"), "trades")


def bars_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accumulated bars framed for the price_aggregates log and published unkeyed."""
    from tickbars.operators import topics
    from tickbars.sources.tables import schema_id

    value_id = schema_id(_registry(spark, data_dir), "price_aggregates-value")
    framed = topics.encode_bars(bars_ops.bar_archive_dedup(_bar_archive(spark, data_dir)), value_id)
    return _published(framed.select("symbol", "windowStart", "windowEnd", "day", "value"), "price_aggregates")


def alerts_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike alerts of the accumulated bars framed for the alerts log and published unkeyed."""
    from tickbars.operators import topics
    from tickbars.sources.tables import schema_id

    value_id = schema_id(_registry(spark, data_dir), "alerts-value")
    framed = topics.encode_alerts(changes.spike_alerts(_bar_archive(spark, data_dir)), value_id)
    return _published(framed.select("symbol", "windowStart", "value"), "alerts")


# ---------------------------------------------------------------------------
# Raw feed messages
# ---------------------------------------------------------------------------


def _frames(spark, data_dir):
    return read_table(spark, data_dir, "feed_frames")


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages turned into trades published to the trades log, with a quarantine."""
    from tickbars.plans import jobs

    return jobs.ingest_feed(spark, _frames(spark, data_dir), _registry(spark, data_dir))


# ---------------------------------------------------------------------------
# Streaming jobs over whole tables read as streams
# ---------------------------------------------------------------------------


def _path(data_dir, name):
    from tickbars.sources.tables import table_path

    return table_path(data_dir, name)


def trades_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived trades log read as a stream from the earliest record, keys dropped."""
    from tickbars.session import run_dir
    from tickbars.streaming.topics import RAW_RECORDS, start_raw_records

    base = run_dir(spark, "trades_stream_source")
    start_raw_records(spark, _path(data_dir, "topic_records"), f"{base}/out", f"{base}/cp").awaitTermination()
    return spark.read.schema(RAW_RECORDS).parquet(f"{base}/out")


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-second arrival-clock bars emitted by a stream over the trade archive as windows close."""
    from tickbars.session import run_dir
    from tickbars.streaming import bars as sbars

    base = run_dir(spark, "stream_bars")
    sbars.run_to_end(sbars.start_bars(spark, _path(data_dir, "trade_archive"), f"{base}/bars", f"{base}/cp"))
    return sbars.read_bars_table(spark, f"{base}/bars")


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spike alerts of the bar archive read as a stream, with per-symbol state."""
    from tickbars.schemas import BAR_ARCHIVE
    from tickbars.session import run_dir
    from tickbars.streaming.alerts import read_alerts, start_spike_alerts

    base = run_dir(spark, "stream_spike_alerts")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BAR_ARCHIVE.fields)
    start_spike_alerts(spark, _path(data_dir, "bar_archive"), f"{base}/alerts", f"{base}/cp", ddl).awaitTermination()
    return read_alerts(spark, f"{base}/alerts")


def stream_decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades log landed continuously: decoded trades by day, failures quarantined."""
    from tickbars.plans.jobs import LANDED_TRADES
    from tickbars.session import run_dir
    from tickbars.streaming.topics import start_landing

    base = run_dir(spark, "stream_decode_topic")
    writers = _trade_writers(spark, data_dir)
    start_landing(
        spark, _path(data_dir, "topic_records"), writers, f"{base}/trades", f"{base}/rejects", f"{base}/cp"
    ).awaitTermination()
    return spark.read.schema(LANDED_TRADES).parquet(f"{base}/trades")


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages ingested continuously into the trades log, each frame once."""
    from tickbars.plans.jobs import FEED_TRADES
    from tickbars.session import run_dir
    from tickbars.sources.tables import schema_id
    from tickbars.streaming.topics import start_feed_ingest

    base = run_dir(spark, "stream_feed_ingest")
    registry = _registry(spark, data_dir)
    key_id, value_id = schema_id(registry, "trades-key"), schema_id(registry, "trades-value")
    start_feed_ingest(spark, _path(data_dir, "feed_frames"), key_id, value_id, f"{base}/out", f"{base}/cp").awaitTermination()
    return spark.read.schema(FEED_TRADES).parquet(f"{base}/out/trades").drop("batch")


def _live_job(spark: SparkSession, data_dir: str, base: str, **options):
    from tickbars.sources.tables import schema_id
    from tickbars.streaming.topics import start_trade_stream

    registry = _registry(spark, data_dir)
    ids = [schema_id(registry, f"{log}-value") for log in ("price_aggregates", "alerts")]
    return start_trade_stream(spark, _path(data_dir, "topic_records"), _trade_writers(spark, data_dir), *ids, base, **options)


def trade_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job: log stream to arrival-clock bars and 2% spike alerts, all checkpointed."""
    from tickbars.session import run_dir
    from tickbars.streaming.alerts import KEYED_ALERTS, read_alerts

    base = run_dir(spark, "trade_stream_job")
    for query in _live_job(spark, data_dir, base):
        query.awaitTermination()
    return read_alerts(spark, f"{base}/alerts", KEYED_ALERTS)


def live_bars(spark: SparkSession, out: str) -> DataFrame:
    """The bars of a live job under ``out``, with ``changePercent`` of those that alert."""
    from tickbars.streaming.alerts import KEYED_ALERTS, read_alerts
    from tickbars.streaming.bars import BARS

    alerts = read_alerts(spark, f"{out}/alerts", KEYED_ALERTS).select("symbol", "bucketStart", "changePercent")
    return spark.read.schema(BARS).parquet(f"{out}/bars").drop("batch").join(alerts, ["symbol", "bucketStart"], "left")


def live_trade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All bars of the live job with the change of those that alert, after the feed fell silent.

    The job runs until its own clock has closed the last windows.
    """
    from tickbars.session import run_dir

    base = run_dir(spark, "live_trade_job")
    _live_job(spark, data_dir, base, available_now=False, trigger_seconds=2).stop_when_quiet()
    return live_bars(spark, base)


# ---------------------------------------------------------------------------
# Questions of the market desk
# ---------------------------------------------------------------------------

ALERT_OUTCOMES_SQL = """
WITH b AS (
  SELECT *, row_number() OVER w AS n, lag(avgPrice) OVER w AS prev
  FROM (SELECT DISTINCT * FROM bar_archive WHERE isfinite(avgPrice))
  WINDOW w AS (PARTITION BY symbol ORDER BY windowStart, windowEnd, avgPrice, minPrice, maxPrice, totalVolume, tradeCount)
),
a AS (SELECT * FROM b WHERE prev <> 0 AND abs((avgPrice - prev) / prev * 100.0) >= 2.0),
j AS (
  SELECT a.symbol, a.n, a.windowStart, a.prev, a.avgPrice, arg_max(l.avgPrice, l.n) AS later
  FROM a LEFT JOIN b l ON l.symbol = a.symbol AND l.n > a.n AND l.windowStart <= a.windowStart + 900000
  GROUP BY ALL
)
SELECT symbol, windowStart, prev AS prevAvgPrice, avgPrice AS currAvgPrice, later AS laterAvgPrice,
       (avgPrice - later) / (avgPrice - prev) * 100.0 AS undonePercent
FROM j
"""


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each spike alert's move was undone within 15 minutes."""
    return changes.alert_outcomes(_bar_archive(spark, data_dir))


SYMBOL_TICKER_24H_SQL = """
WITH t AS (
  SELECT DISTINCT ON (topic_partition, topic_offset) * FROM trade_archive WHERE isfinite(price) AND isfinite(volume)
),
s AS (SELECT max("timestamp") - 86400000 AS since FROM t),
g AS (
  SELECT symbol,
    last(price ORDER BY "timestamp", topic_partition, topic_offset) AS lastPrice, max("timestamp") AS lastTime,
    last(price ORDER BY "timestamp", topic_partition, topic_offset) FILTER ("timestamp" <= since) AS openPrice,
    min(price) FILTER ("timestamp" > since) AS low, max(price) FILTER ("timestamp" > since) AS high,
    coalesce(sum(volume) FILTER ("timestamp" > since), 0) AS volume, count(*) FILTER ("timestamp" > since) AS trades,
    sum(price * volume) FILTER ("timestamp" > since) AS value
  FROM t, s GROUP BY symbol
)
SELECT symbol, lastPrice, lastTime, openPrice, (lastPrice - openPrice) / nullif(openPrice, 0) * 100 AS changePercent,
       low, high, volume, trades, value / nullif(volume, 0) AS vwap
FROM g
"""


def symbol_ticker_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market board: last price, 24-hour change, range, volume and volume-weighted price."""
    return trades.symbol_ticker(_trade_archive(spark, data_dir))


BASKET_AUDIT_SQL = """
WITH t AS (
  SELECT symbol AS other, count(*) AS n, translate(trim(symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
  FROM (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM trade_archive) GROUP BY symbol
),
m AS (
  SELECT basket, symbol, count(*) AS listed, translate(trim(symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS spelling
  FROM watch_baskets GROUP BY basket, symbol
)
SELECT basket, symbol, listed, CAST(coalesce(sum(n) FILTER (other = symbol), 0) AS BIGINT) AS trades,
       coalesce(list(other ORDER BY other) FILTER (other <> symbol), []) AS similar
FROM m LEFT JOIN t USING (spelling) GROUP BY basket, symbol, listed
"""


def basket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-basket members with their trades, and traded symbols they may have been meant to name."""
    return trades.basket_audit(read_table(spark, data_dir, "watch_baskets"), _trade_archive(spark, data_dir))


_MARKED_TRADES_SQL = """
  SELECT t.*, price > 10 * m OR price < m / 10 AS misprint
  FROM (
    SELECT *, median(price) OVER (PARTITION BY symbol, floor("timestamp" / 86400000)) AS m
    FROM (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM trade_archive WHERE isfinite(price) AND isfinite(volume) AND volume >= 0)
  ) t
"""
_ALERTS_OF_SQL = """
  SELECT * FROM (
    SELECT *, abs((currAvgPrice - prevAvgPrice) / nullif(prevAvgPrice, 0) * 100.0) AS changePercent FROM (
      SELECT symbol, bucketStart, currAvgPrice, lag(currAvgPrice) OVER (PARTITION BY symbol ORDER BY bucketStart) AS prevAvgPrice
      FROM (SELECT symbol, CAST(floor("timestamp" / 30000) * 30000 AS BIGINT) AS bucketStart, avg(price) AS currAvgPrice FROM {trades} GROUP BY ALL)
    )
  ) WHERE changePercent >= 2.0
"""
MISPRINT_ALERTS_SQL = f"""
WITH t AS ({_MARKED_TRADES_SQL}), clean AS (SELECT * FROM t WHERE NOT misprint),
a AS ({_ALERTS_OF_SQL.format(trades="t")}), b AS ({_ALERTS_OF_SQL.format(trades="clean")})
SELECT symbol, bucketStart, 'false' AS status, prevAvgPrice, currAvgPrice, changePercent FROM a ANTI JOIN b USING (symbol, bucketStart)
UNION ALL
SELECT symbol, bucketStart, 'hidden', prevAvgPrice, currAvgPrice, changePercent FROM b ANTI JOIN a USING (symbol, bucketStart)
"""


def misprint_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that misprinted prices cause or hide; bars are rebuilt without misprints."""
    from tickbars.plans import jobs

    return jobs.misprint_alerts(spark, _trade_archive(spark, data_dir))


def published_bars_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accumulated bars published to their log, read back from it and reported by day, as CSV."""
    from tickbars.operators import topics
    from tickbars.plans import jobs
    from tickbars.session import run_dir
    from tickbars.sources.tables import schema_id
    from tickbars.sources.topics import write_topic

    log, registry = run_dir(spark, "price_aggregates_log"), _registry(spark, data_dir)
    framed = topics.encode_bars(bars_ops.bar_archive_dedup(_bar_archive(spark, data_dir)), schema_id(registry, "price_aggregates-value"))
    write_topic(framed.select("value"), log, "price_aggregates")
    return jobs.export_report(spark, jobs.report_published_bars(spark, log, registry))


PRICE_CANDLES_SQL = """
WITH c AS (
  SELECT symbol, "timestamp" // 300000 * 300000 AS candleStart,
    first(price ORDER BY "timestamp", topic_partition, topic_offset) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY "timestamp", topic_partition, topic_offset) AS close, sum(volume) AS volume, count(*) AS trades,
    min("timestamp") AS first_trade, max("timestamp") AS last_trade
  FROM (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM trade_archive WHERE isfinite(price) AND isfinite(volume))
  GROUP BY 1, 2
),
n AS (
  SELECT *, lead(candleStart) OVER w AS next_start, lead(first_trade) OVER w AS next_trade
  FROM c WINDOW w AS (PARTITION BY symbol ORDER BY candleStart)
)
SELECT symbol, candleStart, open, high, low, close, volume, trades FROM c
UNION ALL
SELECT symbol, unnest(range(candleStart + 300000, next_start, 300000)), close, close, close, close, 0, 0
FROM n WHERE next_trade - last_trade <= 86400000
"""


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute candles of every symbol, without holes."""
    from tickbars.operators import candles

    return candles.price_candles(_trade_archive(spark, data_dir))


BASKET_INDEX_SQL = """
WITH h AS (
  SELECT symbol, windowStart // 3600000 * 3600000 AS bucketStart, sum(avgPrice * tradeCount) / sum(tradeCount) AS price
  FROM (SELECT DISTINCT * FROM bar_archive WHERE isfinite(avgPrice)) GROUP BY 1, 2 HAVING price > 0
),
f AS (SELECT symbol, arg_min(price, bucketStart) AS first_price FROM h GROUP BY 1),
m AS (SELECT DISTINCT basket, symbol, first_price FROM watch_baskets JOIN f USING (symbol)),
t AS (SELECT basket, bucketStart, count(*) AS priced FROM m JOIN h USING (symbol) GROUP BY 1, 2),
g AS (SELECT t.*, m.symbol, m.first_price FROM t JOIN m USING (basket))
SELECT g.basket, g.bucketStart, g.priced, avg(coalesce(100 * h.price / g.first_price, 100)) AS indexValue
FROM g ASOF LEFT JOIN h ON g.symbol = h.symbol AND g.bucketStart >= h.bucketStart
GROUP BY ALL
"""


def basket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """What 100, split equally over a watch basket's symbols, is worth hour by hour."""
    from tickbars.operators import candles

    return candles.basket_index(_bar_archive(spark, data_dir), read_table(spark, data_dir, "watch_baskets"))


def feed_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain once: feed messages to logged trades, bars, alerts and the daily report."""
    from tickbars.plans import whole_run

    return whole_run.feed_to_report(spark, _frames(spark, data_dir), _registry(spark, data_dir))


REPORT_RESTATEMENTS_SQL = """
WITH t AS (
  SELECT *, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, CAST(make_timestamp(arrival_time * 1000) AS DATE) AS arrived
  FROM (SELECT DISTINCT ON (topic_partition, topic_offset) * FROM trade_archive)
  WHERE isfinite(price) AND isfinite(volume) AND volume >= 0
),
k AS (
  SELECT runDay, t.* FROM t JOIN (SELECT DISTINCT arrived AS runDay FROM t) ON arrived <= runDay AND day < runDay
  WHERE (runDay, day, symbol) IN (SELECT (arrived, day, symbol) FROM t)
),
b AS (
  SELECT runDay, day, symbol, "timestamp" // 30000 AS w, avg(price) AS a, count(*) AS n, min(price) AS lo, max(price) AS hi,
         count(*) FILTER (arrived = runDay) AS late, sum(price) FILTER (arrived < runDay) AS had, count(*) FILTER (arrived < runDay) AS had_n
  FROM k GROUP BY 1, 2, 3, 4
)
SELECT runDay, day, symbol, CAST(sum(late) AS BIGINT) AS lateTrades, stddev_samp(a) AS volatility, min(lo) AS minPrice,
       max(hi) AS maxPrice, sum(a * n) / sum(n) AS avgPrice, arg_min(a, w) AS openPrice, arg_max(a, w) AS closePrice,
       (arg_max(a, w) - arg_min(a, w)) / nullif(arg_min(a, w), 0) * 100 AS movePercent, sum(had) / nullif(sum(had_n), 0) AS oldAvgPrice
FROM b GROUP BY 1, 2, 3
"""


def report_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report run night by night on what had arrived; every row that late trades changed."""
    from tickbars.plans import restatement

    return restatement.restate_reports(spark, _trade_archive(spark, data_dir))


# ---------------------------------------------------------------------------
# Models of bar behaviour
# ---------------------------------------------------------------------------


def price_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars scored by how unusual their return is for the symbol, beside the fixed 2% rule."""
    from tickbars.operators import models

    return models.price_anomaly_scores(_bar_archive(spark, data_dir))


def spike_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression forecasts of next-bar alerts on the held-out last day, with its AUC."""
    from tickbars.operators import models

    return models.spike_forecast(_bar_archive(spark, data_dir))


def symbol_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols clustered by the co-movement of their hourly returns."""
    from tickbars.operators import models

    return models.return_clusters(_bar_archive(spark, data_dir))


BAR_ARCHIVE_VALIDATE_SQL = """
WITH b AS (SELECT DISTINCT * FROM bar_archive),
c AS (
  SELECT *,
    isfinite(avgPrice) AND isfinite(minPrice) AND isfinite(maxPrice) AS prices_finite,
    1e-9 * greatest(abs(avgPrice), abs(minPrice), abs(maxPrice)) AS tol
  FROM b
)
SELECT symbol, windowStart, windowEnd, day, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN NOT (prices_finite AND isfinite(totalVolume)) THEN 'non_finite' END,
      CASE WHEN tradeCount < 1 THEN 'count' END,
      CASE WHEN windowStart > windowEnd THEN 'order' END,
      CASE WHEN prices_finite AND (minPrice - avgPrice > tol OR avgPrice - maxPrice > tol) THEN 'range' END,
      CASE WHEN tradeCount = 1 AND NOT (minPrice = avgPrice AND avgPrice = maxPrice) THEN 'single' END,
      CASE WHEN day <> CAST(to_timestamp(floor(windowStart / 1000)) AT TIME ZONE 'UTC' AS DATE) THEN 'day' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM c
) WHERE len(reasons) > 0
"""
