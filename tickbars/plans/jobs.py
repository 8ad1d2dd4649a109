"""Batch jobs that persist their results.

Each job writes to a folder it is given, or to a fresh folder under the
session's shared checkpoint folder, and returns what it wrote read back, so
downstream work starts from the stored table rather than from lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions.timecols import utc_date
from tickbars.operators.bars import BAR_OUT, bar_archive_dedup, bar_violations, late_corrections
from tickbars.operators.trades import dedup_trades
from tickbars.schemas import BAR_ARCHIVE_COLUMNS, TRADE_ARCHIVE_COLUMNS
from tickbars.session import run_dir

_ALERTS_BY_DAY = (
    "symbol string, windowStart bigint, prevAvgPrice double, currAvgPrice double, changePercent double, day date"
)
_BACKFILL_ALERTS = (
    "symbol string, bucketStart bigint, windowStart bigint, prevAvgPrice double, currAvgPrice double, "
    "changePercent double, day date"
)


def dedup_trade_archive(spark: SparkSession, trades: DataFrame, out: str | None = None) -> DataFrame:
    """Write one row per landed trade, partitioned by UTC day of the trade time."""
    out = out or run_dir(spark, "trade_archive_dedup")
    dedup_trades(trades).withColumn("day", utc_date("timestamp")).write.partitionBy("day").parquet(out)
    return spark.read.parquet(out).select(*TRADE_ARCHIVE_COLUMNS)


def dedup_bar_archive(spark: SparkSession, bars: DataFrame, out: str | None = None) -> DataFrame:
    """Write the distinct bars back partitioned by day."""
    out = out or run_dir(spark, "bar_archive_dedup")
    bar_archive_dedup(bars).write.partitionBy("day").parquet(out)
    return spark.read.parquet(out).select(*BAR_ARCHIVE_COLUMNS)


def validate_bar_archive(spark: SparkSession, bars: DataFrame, clean_out: str | None = None) -> DataFrame:
    """Write the distinct bars that pass every invariant to a clean table; return the failures."""
    clean_out = clean_out or run_dir(spark, "bars_clean")
    checked = bar_violations(bars)
    checked.where(F.size("reasons") == 0).select(*BAR_ARCHIVE_COLUMNS).write.partitionBy("day").parquet(clean_out)
    return checked.where(F.size("reasons") > 0).select("symbol", "windowStart", "windowEnd", "day", "reasons")


# ---------------------------------------------------------------------------
# Daily report
# ---------------------------------------------------------------------------


def daily_report_job(
    spark: SparkSession,
    bars_path: str,
    out: str | None = None,
    start_day=None,
    end_day=None,
) -> DataFrame:
    """Report the bars of ``[start_day, end_day]`` and write it as CSV.

    Only the requested ``day`` partitions of the bars table are read.
    Returns the report read back from the written files.
    """
    from tickbars.operators.report import daily_report
    from tickbars.sources.reports import read_report, write_report
    from tickbars.sources.tables import read_bars

    out = out or run_dir(spark, "daily_report")
    write_report(daily_report(read_bars(spark, bars_path, start_day, end_day)), out)
    return read_report(spark, out)


def export_report(spark: SparkSession, report: DataFrame, out: str | None = None) -> DataFrame:
    """Write report rows as CSV files and return them read back."""
    from tickbars.sources.reports import read_report, write_report

    out = out or run_dir(spark, "report_export")
    write_report(report, out)
    return read_report(spark, out)


# ---------------------------------------------------------------------------
# Backfill of bars and alerts from the trade archive
# ---------------------------------------------------------------------------


def trade_backfill_job(
    spark: SparkSession,
    trades: DataFrame,
    bars_out: str | None = None,
    alerts_out: str | None = None,
    window_seconds: int = 30,
    threshold_pct: float = 2.0,
    clock: str = "timestamp",
    start_day=None,
    end_day=None,
) -> DataFrame:
    """Recompute bars and spike alerts of the archive and write both tables.

    Bars and alerts are written partitioned by the UTC day of
    ``bucketStart`` with dynamic partition overwrite, so rerunning days
    replaces their rows and never duplicates them.  With a day range only
    the range's days are rebuilt; alerts are computed from the stored bars
    table, so the first day of a range compares with the stored bars of
    earlier days.  Returns the alerts.
    """
    from tickbars.functions.timecols import day_bounds_ms
    from tickbars.operators.bars import window_bars
    from tickbars.operators.changes import is_alert, with_changes
    from tickbars.sources.tables import _as_date

    bars_out = bars_out or run_dir(spark, "backfill_bars")
    alerts_out = alerts_out or run_dir(spark, "backfill_alerts")
    start, end = _as_date(start_day), _as_date(end_day)
    if start is not None:
        trades = trades.where(F.col(clock) >= F.lit(day_bounds_ms(start)[0]))
    if end is not None:
        # a window that starts on the last day may end on the next one
        trades = trades.where(F.col(clock) < F.lit(day_bounds_ms(end)[1] + window_seconds * 1000))
    bars = window_bars(trades, window_seconds, clock).withColumn("day", utc_date("bucketStart"))
    if start is not None:
        bars = bars.where(F.col("day") >= F.lit(start))
    if end is not None:
        bars = bars.where(F.col("day") <= F.lit(end))
    days = _days(start, end)
    _overwrite_days(bars, bars_out, days)
    # alerts come from the stored bars: no second pass over the trades, and a
    # rerun of some days finds its previous bars among the days kept
    stored = spark.read.parquet(bars_out).select("symbol", "bucketStart", "windowStart", "avgPrice", "day")
    rebuilt = F.lit(True)
    if days is not None:
        # a symbol's first bar after the range is compared with a bar that may have changed
        after = stored.where(F.col("day") > F.lit(max(days))).groupBy("symbol").agg(F.min("day").alias("day"))
        days = sorted({*days, *(r.day for r in after.select("day").distinct().collect())})
        rebuilt = F.col("day").isin(days)
        # of all other days, only a symbol's last bar can be a previous one
        last = F.max_by(F.struct("bucketStart", "windowStart", "avgPrice"), "bucketStart").alias("last")
        earlier = stored.where(~rebuilt & (F.col("day") < F.lit(max(days)))).groupBy("symbol", "day").agg(last)
        stored = stored.where(rebuilt).unionByName(earlier.select("symbol", "last.*", "day"))
    alerts = with_changes(stored, ["bucketStart"]).where(is_alert(threshold_pct) & rebuilt).select(
        "symbol",
        "bucketStart",
        "windowStart",
        "prevAvgPrice",
        F.col("avgPrice").alias("currAvgPrice"),
        "changePercent",
        "day",
    )
    _overwrite_days(alerts, alerts_out, days)
    return spark.read.schema(_BACKFILL_ALERTS).parquet(alerts_out).drop("day")


def _days(start: dt.date | None, end: dt.date | None) -> list[dt.date] | None:
    """All days of a closed range; None for an open one, which a rerun replaces whole."""
    if start is None or end is None:
        return None
    return [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]


def _overwrite_days(df: DataFrame, path: str, days: list[dt.date] | None) -> None:
    """Write ``df`` partitioned by day, replacing ``days``, or all days when None.

    Days are emptied first, since Spark leaves alone what no new row falls in.
    A run that stops halfway is mended by running it again.
    """
    from tickbars.sources.tables import exists

    if days is None:
        df.write.mode("overwrite").partitionBy("day").parquet(path)
        return
    nothing = df.sparkSession.createDataFrame([], df.drop("day").schema)
    for day in days:
        if exists(df.sparkSession, f"{path}/day={day}"):
            nothing.write.mode("overwrite").parquet(f"{path}/day={day}")
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def correct_bars(spark: SparkSession, bars_path: str, late: DataFrame, trades: DataFrame) -> DataFrame:
    """Add late trades to a table of published bars, stored by UTC day of ``bucketStart``; return the bars that change.

    Only days with a changed bar are read and written again.  A second run
    finds nothing to correct.
    """
    work, key = run_dir(spark, "bar_corrections"), ["symbol", "bucketStart"]
    published = spark.read.parquet(bars_path)
    found = late_corrections(published, late, trades).withColumn("day", utc_date("bucketStart"))
    found.write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    days = [r.day for r in changes.select("day").distinct().collect()]
    if days:
        same = published.where(F.col("day").isin(days)).join(changes, key, "left_anti")
        columns = [*BAR_OUT, "day"]
        # a table cannot be read while it is replaced
        same.select(*columns).unionByName(changes.select(*columns)).write.parquet(f"{work}/days")
        _overwrite_days(spark.read.parquet(f"{work}/days"), bars_path, days)
    return changes.drop("day")


def misprint_alerts(spark: SparkSession, trades: DataFrame, out: str | None = None, threshold_pct: float = 2.0) -> DataFrame:
    """Alerts that exist only because of misprinted prices (``false``), and those that misprints hide (``hidden``).

    Under ``out``: ``misprints`` names each misprinted trade by its place in the
    log, ``bars`` holds the bars made without them.
    """
    from tickbars.operators.bars import window_bars
    from tickbars.operators.changes import is_alert, with_changes
    from tickbars.operators.trades import TRADE_KEY, with_misprints

    out = out or run_dir(spark, "misprints")
    with_misprints(trades).write.parquet(f"{out}/trades")
    marked = spark.read.parquet(f"{out}/trades")
    marked.where("misprint").select(*TRADE_KEY, "symbol", "price", "timestamp").write.parquet(f"{out}/misprints")
    window_bars(marked.where("NOT misprint")).write.parquet(f"{out}/bars")

    def alerts(bars: DataFrame, status: str) -> DataFrame:
        found = with_changes(bars, ["bucketStart", "windowStart"]).where(is_alert(threshold_pct))
        return found.select(
            "symbol", "bucketStart", F.lit(status).alias("status"), "prevAvgPrice", F.col("avgPrice").alias("currAvgPrice"), "changePercent"
        )

    both = alerts(window_bars(marked), "false").unionByName(alerts(spark.read.parquet(f"{out}/bars"), "hidden"))
    values = ["status", "prevAvgPrice", "currAvgPrice", "changePercent"]
    alone = both.groupBy("symbol", "bucketStart").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*values)).alias("alert"))
    return alone.where("n = 1").select("symbol", "bucketStart", "alert.*")


def report_published_bars(spark: SparkSession, log: str, registry: DataFrame, rejects_out: str | None = None) -> DataFrame:
    """The daily report of the bars in a published log; records that do not decode are set aside."""
    from tickbars.operators.report import daily_report
    from tickbars.operators.topics import decoded_bars, writer_schemas
    from tickbars.sources.tables import schema_ids
    from tickbars.sources.topics import read_topic

    base = run_dir(spark, "published_bars")
    decoded_bars(read_topic(spark, log), writer_schemas(schema_ids(registry, "price_aggregates-value"))).write.parquet(f"{base}/decoded")
    decoded = spark.read.parquet(f"{base}/decoded")
    decoded.where("reason IS NOT NULL").select("partition", "offset", "reason").write.parquet(rejects_out or f"{base}/rejects")
    bars = decoded.where("reason IS NULL").withColumn("day", utc_date("windowStart"))
    return daily_report(bars.select(*BAR_ARCHIVE_COLUMNS))


# ---------------------------------------------------------------------------
# Spike detection one day at a time
# ---------------------------------------------------------------------------


def detect_day(
    spark: SparkSession,
    bars: DataFrame,
    day,
    state_dir: str,
    alerts_dir: str,
    threshold_pct: float = 2.0,
) -> DataFrame:
    """Run spike detection over one ``day`` of accumulated bars, carrying state.

    The state is one row per symbol: its last bar's order key and average.
    Run for day ``d`` it starts from the newest snapshot of an earlier day
    and writes the snapshot of ``d``; alerts go to the ``d`` partition of the
    alerts table.  Both writes replace that day's partition, so running a
    day twice repeats no alert and moves no state.  Returns the day's alerts.
    """
    from pyspark.sql import Window

    from tickbars.functions.numeric import change_percent
    from tickbars.operators.bars import clean_bars
    from tickbars.schemas import ALERT_COLUMNS, BAR_ORDER

    from tickbars.sources.tables import _as_date

    day = _as_date(day)
    key = F.struct(*BAR_ORDER)
    today = clean_bars(bars.where(F.col("day") == F.lit(day))).select(
        "symbol", key.alias("k"), "avgPrice", "windowStart", F.lit(False).alias("_carried")
    )
    previous = _previous_state(spark, state_dir, day)
    rows = today
    if previous is not None:
        rows = today.unionByName(
            previous.select(
                "symbol", "k", "avgPrice", F.col("k.windowStart").alias("windowStart"), F.lit(True).alias("_carried")
            )
        )
    w = Window.partitionBy("symbol").orderBy("_carried_rank", "k")
    ordered = rows.withColumn("_carried_rank", F.when(F.col("_carried"), 0).otherwise(1))
    changes = ordered.withColumn("prevAvgPrice", F.lag("avgPrice").over(w)).withColumn(
        "changePercent", change_percent("avgPrice", "prevAvgPrice")
    )
    alerts = changes.where(
        ~F.col("_carried") & F.coalesce(F.col("changePercent") >= F.lit(float(threshold_pct)), F.lit(False))
    ).select(
        "symbol", "windowStart", "prevAvgPrice", F.col("avgPrice").alias("currAvgPrice"), "changePercent"
    )
    _overwrite_days(alerts.withColumn("day", F.lit(day)), alerts_dir, [day])
    state = rows.groupBy("symbol").agg(F.max_by("avgPrice", F.col("k")).alias("avgPrice"), F.max("k").alias("k"))
    state.withColumn("day", F.lit(day)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("day").parquet(state_dir)
    return spark.read.schema(_ALERTS_BY_DAY).parquet(alerts_dir).where(F.col("day") == F.lit(day)).select(*ALERT_COLUMNS)


def _previous_state(spark: SparkSession, state_dir: str, day):
    """Newest state snapshot of a day before ``day``, or None before the first run."""
    from pyspark.errors import AnalysisException

    try:
        states = spark.read.parquet(state_dir)
    except AnalysisException:
        return None
    earlier = states.where(F.col("day") < F.lit(day))
    last = earlier.agg(F.max("day").alias("d")).first().d
    if last is None:
        return None
    return earlier.where(F.col("day") == F.lit(last)).drop("day")


def incremental_daily_alerts(
    spark: SparkSession,
    bars: DataFrame,
    state_dir: str | None = None,
    alerts_dir: str | None = None,
    threshold_pct: float = 2.0,
) -> DataFrame:
    """Run :func:`detect_day` for every day of ``bars`` in ascending order; return all alerts."""
    from tickbars.schemas import ALERT_COLUMNS

    base = run_dir(spark, "incremental_alerts")
    state_dir = state_dir or f"{base}/state"
    alerts_dir = alerts_dir or f"{base}/alerts"
    days = [r.day for r in bars.select("day").distinct().orderBy("day").collect()]
    for day in days:
        detect_day(spark, bars, day, state_dir, alerts_dir, threshold_pct)
    if not days:
        return spark.createDataFrame([], _ALERTS_BY_DAY).select(*ALERT_COLUMNS)
    return spark.read.schema(_ALERTS_BY_DAY).parquet(alerts_dir).select(*ALERT_COLUMNS)


# ---------------------------------------------------------------------------
# Landing the framed trades log
# ---------------------------------------------------------------------------


def on_days(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of a table partitioned by ``day`` that lies on the days of ``rows``.

    The few days are collected and become literals, so other days' files are not read.
    """
    days = [r.day for r in rows.select("day").distinct().collect()]
    return table.where(F.col("day").isin(days) | F.col("day").isNull())


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` the table at ``path`` does not hold yet.

    The table is partitioned by ``day``, which the keys determine: only the days of ``df`` are read.
    """
    from tickbars.sources.tables import exists

    spark = df.sparkSession
    if exists(spark, path):
        # earlier calls may have had no rows, so there may be no file to tell the schema
        held = on_days(spark.read.schema(df.schema).parquet(path), df).select(*keys, "day")
        df = df.join(held, [df[k].eqNullSafe(held[k]) for k in (*keys, "day")], "left_anti")
    df.write.mode("append").partitionBy("day").parquet(path)


LANDED_TRADES = (
    "partition int, offset bigint, symbol string, price double, volume double, timestamp bigint, "
    "venue string, schema_id int, arrival_time bigint, day date"
)
DECODE_REJECTS = "partition int, offset bigint, reason string, schema_id int, timestamp timestamp"


def land_batch(records: DataFrame, writers, trades_out: str, rejects_out: str) -> None:
    """Decode one batch of log records and append what is new to the trade and reject tables."""
    from pyspark import StorageLevel

    from tickbars.operators.topics import decode_rejects, decoded_trades, landed_trades

    decoded = decoded_trades(records, writers).persist(StorageLevel.DISK_ONLY)
    try:
        append_new(landed_trades(decoded), trades_out, ["partition", "offset"])
        rejects = decode_rejects(decoded).withColumn("day", utc_date(F.unix_millis("timestamp")))
        append_new(rejects, rejects_out, ["partition", "offset"])
    finally:
        decoded.unpersist()


def land_trades(
    spark: SparkSession,
    records: DataFrame,
    registry: DataFrame,
    trades_out: str | None = None,
    rejects_out: str | None = None,
) -> DataFrame:
    """Decode framed trade records into a typed table partitioned by day; quarantine the rest.

    Records already landed (by ``partition, offset``) are not added again, so
    a rerun over the same log adds no rows.  Returns the landed table.
    """
    from tickbars.operators.topics import writer_schemas
    from tickbars.sources.tables import schema_ids

    base = run_dir(spark, "trade_landing") if not (trades_out and rejects_out) else None
    trades_out = trades_out or f"{base}/trades"
    rejects_out = rejects_out or f"{base}/rejects"
    land_batch(records, writer_schemas(schema_ids(registry, "trades-value")), trades_out, rejects_out)
    return spark.read.schema(LANDED_TRADES).parquet(trades_out)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DECODE_REJECTS).parquet(path).drop("day")


# ---------------------------------------------------------------------------
# Feed ingest
# ---------------------------------------------------------------------------


def ingest_feed(
    spark: SparkSession,
    frames: DataFrame,
    registry: DataFrame,
    out: str | None = None,
) -> DataFrame:
    """Turn feed messages into trades on the trades log; set bad messages and elements aside.

    Under ``out``: ``trades_log`` receives each accepted element keyed by its
    symbol, key and value framed with the registered ``trades-key`` and
    ``trades-value`` (version 1) ids, at the time its message was received; ``rejects`` receives frame_id,
    position and reasons of rejected messages and elements; ``trades`` keeps
    the accepted trades, which are returned.
    """
    from pyspark import StorageLevel

    from tickbars.operators.feed import classify, elements
    from tickbars.operators.topics import encode_trades
    from tickbars.sources.tables import schema_id
    from tickbars.sources.topics import write_topic

    out = out or run_dir(spark, "feed_ingest")
    key_id, value_id = schema_id(registry, "trades-key"), schema_id(registry, "trades-value")
    c = classify(frames).persist(StorageLevel.DISK_ONLY)
    el = elements(c)
    try:
        accepted = el.where(F.size("reasons") == 0).select(
            "frame_id", "position", "symbol", "price", "volume", "timestamp", F.col("received_at").alias("record_time")
        )
        accepted.write.parquet(f"{out}/trades")
        timed = spark.read.schema(f"{FEED_TRADES}, record_time timestamp").parquet(f"{out}/trades")
        write_topic(encode_trades(timed, key_id, value_id).select("key", "value", "record_time"), f"{out}/trades_log", "trades")
        whole = c.where(F.col("message_reason").isNotNull()).select(
            "frame_id", F.lit(None).cast("int").alias("position"), F.array("message_reason").alias("reasons")
        )
        bad = el.where(F.size("reasons") > 0).select("frame_id", "position", "reasons")
        whole.unionByName(bad).write.parquet(f"{out}/rejects")
    finally:
        c.unpersist()
    return timed.drop("record_time")


FEED_TRADES = "frame_id bigint, position int, symbol string, price double, volume double, timestamp bigint"
