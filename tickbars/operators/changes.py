"""Bar-to-bar price changes and the spike alerts built on them.

Rules shared by every alert job (batch, incremental and streaming):

1. bars are compared with the symbol's preceding bar, however far back;
2. ``changePercent = abs((curr - prev) / prev * 100.0)``, unrounded;
3. a bar alerts when ``changePercent >= threshold`` and the previous
   average is not zero; a symbol's first bar never alerts;
4. every bar, alerting or not, is the baseline of the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions.numeric import change_percent
from tickbars.functions.timecols import MS_PER_DAY, utc_date
from tickbars.functions.numeric import is_finite
from tickbars.operators.sequence import last_non_null, previous_value
from tickbars.schemas import ALERT_COLUMNS, BAR_COLUMNS, BAR_ORDER

DEFAULT_THRESHOLD = 2.0
DEFAULT_SWEEP = (0.5, 1.0, 2.0, 5.0, 10.0)


def finite_bars(bars: DataFrame) -> DataFrame:
    """Bars whose average is a finite number (duplicates are removed by the scan)."""
    return bars.where(is_finite("avgPrice"))


def _day_split(col: str):
    return F.floor(F.col(col) / F.lit(MS_PER_DAY))


def with_changes(bars: DataFrame, order: Sequence[str] = tuple(BAR_ORDER), distinct: bool = False) -> DataFrame:
    """Add ``prevAvgPrice`` and ``changePercent`` to bars with finite averages.

    ``order`` starts with the column the days split on (``windowStart`` for
    accumulated bars, ``bucketStart`` for freshly built ones), so each symbol
    is scanned one day per task and only day summaries cross days.  With
    ``distinct``, exact duplicate bars are dropped in the same shuffle.
    """
    d = previous_value(
        bars, ["symbol"], list(order), "avgPrice", _day_split(order[0]), "prevAvgPrice", distinct=distinct
    )
    return d.withColumn("changePercent", change_percent("avgPrice", "prevAvgPrice"))


def is_alert(threshold_pct: float):
    """Alert predicate over ``changePercent`` (null changes never alert)."""
    return F.coalesce(F.col("changePercent") >= F.lit(float(threshold_pct)), F.lit(False))


def bar_price_change(bars: DataFrame) -> DataFrame:
    """Every distinct accumulated bar with a finite average, its previous average and change."""
    return with_changes(finite_bars(bars), distinct=True).select(*BAR_COLUMNS, "prevAvgPrice", "changePercent")


def alerts_from_changes(changes: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Alert rows of bars carrying ``prevAvgPrice`` and ``changePercent``."""
    return changes.where(is_alert(threshold_pct)).select(
        "symbol", "windowStart", "prevAvgPrice", F.col("avgPrice").alias("currAvgPrice"), "changePercent"
    )


def spike_alerts(bars: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts of accumulated bars."""
    return alerts_from_changes(with_changes(finite_bars(bars), distinct=True), threshold_pct).select(*ALERT_COLUMNS)


def alert_episodes(bars: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive alerting bars of a symbol; one calm bar ends a run.

    A symbol's first bar never alerts, so every run follows a calm bar, and
    the order key of the last calm bar at or before an alert names its run.
    Runs are then ordinary groups, aggregated with partial aggregation
    however long they are.
    """
    order = list(BAR_ORDER)
    d = with_changes(finite_bars(bars), order, distinct=True).withColumn("_alert", is_alert(threshold_pct))
    d = d.withColumn("_calm", F.when(~F.col("_alert"), F.struct(*order)))
    d = last_non_null(d, ["symbol"], order, "_calm", _day_split(order[0]), "_episode")
    key = F.struct(*order)
    return (
        d.where("_alert")
        .groupBy("symbol", "_episode")
        .agg(
            F.min_by("windowStart", key).alias("first_windowStart"),
            F.max_by("windowStart", key).alias("last_windowStart"),
            F.count(F.lit(1)).alias("alerts"),
            F.max("changePercent").alias("max_change_percent"),
            F.min_by("prevAvgPrice", key).alias("start_avg"),
            F.max_by("avgPrice", key).alias("end_avg"),
        )
        .drop("_episode")
    )


def alerts_daily_counts(bars: DataFrame, threshold_pct: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per UTC day of ``windowStart`` and symbol: bars, alerts and the largest change."""
    d = with_changes(finite_bars(bars), distinct=True)
    return d.groupBy(utc_date("windowStart").alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(is_alert(threshold_pct)).alias("alerts"),
        F.max("changePercent").alias("max_change_percent"),
    )


def spike_threshold_sweep(bars: DataFrame, thresholds: Sequence[float] = DEFAULT_SWEEP) -> DataFrame:
    """Alerts per symbol at each threshold, zero counts included.

    One pass: every threshold is a conditional count in the same aggregate,
    and the per-symbol row is then unpivoted into one row per threshold.
    """
    ts = [float(t) for t in thresholds]
    d = with_changes(finite_bars(bars), distinct=True)
    wide = d.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        *[F.count_if(is_alert(t)).alias(f"a{i}") for i, t in enumerate(ts)],
    )
    pairs = F.array(
        *[F.struct(F.lit(t).alias("threshold_pct"), F.col(f"a{i}").alias("alerts")) for i, t in enumerate(ts)]
    )
    return wide.select("symbol", "bars", F.inline(pairs)).select("symbol", "threshold_pct", "bars", "alerts")


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Each symbol's longest silence between consecutive distinct bars.

    Bars are ordered by ``(windowStart, windowEnd)``; the gap after a bar is
    the next bar's ``windowStart`` minus its ``windowEnd`` (may be negative).
    Ties go to the earliest gap.
    """
    order = ["windowStart", "windowEnd"]
    d = previous_value(bars, ["symbol"], order, "windowEnd", _day_split("windowStart"), "_prevEnd", distinct=True)
    d = d.withColumn("_gap", F.col("windowStart") - F.col("_prevEnd"))
    rank = F.struct(F.col("_gap"), -F.col("windowStart"), -F.col("windowEnd"))
    return (
        d.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.max("_gap").alias("max_gap_ms"),
            F.max_by("_prevEnd", F.when(F.col("_gap").isNotNull(), rank)).alias("gap_after"),
            F.max_by("windowStart", F.when(F.col("_gap").isNotNull(), rank)).alias("gap_until"),
        )
        .where(F.col("bars") >= 2)
    )


def alert_outcomes(bars: DataFrame, horizon_minutes: int = 15, threshold_pct: float = DEFAULT_THRESHOLD) -> DataFrame:
    """How much of each alert's move was undone by the last bar that follows within the horizon.

    ``undonePercent`` is 0 when the new price held, 100 when it went all the
    way back and negative when the move went on; null when no bar follows in
    time.  A symbol is split into days (or longer blocks for longer horizons);
    the bars that begin a block are also given to the block before, whose last
    alerts need them.
    """
    reach = horizon_minutes * 60_000
    block = max(reach, MS_PER_DAY)
    own, before = (F.floor((F.col("windowStart") - F.lit(back)) / F.lit(block)) for back in (0, reach))
    placed = with_changes(finite_bars(bars), distinct=True).withColumn("_own", own)
    placed = placed.withColumn("_block", F.explode(F.array_distinct(F.array("_own", before))))
    near = Window.partitionBy("symbol", "_block").orderBy("windowStart").rangeBetween(0, reach)
    order = F.struct(*BAR_ORDER)
    alerts = placed.withColumn("_later", F.max(order).over(near)).where((F.col("_block") == F.col("_own")) & is_alert(threshold_pct))
    curr, prev, later = F.col("avgPrice"), F.col("prevAvgPrice"), F.col("laterAvgPrice")
    return alerts.withColumn("laterAvgPrice", F.when(F.col("_later") > order, F.col("_later.avgPrice"))).select(
        "symbol",
        "windowStart",
        "prevAvgPrice",
        curr.alias("currAvgPrice"),
        "laterAvgPrice",
        ((curr - later) / (curr - prev) * 100.0).alias("undonePercent"),
    )
