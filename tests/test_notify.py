"""Notifications equal a plain reading of the quiet-time rule, over stops, restarts and repeated batches."""

from collections import defaultdict

from pyspark.sql import functions as F

from tickbars.plans import queries as q
from tickbars.schemas import BAR_ARCHIVE
from tickbars.streaming.notify import notify_batch, read_notifications, start_notifications

QUIET = 15 * 60_000


def _expected(alerts, members, quiet_ms):
    by_symbol, want = defaultdict(list), []
    for a in alerts:
        by_symbol[a.symbol].append(a.windowStart)
    for symbol, starts in by_symbol.items():
        last, held = None, 0
        for start in sorted(starts):
            if last is None or start >= last + quiet_ms:
                want += [(basket, symbol, start, held) for basket, member in members if member == symbol]
                last, held = start, 0
            else:
                held += 1
    return sorted(want)


def test_two_runs_equal_the_rule(spark, sf_mid, scratch):
    week = 7 * 24 * 60  # alerts are too rare in these tables for minutes to hold any back
    bars, baskets = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("bar_archive", "watch_baskets"))
    # every symbol is in a basket, so that busy ones are covered too
    baskets = baskets.select("basket", "symbol").unionByName(bars.select(F.lit("All").alias("basket"), "symbol").distinct())
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BAR_ARCHIVE.fields)
    middle = bars.select(F.median(F.unix_date("day")).cast("int")).first()[0]
    for part in (F.unix_date("day") < middle, F.unix_date("day") >= middle):
        bars.where(part).write.mode("append").parquet(f"{scratch}/bars")
        start_notifications(spark, f"{scratch}/bars", baskets, f"{scratch}/out", schema, week).awaitTermination()
    got = sorted((r.basket, r.symbol, r.windowStart, r.heldBack) for r in read_notifications(spark, f"{scratch}/out").collect())
    members = {(r.basket, r.symbol) for r in baskets.collect()}
    assert got == _expected(q.spike_alerts(spark, sf_mid).collect(), members, week * 60_000) and any(r[3] for r in got)


def test_held_back_alerts_do_not_prolong_the_quiet_time(spark, scratch):
    from tickbars.streaming.notify import ORDERED_ALERTS

    def alerts(*starts):
        return spark.createDataFrame([("A", s, 1.0, 2.0, 100.0, s, 2.0, 2.0, 2.0, 1.0, 1) for s in starts], ORDERED_ALERTS)

    baskets = spark.createDataFrame([("x", "A"), ("x", "A"), ("y", "a")], "basket string, symbol string")
    for _ in range(2):  # a repeated batch adds nothing
        notify_batch(alerts(0, QUIET - 1), 0, baskets, scratch)
    notify_batch(alerts(), 1, baskets, scratch)
    notify_batch(alerts(QUIET, 2 * QUIET - 1, 2 * QUIET), 2, baskets, scratch)
    got = read_notifications(spark, scratch).orderBy("windowStart").collect()
    assert [(r.basket, r.windowStart, r.heldBack) for r in got] == [("x", 0, 0), ("x", QUIET, 1), ("x", 2 * QUIET, 1)]
