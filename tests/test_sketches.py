"""Approximate jobs checked against exact answers within their error bounds."""

import bisect
from collections import Counter, defaultdict

from tests.oracle import duck
from tickbars.plans import queries as q

DISTINCT = """
SELECT DISTINCT ON (topic_partition, topic_offset) * FROM trade_archive
"""


def test_approx_distinct_symbols_within_five_percent(spark, sf_mid):
    got = {r.hour.replace(tzinfo=None): (r.trades, r.symbols) for r in q.approx_distinct_symbols(spark, sf_mid).collect()}
    _, rows = duck(
        sf_mid,
        "SELECT to_timestamp(arrival_time // 3600000 * 3600) AS hour, count(*), count(DISTINCT symbol) "
        "FROM trade_archive GROUP BY 1",
    )
    assert len(got) == len(rows)
    for hour, trades, exact in rows:
        t, est = got[hour.replace(tzinfo=None)]
        assert t == trades
        assert est >= 1 and abs(est - exact) <= 0.05 * exact


def test_approx_price_quantiles_rank_error(spark, sf_mid):
    _, rows = duck(
        sf_mid,
        f"SELECT symbol, CAST(to_timestamp(floor(\"timestamp\" / 1000)) AT TIME ZONE 'UTC' AS DATE) AS day, price "
        f"FROM ({DISTINCT}) WHERE isfinite(price) AND isfinite(volume) AND volume >= 0",
    )
    groups = defaultdict(list)
    for s, d, p in rows:
        groups[(s, d)].append(p)
    got = q.approx_price_quantiles(spark, sf_mid).collect()
    assert len(got) == len(groups)
    for r in got:
        prices = sorted(groups[(r.symbol, r.day)])
        n = len(prices)
        assert r.trades == n
        for value, target in ((r.p50, 0.5 * n), (r.p95, 0.95 * n)):
            lo = bisect.bisect_left(prices, value) + 1
            hi = bisect.bisect_right(prices, value)
            assert hi >= lo, "quantile is not a price of the group"
            # below 100 rows a tolerance of 0.01 * n is less than one rank; allow one
            tol = max(0.01 * n, 1.0)
            assert lo - tol <= target <= hi + tol


def test_heavy_hitters_bounds(spark, sf_mid):
    _, rows = duck(
        sf_mid,
        f"SELECT CAST(to_timestamp(floor(\"timestamp\" / 1000)) AT TIME ZONE 'UTC' AS DATE) AS day, symbol "
        f"FROM ({DISTINCT})",
    )
    per_day = defaultdict(Counter)
    for d, s in rows:
        per_day[d][s] += 1
    got = {(r.day, r.symbol): r for r in q.heavy_hitter_symbols(spark, sf_mid).collect()}
    for day, counts in per_day.items():
        n = sum(counts.values())
        for sym, c in counts.items():
            share = c / n
            if share >= 0.02:
                assert (day, sym) in got
            if share < 0.01:
                assert (day, sym) not in got
            if (day, sym) in got:
                r = got[(day, sym)]
                assert r.trades == n and abs(r.est_trades - c) <= 0.005 * n
