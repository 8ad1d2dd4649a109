"""Model jobs on made-up bars whose answers are known."""

import datetime as dt
import math
import random

from tickbars.operators import models

DAY = 86_400_000
BAR_DDL = (
    "symbol string, windowStart bigint, windowEnd bigint, avgPrice double, minPrice double, maxPrice double, "
    "totalVolume double, tradeCount bigint, day date"
)


def _bar(sym, t, price, n=3):
    return (sym, t, t + 20_000, price, price * 0.999, price * 1.001, 1.0, n, dt.date(1970, 1, 1) + dt.timedelta(days=t // DAY))


def test_anomaly_scores_flag_the_injected_jump(spark):
    # made-up bars: small alternating moves for three days, one +30% jump on the last day
    rnd = random.Random(11)
    rows, price = [], 100.0
    for i in range(3 * 48):
        t = i * 1_800_000
        price *= 1.0 + rnd.uniform(-0.002, 0.002)
        if i == 3 * 48 - 10:
            price *= 1.3
        rows.append(_bar("S", t, price))
    bars = spark.createDataFrame(rows, BAR_DDL)
    scored = models.price_anomaly_scores(bars).collect()
    top = max((r for r in scored if r.score is not None), key=lambda r: r.score)
    assert top.windowStart == (3 * 48 - 10) * 1_800_000 and top.anomaly and top.spike
    assert sum(r.anomaly for r in scored) <= 3


def test_spike_forecast_beats_chance_on_held_out_day(spark):
    # made-up bars: spikes come in pairs, so the first spike of a pair predicts the
    # second; the first spikes themselves are random, which caps the AUC near 0.75
    rnd = random.Random(3)
    rows = []
    for s in range(6):
        price, pending = 100.0, False
        for i in range(4 * 96):
            t = i * 900_000
            if pending:
                price *= 1.05
                pending = False
            elif rnd.random() < 0.1:
                price *= 1.05
                pending = True
            else:
                price *= 1.0 + rnd.uniform(-0.002, 0.002)
            rows.append(_bar(f"S{s}", t, price))
    preds = models.spike_forecast(spark.createDataFrame(rows, BAR_DDL)).collect()
    assert preds and preds[0].heldout_auc > 0.65


def test_return_clusters_recover_groups(spark):
    # made-up bars: two groups of symbols whose hourly moves mirror each other
    rnd = random.Random(5)
    moves = [rnd.choice([0.01, -0.01]) for _ in range(120)]
    rows = []
    for s in range(6):
        sign = 1 if s < 3 else -1
        price = 50.0 + s
        for h, m in enumerate(moves):
            price *= math.exp(sign * m + rnd.uniform(-0.001, 0.001))
            rows.append(_bar(f"G{s}", h * 3_600_000 + 60_000, price))
    got = {r.symbol: r.cluster for r in models.return_clusters(spark.createDataFrame(rows, BAR_DDL), k=2).collect()}
    assert len({got["G0"], got["G1"], got["G2"]}) == 1 and len({got["G3"], got["G4"], got["G5"]}) == 1
    assert got["G0"] != got["G3"]


def test_forecast_takes_bars_after_a_zero_average(spark):
    # made-up bars: the second of each day follows an average of zero
    prices = [0.0, 100.0, 101.0, 0.0, 50.0, 60.0]
    rows = [_bar(s, i * DAY // 3, p) for s in ("A", "B") for i, p in enumerate(prices)]
    preds = models.spike_forecast(spark.createDataFrame(rows, BAR_DDL)).collect()
    assert len(preds) == 6 and all(0 <= r.probability <= 1 for r in preds)


def test_fewer_series_than_clusters(spark):
    # made-up bars: one symbol that moves, and symbols with a single bar, whose series are equal
    rows = [_bar("M", h * 3_600_000, 10.0 + h % 3) for h in range(9)]
    alone = [_bar(f"S{k}", 0, 5.0) for k in range(5)]
    got = {r.symbol: r.cluster for r in models.return_clusters(spark.createDataFrame(rows + alone, BAR_DDL)).collect()}
    assert len(got) == 6 and len(set(got.values())) == 2 and got["M"] != got["S0"]
    only = models.return_clusters(spark.createDataFrame(alone, BAR_DDL)).collect()
    assert len(only) == 5 and len({r.cluster for r in only}) == 1
