"""Log decoding, quarantine and diagnostics checked against a plain Python decoder."""

import math
from collections import Counter, defaultdict

from tests import brute
from tickbars.plans import queries as q


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float) and math.isnan(u):
                assert math.isnan(v)
            else:
                assert u == v, (x, y)


def test_decode_versions(spark, sf_mid):
    recs = brute.distinct_records(brute.load(sf_mid, "topic_records"))
    want = []
    for r in recs:
        reason, sid, body = brute.decode(r)
        if body is not None:
            want.append((r["partition"], r["offset"], sid, body["symbol"], body["price"], body["volume"], body["timestamp"], body["venue"]))
    got = _rows(q.trades_decode_versions(spark, sf_mid), ["partition", "offset", "writer_id", "symbol", "price", "volume", "timestamp", "venue"])
    _same(got, sorted(want))


def test_decode_rejects_and_landing_partition_records(spark, sf_mid):
    recs = brute.distinct_records(brute.load(sf_mid, "topic_records"))
    want_rejects, want_landed = [], []
    for r in recs:
        reason, sid, body = brute.decode(r)
        if reason:
            want_rejects.append((r["partition"], r["offset"], reason, sid if reason not in ("null_value", "bad_magic") else None))
        else:
            want_landed.append((r["partition"], r["offset"], body["symbol"], body["timestamp"], body["venue"], sid))
    got_rejects = _rows(q.decode_rejects(spark, sf_mid), ["partition", "offset", "reason", "schema_id"])
    assert got_rejects == sorted(want_rejects)
    landed = q.trade_landing_job(spark, sf_mid)
    got_landed = _rows(landed, ["partition", "offset", "symbol", "timestamp", "venue", "schema_id"])
    assert got_landed == sorted(want_landed)
    assert {r[2] for r in want_rejects} >= {"bad_magic", "unknown_schema", "bad_body", "non_finite"}


def test_landing_rerun_adds_nothing(spark, sf_small, scratch):
    from tickbars.plans import jobs
    from tickbars.sources.tables import read_table

    recs, reg = read_table(spark, sf_small, "topic_records"), read_table(spark, sf_small, "schema_registry")
    first = jobs.land_trades(spark, recs, reg, f"{scratch}/t", f"{scratch}/r").count()
    second = jobs.land_trades(spark, recs, reg, f"{scratch}/t", f"{scratch}/r").count()
    assert first == second > 0
    assert jobs.read_rejects(spark, f"{scratch}/r").count() == q.decode_rejects(spark, sf_small).count()


def test_schema_version_mix(spark, sf_mid):
    recs = brute.distinct_records(brute.load(sf_mid, "topic_records"))
    want = Counter((r["timestamp"].date(), brute.header(r["value"])) for r in recs)
    got = {(r.day, r.schema_id): r.records for r in q.schema_version_mix(spark, sf_mid).collect()}
    assert got == dict(want)


def test_partition_load(spark, sf_mid):
    recs = brute.distinct_records(brute.load(sf_mid, "topic_records"))
    parts = defaultdict(list)
    for r in recs:
        sym = None
        if r["key"] is not None and brute.header(r["key"]) is not None:
            body = brute.read_body(r["key"], 5, [("s", "string")])
            sym = body["s"] if body else None
        parts[r["partition"]].append((r["key"] is None, sym))
    got = {r.partition: r for r in q.partition_load(spark, sf_mid).collect()}
    assert set(got) == set(parts)
    for p, items in parts.items():
        counts = Counter(s for _, s in items if s is not None)
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8", "surrogateescape")))
        r = got[p]
        assert (r.records, r.keys, r.null_keys) == (len(items), len(counts), sum(1 for n, _ in items if n))
        assert (r.top_symbol, r.top_records) == top
        assert abs(r.share - top[1] / len(items)) < 1e-12


def test_retry_duplicates(spark, sf_mid):
    recs = [r for r in brute.distinct_records(brute.load(sf_mid, "topic_records")) if r["value"] is not None]
    first = {}
    for r in sorted(recs, key=lambda r: r["offset"]):
        first.setdefault((r["partition"], r["key"], r["value"]), r)
    want = []
    for r in recs:
        f = first[(r["partition"], r["key"], r["value"])]
        if f["offset"] < r["offset"]:
            micros = (r["timestamp"] - f["timestamp"]).total_seconds() * 1e6
            want.append((r["partition"], r["offset"], f["offset"], int(round(micros)) // 1000))
    got = _rows(q.topic_retry_duplicates(spark, sf_mid), ["partition", "offset", "original_offset", "delay_ms"])
    assert got == sorted(want) and len(want) > 0


def test_encode_round_trip(spark, sf_small):
    from tickbars.operators.topics import TRADE_FIELDS
    from tickbars.sources.tables import read_table

    enc = q.trades_encode(spark, sf_small)
    trades = {(r.topic_partition, r.topic_offset): r for r in read_table(spark, sf_small, "trade_archive").collect()}
    rows = enc.collect()
    assert len(rows) == len(trades)
    for r in rows:
        t = trades[(r.topic_partition, r.topic_offset)]
        assert brute.header(bytes(r.value)) == 1 and brute.header(bytes(r.key)) == 3
        body = brute.read_body(bytes(r.value), 5, TRADE_FIELDS)
        assert body["symbol"] == t.symbol and body["timestamp"] == t.timestamp
        assert body["volume"] == t.volume
        assert body["price"] == t.price or (math.isnan(body["price"]) and math.isnan(t.price))
        assert brute.read_body(bytes(r.key), 5, [("s", "string")])["s"] == t.symbol


def test_bars_and_alerts_encode(spark, sf_small):
    from tickbars.operators.topics import ALERT_FIELDS, BAR_FIELDS

    bars = q.bars_encode(spark, sf_small).collect()
    for r in bars:
        body = brute.read_body(bytes(r.value), 5, BAR_FIELDS)
        assert brute.header(bytes(r.value)) == 4 and body["symbol"] == r.symbol and body["windowEnd"] == r.windowEnd
    alerts = q.alerts_encode(spark, sf_small).collect()
    assert len(alerts) == q.spike_alerts(spark, sf_small).count()
    for r in alerts:
        body = brute.read_body(bytes(r.value), 5, ALERT_FIELDS)
        assert brute.header(bytes(r.value)) == 5 and body["windowStart"] == r.windowStart
