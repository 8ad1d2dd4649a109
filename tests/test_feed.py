"""Feed jobs checked against a plain Python reading of the same messages."""

import json
import math

from tests import brute
from tickbars.plans import queries as q


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def py_classify(payload):
    try:
        j = json.loads(payload)
    except ValueError:
        return "malformed", None, None, "not_json"
    if not isinstance(j, dict):
        return "malformed", None, None, "not_json"
    t = j.get("type")
    typ = t if isinstance(t, str) else None
    kind = "trade" if typ == "trade" else "ping" if typ == "ping" else "other"
    data = j.get("data")
    size = len(data) if isinstance(data, list) else None
    reason = "no_data" if kind == "trade" and not isinstance(data, list) else None
    return kind, typ, size, reason, (data if kind == "trade" and isinstance(data, list) else None)


def py_reasons(e):
    e = e if isinstance(e, dict) else {}
    out = []
    if not isinstance(e.get("s"), str):
        out.append("bad_symbol")
    for key, code in (("p", "bad_price"), ("v", "bad_volume")):
        v = e.get(key)
        if not (_num(v) and math.isfinite(v)):
            out.append(code)
    t = e.get("t")
    if not (isinstance(t, int) and not isinstance(t, bool) and -(2**63) <= t < 2**63):
        out.append("bad_timestamp")
    return out


def messages(data_dir):
    seen = {}
    for r in brute.load(data_dir, "feed_frames"):
        seen.setdefault(r["frame_id"], r)
    out = []
    for r in seen.values():
        c = py_classify(r["payload"])
        kind, typ, size, reason = c[:4]
        data = c[4] if len(c) > 4 else None
        out.append(dict(r, kind=kind, type=typ, size=size, reason=reason, data=data))
    return out


def accepted(data_dir):
    out = []
    for m in messages(data_dir):
        for i, e in enumerate(m["data"] or []):
            if not py_reasons(e):
                out.append((m["frame_id"], i, e["s"], float(e["p"]), float(e["v"]), e["t"], m["session_id"], m["received_at"]))
    return out


def test_feed_ingest_job(spark, sf_mid):
    want = sorted(a[:6] for a in accepted(sf_mid))
    got = sorted(tuple(r) for r in q.feed_ingest_job(spark, sf_mid).select("frame_id", "position", "symbol", "price", "volume", "timestamp").collect())
    assert got == want


def _frames(spark, payloads):
    # made-up feed messages for the test
    import datetime as dt

    rows = [(i, 1, dt.datetime(2026, 5, 4), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "frame_id bigint, session_id bigint, received_at timestamp, payload string")
