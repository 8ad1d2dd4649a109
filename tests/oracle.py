"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb

TABLES = [
    "trade_archive",
    "topic_records",
    "feed_frames",
    "bar_archive",
    "schema_registry",
    "watch_baskets",
    "events",
]


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return float(a) == float(b)
    return a == b


def assert_same(spark_df, data_dir, sql, rel=1e-9, order_cols=None):
    """Rows of both sides match as multisets, floats within ``rel`` relative error."""
    cols, want = duck(data_dir, sql)
    got_rows = spark_df.select(*cols).collect()
    got = sorted((tuple(_norm(x) for x in r) for r in got_rows), key=_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    # sort keys of floats may disagree in the last digit; match greedily
    if all(_close(g, e, rel) for g, e in zip(got, exp)):
        return
    remaining = list(exp)
    for g in got:
        for i, e in enumerate(remaining):
            if _close(g, e, rel):
                remaining.pop(i)
                break
        else:
            raise AssertionError(f"row not expected: {g}")
