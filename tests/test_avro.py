"""Avro framing: golden wire bytes, round trips and malformed bodies."""

import math
import struct

import pyarrow as pa
from pyspark.sql.types import BinaryType, StructField, StructType

from tickbars.functions import avro

TRADE = [("symbol", "string"), ("price", "double"), ("volume", "double"), ("timestamp", "long")]
READER = [(name, kind, None) for name, kind in TRADE]
BAR = [
    ("symbol", "string"),
    ("windowStart", "long"),
    ("windowEnd", "long"),
    ("avgPrice", "double"),
    ("minPrice", "double"),
    ("maxPrice", "double"),
    ("totalVolume", "double"),
    ("tradeCount", "long"),
]
ALERT = [
    ("symbol", "string"),
    ("windowStart", "long"),
    ("prevAvgPrice", "double"),
    ("currAvgPrice", "double"),
    ("changePercent", "double"),
]


def _zigzag(n):
    return (n << 1) ^ (n >> 63)


def _varint(z):
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def py_encode(values, fields):
    """Straightforward encoder of the Avro specification, used as the check."""
    out = b""
    for v, (_, typ) in zip(values, fields):
        if typ == "long":
            out += _varint(_zigzag(v))
        elif typ == "double":
            out += struct.pack("<d", v)
        else:
            raw = v.encode("utf-8")
            out += _varint(_zigzag(len(raw))) + raw
    return out


def test_golden_trade_key_and_value(spark):
    # a made-up trade; the expected bytes follow the Avro specification
    df = spark.createDataFrame([("BINANCE:BTCUSDT", 50000.0, 0.1, 1000000)], "symbol string, price double, volume double, timestamp bigint")
    row = df.select(avro.framed(1, TRADE).alias("v"), avro.framed_string(1, "symbol").alias("k")).first()
    assert bytes(row.k).hex() == "0000000001" + "1e42494e414e43453a42544355534454"
    assert bytes(row.v).hex() == "0000000001" + "1e42494e414e43453a4254435553445400000000006ae8409a9999999999b93f80897a"


def test_golden_bar_and_alert(spark):
    bar = spark.createDataFrame(
        [("BINANCE:BTCUSDT", 1000, 29999, 100.0, 99.0, 101.0, 3.5, 3)],
        "symbol string, windowStart bigint, windowEnd bigint, avgPrice double, minPrice double, maxPrice double, totalVolume double, tradeCount bigint",
    )
    v = bytes(bar.select(avro.framed(4, BAR).alias("v")).first().v)
    assert v.hex() == "0000000004" + "1e42494e414e43453a42544355534454d00fded40300000000000059400000000000c0584000000000004059400000000000000c4006"
    alert = spark.createDataFrame(
        [("BINANCE:BTCUSDT", 30000, 100.0, 102.0, 2.0)],
        "symbol string, windowStart bigint, prevAvgPrice double, currAvgPrice double, changePercent double",
    )
    v = bytes(alert.select(avro.framed(5, ALERT).alias("v")).first().v)
    assert v.hex() == "0000000005" + "1e42494e414e43453a42544355534454e0d403000000000000594000000000008059400000000000000040"


ODD_TRADES = [
    ("A", 1.0, 0.0, 0),
    ("", -0.0, 5e-324, -1),
    ("Z" * 70, float("nan"), float("inf"), 2**63 - 1),
    ("ÆTH €", -1e308, -float("inf"), -(2**63)),
    ("x", 2.2250738585072014e-308, 1.7976931348623157e308, 63),
    ("y", 0.1 + 0.2, 123456.789, -64),
    ("q" * 200, 0.000703372, 8078.57, 1777855713201),
]


def test_round_trip_matches_plain_encoder(spark):
    df = spark.createDataFrame(ODD_TRADES, "symbol string, price double, volume double, timestamp bigint")
    enc = df.select("*", avro.framed(7, TRADE).alias("value"))
    for row in enc.collect():
        want = b"\x00\x00\x00\x00\x07" + py_encode([row.symbol, row.price, row.volume, row.timestamp], TRADE)
        got = bytes(row.value)
        if math.isnan(row.price):
            # NaN is written canonically
            want = want.replace(struct.pack("<d", row.price), bytes.fromhex("000000000000f87f"))
        assert got == want, row.symbol[:10]
    dec = enc.select(avro.decoded("value", {7: READER}, READER).alias("r")).select("r.*")
    got = sorted(dec.collect(), key=lambda r: r.symbol)
    want = sorted(ODD_TRADES, key=lambda r: r[0])
    assert all(r.body_ok for r in got)
    for g, w in zip(got, want):
        assert g.symbol == w[0] and g.timestamp == w[3]
        for a, b in ((g.price, w[1]), (g.volume, w[2])):
            assert (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b))


def test_malformed_bodies_fail(spark):
    good = b"\x00\x00\x00\x00\x01" + py_encode(["AB", 1.0, 2.0, 3], TRADE)
    cases = [
        good,
        good[:-1],  # truncated varint
        good + b"\x00",  # byte left over
        good[:8],  # truncated double
        b"\x00\x00\x00\x00\x01" + b"\x7f" + b"x",  # negative string length
        b"\x00\x00\x00\x00\x01" + b"\xff" * 12,  # varint without an end
        None,
        b"",
    ]
    schema = StructType([StructField("v", BinaryType())])
    df = spark.createDataFrame([(c,) for c in cases], schema)
    out = df.select(avro.decoded("v", {1: READER}, READER).alias("r")).collect()
    flags = [r.r.body_ok for r in out]
    assert all(r.r.symbol is None and r.r.price is None for r in out[1:])
    assert flags == [True, False, False, False, False, False, False, False]


def test_header_parsing(spark):
    schema = StructType([StructField("v", BinaryType())])
    df = spark.createDataFrame([(b"\x00\x00\x00\x01\x02rest",), (b"\x01\x00\x00\x00\x01",), (b"\x00\x00",), (None,), (b"\x00\xff\xff\xff\xff",)], schema)
    rows = df.select(avro.header_ok("v").alias("ok"), avro.header_schema_id("v").alias("id")).collect()
    assert [(r.ok, r.id) for r in rows] == [(True, 258), (False, None), (False, None), (False, None), (True, 4294967295)]


def test_string_key(spark):
    schema = StructType([StructField("k", BinaryType())])
    key = b"\x00\x00\x00\x00\x03" + py_encode(["KORVEX:QBTUSDZ"], [("s", "string")])
    df = spark.createDataFrame([(key,), (None,), (key + b"!",), (b"\x05" + key[1:],)], schema)
    out = avro.decode_string_key(df, "k", "symbol")
    assert [r.symbol for r in out.collect()] == ["KORVEX:QBTUSDZ", None, None, None]


def test_fields_that_a_writer_lacks_take_the_default():
    old, new = [("a", "long", None)], [("b", "string", "none"), ("a", "long", None), ("c", "double", None)]
    values = [b"\x00\x00\x00\x00" + bytes([k]) + py_encode(*row) for k, row in ((1, ([5], [("a", "long")])), (2, (["é", 6, 0.5], [f[:2] for f in new])), (3, ([7], [("a", "long")])))]
    # a slice of a longer array, as Spark's batches may be
    got = avro.decode_records(pa.array([b"?", *values])[1:], {1: old, 2: new}, new).to_pylist()
    assert [tuple(r.values()) for r in got] == [(True, "none", 5, None), (True, "é", 6, 0.5), (False, None, None, None)]


def test_empty_batches_and_null_fields():
    kinds = ["string", "double", "long"]
    columns = lambda *rows: [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.float64(), pa.int64()))]
    assert len(avro.encode_records(1, kinds, columns())) == 0
    assert len(avro.decode_records(pa.array([], pa.binary()), {1: READER}, READER)) == 0
    got = avro.encode_records(1, kinds, columns(("a", 1.0, 2), (None, 1.0, 2), ("b", None, 2), ("c", 1.0, None))).to_pylist()
    assert got[1:] == [None] * 3 and got[0] == b"\x00\x00\x00\x00\x01" + py_encode(["a", 1.0, 2], [("", k) for k in kinds])
