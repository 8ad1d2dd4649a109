"""Straightforward Python versions of the log decoding rules, used as checks."""

import math
import struct

import pyarrow.parquet as pq


def load(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_long(b, i):
    shift = value = 0
    while True:
        if i >= len(b) or shift > 63:
            return None, i
        byte = b[i]
        value |= (byte & 0x7F) << shift
        i += 1
        shift += 7
        if byte < 0x80:
            break
    value &= (1 << 64) - 1
    z = (value >> 1) ^ -(value & 1)
    z = (z + (1 << 63)) % (1 << 64) - (1 << 63)
    return z, i


def read_body(b, i, fields):
    out = {}
    for name, typ in fields:
        if typ == "long":
            v, i = read_long(b, i)
            if v is None:
                return None
        elif typ == "double":
            if i + 8 > len(b):
                return None
            v = struct.unpack("<d", b[i : i + 8])[0]
            i += 8
        else:
            n, i = read_long(b, i)
            if n is None or n < 0 or i + n > len(b):
                return None
            v = b[i : i + n].decode("utf-8", errors="surrogateescape")
            i += n
        out[name] = v
    return out if i == len(b) else None


V1 = [("symbol", "string"), ("price", "double"), ("volume", "double"), ("timestamp", "long")]
V2 = V1 + [("venue", "string")]
WRITERS = {1: V1, 2: V2}


def header(value):
    if value is None or len(value) < 5 or value[0] != 0:
        return None
    return int.from_bytes(value[1:5], "big")


def distinct_records(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def decode(record, writers=WRITERS):
    """(reason, schema_id, fields) of one record under the landing rules."""
    v = record["value"]
    if v is None:
        return "null_value", None, None
    sid = header(v)
    if sid is None:
        return "bad_magic", None, None
    if sid not in writers:
        return "unknown_schema", sid, None
    body = read_body(v, 5, writers[sid])
    if body is None:
        return "bad_body", sid, None
    body.setdefault("venue", "")
    if not (math.isfinite(body["price"]) and math.isfinite(body["volume"])):
        return "non_finite", sid, body
    return None, sid, body
