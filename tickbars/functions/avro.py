"""Framed Avro records, written and read a batch of rows at a time.

A framed record is one zero byte, a four-byte big-endian schema id and the
Avro binary body.  The record schemas of the trade logs use only ``string``,
``long`` and ``double`` fields:

* ``long``: zigzag, then a little-endian base-128 varint;
* ``string``: the ``long`` byte length, then the raw UTF-8 bytes;
* ``double``: the 8 bytes of the IEEE 754 value, little-endian.

Columns reach the codec as Arrow arrays, and numpy handles one field of all rows
at once: no row is touched by itself, and text is carried byte for byte.  Any
other Avro type is refused.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPARK_TYPES = {"string": "string", "long": "bigint", "double": "double"}
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "double": pa.float64()}
_HEADER = 5
_LONGEST_VARINT = 10
_SHIFTS = np.arange(0, 7 * _LONGEST_VARINT, 7, dtype=np.uint64)


def quote(name: str) -> str:
    """Back-quote a column name for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def _bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array, and where each value starts (and the last one ends)."""
    width = np.int64 if pa.types.is_large_binary(values.type) or pa.types.is_large_string(values.type) else np.int32
    _, offsets, data = values.buffers()
    edges = np.frombuffer(offsets, width)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1)
    return np.frombuffer(data or b"", np.uint8), edges.astype(np.int64)


def _from_to(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``starts[i], starts[i] + 1, ...`` of each run, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


# --------------------------------------------------------------------------
# Encoding
# --------------------------------------------------------------------------


def _varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ten bytes per number, of which the first so many count."""
    zigzag = (numbers << 1 ^ numbers >> 63).view(np.uint64)
    groups = zigzag[:, None] >> _SHIFTS
    lengths = np.maximum((groups != 0).sum(axis=1), 1)
    more = np.arange(_LONGEST_VARINT) < lengths[:, None] - 1
    return ((groups & np.uint64(127)) | more * np.uint64(128)).astype(np.uint8), lengths


def encode_records(schema_id: int, kinds: Sequence[str], columns: Sequence[pa.Array]) -> pa.Array:
    """Framed records of the given columns; null where a field is null.  NaN is written canonically."""
    rows, valid = len(columns[0]), np.ones(len(columns[0]), bool)
    header = np.frombuffer(b"\0" + schema_id.to_bytes(4, "big"), np.uint8)
    # each piece: bytes, and where they start and how many they are for each row
    pieces = [(header, np.zeros(rows, np.int64), np.full(rows, _HEADER))]
    for kind, column in zip(kinds, columns, strict=True):
        valid &= column.is_valid().to_numpy(zero_copy_only=False)
        if kind == "double":
            numbers = column.fill_null(0.0).to_numpy(zero_copy_only=False).astype("<f8")
            numbers[np.isnan(numbers)] = np.nan
            pieces.append((numbers.view(np.uint8), np.arange(rows) * 8, np.full(rows, 8)))
            continue
        if kind == "string":
            text, edges = _bytes_of(column)
            numbers = np.diff(edges)
        else:
            numbers = column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        varints, lengths = _varints(numbers)
        pieces.append((varints.ravel(), np.arange(rows) * _LONGEST_VARINT, lengths))
        if kind == "string":
            pieces.append((text, edges[:-1], numbers))
    totals = sum(lengths for _, _, lengths in pieces)
    ends = np.cumsum(totals)
    out, at = np.empty(ends[-1] if rows else 0, np.uint8), ends - totals
    for source, starts, lengths in pieces:
        out[_from_to(at, lengths)] = source[_from_to(starts, lengths)]
        at = at + lengths
    return _variable(pa.binary(), out, ends, valid)


def _variable(kind: pa.DataType, data: np.ndarray, ends: np.ndarray, valid: np.ndarray) -> pa.Array:
    """A string or binary array of values that lie one after another."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    mask = pa.array(valid).buffers()[1]
    return pa.Array.from_buffers(kind, len(valid), [mask, pa.py_buffer(offsets), pa.py_buffer(data)])


def framed(schema_id: int, fields: list[tuple[str, str]]) -> Column:
    """Framed record (header and body) of the given columns, ``(name, avro type)`` in wire order."""
    if not 0 <= int(schema_id) < 2**31:
        raise ValueError(f"schema id out of range: {schema_id}")
    kinds = [kind for _, kind in fields]
    if unknown := set(kinds) - set(SPARK_TYPES):
        raise ValueError(f"unsupported Avro types {unknown}; only {list(SPARK_TYPES)}")

    def encode(*columns: pa.Array) -> pa.Array:
        return encode_records(int(schema_id), kinds, columns)

    return F.arrow_udf(encode, "binary")(*[F.col(quote(name)).cast(SPARK_TYPES[kind]) for name, kind in fields])


def framed_string(schema_id: int, column: str) -> Column:
    """Framed Avro ``string`` (a record key such as the trade symbol)."""
    return framed(schema_id, [(column, "string")])


# --------------------------------------------------------------------------
# Schemas
# --------------------------------------------------------------------------


def record_fields(schema_json: str) -> list[tuple[str, str, object]]:
    """``(name, type, default)`` of a flat Avro record schema.

    ``default`` is ``None`` when the field has none.  Nested, union and
    logical types are refused: the trade logs never use them.
    """
    schema = json.loads(schema_json)
    if isinstance(schema, str) or schema.get("type") != "record":
        raise ValueError("not a record schema")
    out = []
    for f in schema["fields"]:
        typ = f["type"]
        if typ not in SPARK_TYPES:
            raise ValueError(f"unsupported Avro type {typ!r} in field {f['name']!r}")
        out.append((f["name"], typ, f.get("default")))
    return out


# --------------------------------------------------------------------------
# Decoding
# --------------------------------------------------------------------------


def header_ok(value: str) -> Column:
    """True when a framed value has at least five bytes and starts with a zero byte."""
    v = quote(value)
    return F.expr(f"coalesce(octet_length({v}) >= 5 AND substring({v}, 1, 1) = X'00', false)")


def header_schema_id(value: str) -> Column:
    """Schema id in bytes 2-5 of a framed value, null when the header is malformed."""
    v = quote(value)
    return F.expr(
        f"if(coalesce(octet_length({v}) >= 5 AND substring({v}, 1, 1) = X'00', false), "
        f"cast(conv(hex(substring({v}, 2, 4)), 16, 10) as bigint), null)"
    ).cast("bigint")


def _read_varints(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number from each place and its width in bytes; width 0 where there is none before ``end``."""
    places = at[:, None] + np.arange(_LONGEST_VARINT)
    found = np.where(places < end[:, None], data[np.minimum(places, len(data) - 1)], 255)
    last = found < 128
    width = np.where(last.any(axis=1), last.argmax(axis=1) + 1, 0)
    groups = (found & 127).astype(np.uint64) << _SHIFTS
    raw = np.where(np.arange(_LONGEST_VARINT) < width[:, None], groups, np.uint64(0)).sum(axis=1, dtype=np.uint64)
    return (raw >> np.uint64(1)).view(np.int64) ^ -(raw & np.uint64(1)).view(np.int64), width


def decode_records(
    values: pa.Array, writers: dict[int | None, list[tuple[str, str, object]]], reader: list[tuple[str, str, object]]
) -> pa.StructArray:
    """``body_ok`` and the reader's fields of framed records.

    A body is read under the writer schema that its header names (the one under
    None reads those of any id) and must be exactly one record of it.  Fields
    that the writer lacks take the reader's default.  Without ``body_ok`` all
    fields are null.
    """
    data, edges = _bytes_of(values)
    start, end, rows = edges[:-1], edges[1:], len(values)
    framed_ok = values.is_valid().to_numpy(zero_copy_only=False) & (end - start >= _HEADER)
    if not len(data):
        data = np.zeros(1, np.uint8)
    head = data[np.minimum(start[:, None] + np.arange(_HEADER), len(data) - 1)].astype(np.int64)
    framed_ok &= head[:, 0] == 0
    ids = head[:, 1:] @ np.array([1 << 24, 1 << 16, 1 << 8, 1])
    ok = np.zeros(rows, bool)
    # a text is kept as its place and length until the end
    found = {name: np.zeros((rows, 2) if kind == "string" else rows, np.float64 if kind == "double" else np.int64) for name, kind, _ in reader}
    given = {name: np.zeros(rows, bool) for name, _, _ in reader}
    for schema_id, fields in writers.items():
        mine = np.flatnonzero(framed_ok & (True if schema_id is None else ids == schema_id))
        at, stop, good = start[mine] + _HEADER, end[mine], np.ones(len(mine), bool)
        for name, kind, _ in fields:
            if kind == "double":
                good &= at + 8 <= stop
                places = np.minimum(at[:, None] + np.arange(8), len(data) - 1)
                read, at = np.ascontiguousarray(data[places]).view("<f8").ravel(), at + 8
            else:
                read, width = _read_varints(data, at, stop)
                good &= width > 0
                at = at + width
                if kind == "string":
                    good &= (read >= 0) & (read <= stop - at)
                    length = np.where(good, read, 0)
                    read, at = np.stack([at, length], axis=1), at + length
            if name in found:
                found[name][mine] = read
                given[name][mine] = True
        ok[mine] = good & (at == stop)
    columns = [pa.array(ok)]
    for name, kind, default in reader:
        here, column = ok & given[name], found[name]
        if kind == "string":
            lengths = np.where(here, column[:, 1], 0)
            column = _variable(pa.string(), data[_from_to(column[:, 0], lengths)], np.cumsum(lengths), here)
        else:
            column = pa.array(column, _ARROW_TYPES[kind], mask=~here)
        if default is not None and not here.all():
            column = pc.if_else(pa.array(ok & ~given[name]), pa.scalar(default, column.type), column)
        columns.append(column)
    return pa.StructArray.from_arrays(columns, ["body_ok", *(name for name, _, _ in reader)])


def decoded(value: str, writers: dict, reader: list[tuple[str, str, object]]) -> Column:
    """The struct of :func:`decode_records` for each value of a column."""

    def decode(values: pa.Array) -> pa.Array:
        return decode_records(values, writers, reader)

    fields = ", ".join(f"{quote(name)}: {SPARK_TYPES[kind]}" for name, kind, _ in reader)
    return F.arrow_udf(decode, f"struct<body_ok: boolean, {fields}>")(F.col(quote(value)))


def barrier(df: DataFrame, name: str) -> DataFrame:
    """Stop filters from being pushed below this point, and count the rows passing it.

    Spark does not push predicates through an observation node, so a filter
    on decoded columns runs on the decoded rows instead of carrying another
    copy of the decoder.  The row count is published as the observed metric.
    """
    import uuid

    return df.observe(f"{name}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def decode_string_key(df: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: the text of a framed string key; null when the key is null or does not parse."""
    field = [("text", "string", None)]
    return df.withColumn(out, decoded(key, {None: field}, field)["text"])
