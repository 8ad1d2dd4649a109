"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Fingerprints within two bits are found through the perfect binary Golay code.
A 23-bit value lies within three bits of exactly one of the 4096 codewords.
The codewords nearest to a value and to its 23 one-bit neighbours are one or
six; two values at most two bits apart have a common one-bit neighbour (or are
one), so they share one of these codewords.

The 64 bits are cut into three segments.  Two differing bits leave at least
one segment untouched, so a key joins one segment's exact bits with a codeword
of the next segment: about 16 keys per fingerprint, each as selective as 33
bits.  Fingerprints that meet no other under any key are done.  The others are
verified: two lie within two bits exactly when some value is within one bit of
both, and at most 65 fingerprints surround a value, so links are read off
groups of bounded size, never off all pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.components import connected_components
from tickbars.llm.text import text_rows
from tickbars.session import run_dir

#: Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b101011100011
#: First bit and width of the fingerprint's segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> bytes:
    """Eight bytes: a bit is set if it is set in over half of the shingles' XXH64 values.

    Words are separated by ASCII white space, and A-Z are lower-cased.  A text
    with fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return bytes(8)
    digest, total = xxhash.xxh64_digest, max(1, len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, total, _SHINGLES_AT_ONCE):
        piece = words[at : at + _SHINGLES_AT_ONCE + shingle - 1]
        runs = zip(*(piece[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [piece]
        packed = b"".join([digest(s, SEED) for s in map(b" ".join, runs)])
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, 64)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return np.packbits(2 * counts > total).tobytes()


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(fingerprint(t.as_py(), shingle) for t in batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(np.frombuffer(found, ">i8").astype(np.int64))], ["doc_id", "bits"])

    return text_rows(documents).mapInArrow(run, "doc_id long, bits long")


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator."""
    left = values.copy()
    for bit in range(22, 10, -1):
        left ^= ((left >> bit) & 1) * (GOLAY << (bit - 11))
    return left


def codewords(values: np.ndarray) -> np.ndarray:
    """One row per 23-bit value: 24 numbers (of codewords) nearest to it and to its one-bit neighbours."""
    flips = np.concatenate([[0], 1 << np.arange(23)]).astype(np.int64)
    one, two = flips[1:], [a | b for i, a in enumerate(flips) for b in flips[i + 1 :]]
    errors = np.unique(np.array([a | b for a in two for b in one] + [*flips, *two], np.int64))
    nearest = np.zeros(2048, np.int64)
    nearest[_syndromes(errors)] = errors
    around = values[:, None] ^ flips
    return (around ^ nearest[_syndromes(around)]) >> 11


def segment_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: one segment's exact bits with each codeword near the next segment."""
    rows, keys = [], []
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    for k, part in enumerate(parts):
        near = np.sort(codewords(parts[(k + 1) % len(parts)]), axis=1)
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append((k << 40) | (part[row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, keys = segment_keys(batch.column(0).to_numpy().view(np.uint64))
        yield pa.record_batch([pa.array(keys), batch.column(0).take(pa.array(rows))], ["key", "bits"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    flips = np.concatenate([[0], np.uint64(1) << np.arange(64, dtype=np.uint64)]).astype(np.uint64)
    for batch in batches:
        points = (batch.column(0).to_numpy().view(np.uint64)[:, None] ^ flips).ravel().view(np.int64)
        node = np.repeat(batch.column(1).to_numpy(), len(flips))
        yield pa.record_batch([pa.array(points), pa.array(node)], ["point", "node"])


def near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most two bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  ``fingerprint`` has 16 hexadecimal digits.  Null
    and empty texts have fingerprint zero and are linked like any other.
    Repeated rows give repeated results; rows without ``doc_id`` are kept, with
    their group's component if it has a ``doc_id``.
    """
    spark = documents.sparkSession
    work = run_dir(spark, "simhash")
    fingerprints(documents, shingle).write.parquet(f"{work}/fingerprints")
    rows = spark.read.parquet(f"{work}/fingerprints")

    # exact copies are one node: the smallest doc_id with that fingerprint
    rows.groupBy("bits").agg(F.min("doc_id").alias("node")).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")
    keys = nodes.where(F.col("node").isNotNull()).select("bits").mapInArrow(_keys, "key long, bits long")
    shared = keys.groupBy("key").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low < high")
    met = keys.join(shared.select("key"), "key").select("bits").distinct()
    points = nodes.join(met, "bits").select("bits", "node").mapInArrow(_neighbours, "point long, node long")
    links = points.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("point")).alias("b"))
    groups = connected_components(links.where("a > b"), f"{work}/links")

    named = nodes.join(groups, "node", "left").select(
        F.col("bits").alias("of"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(named, F.col("bits") == F.col("of"), "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents without near-duplicates of one with a smaller ``doc_id``; all columns stay.

    Rows without ``doc_id`` stay, and so do repeated rows of a document that stays.
    """
    extra = near_duplicates(documents, shingle).where(F.col("doc_id") != F.col("component_id"))
    extra = extra.select(F.col("doc_id").alias("id")).distinct()
    return documents.join(extra, documents["doc_id"] == extra["id"], "left_anti")
