"""Token ids of a corpus in a compact binary format.

Tokens are renumbered by how often the whole corpus uses them, so that the
most frequent 256 take one byte, the next 65 280 two, and so on.  Each
document's data bytes are kept apart from its control bytes, which hold the
lengths of four numbers each, two bits a number.  A reader looks the control
bytes up in a table of 256 rows and needs no loop over tokens.

A store is a folder of two Parquet tables: ``ranks`` (rank, token, count) and
``shards``, whose files hold the documents in ascending order of ``doc_id``:
shard, place of the first token in the shard, number of tokens, control bytes
and data bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickbars.llm.text import text_rows
from tickbars.llm.tokens import shared_encoder
from tickbars.session import run_dir

#: The four lengths that each control byte stands for.
_LENGTHS = (1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)).astype(np.uint8)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    extra = ((numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)).astype(np.uint8)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = extra
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`pack` was given."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)[: ends[-1] if count else 0]
    return out.view("<u4").ravel()


def write_store(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text, end each document with ``end_id``, and write the store to ``path``.

    Null and empty texts have the end id alone.  Repeated rows are written
    each; rows without ``doc_id`` come first.
    """
    spark, encoder, end = documents.sparkSession, shared_encoder(documents.sparkSession, tokenizer_path), np.array([end_id], "<u4")
    # two bytes an id do for most vocabularies while rows are written and put in order
    narrow = np.min_scalar_type(max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id))
    names, used = ["doc_id", "ids", "used"], pa.list_(pa.struct([("token", pa.int64()), ("count", pa.int64())]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tail, total = encoder(), end.astype(narrow).tobytes(), np.zeros(0, np.int64)
        for batch in batches:
            ids = [x.astype(narrow).tobytes() + tail for x in words.encode(batch.column(1))]
            found = np.bincount(np.frombuffer(b"".join(ids), narrow), minlength=len(total))
            found[: len(total)] += total
            total = found
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), pa.nulls(len(ids), used)], names)
        # the last row of a task holds how often it met each token
        token = np.flatnonzero(total)
        pairs = pa.StructArray.from_arrays([pa.array(token), pa.array(total[token])], fields=list(used.value_type))
        counted = pa.ListArray.from_arrays(pa.array([0, len(token)], pa.int32()), pairs, type=used)
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), counted], names)

    work = run_dir(spark, "token_store")
    rows = text_rows(documents).mapInArrow(encode, "doc_id long, ids binary, used array<struct<token: long, count: long>>")
    rows.write.option("compression", "zstd").parquet(f"{work}/ids")
    encoded = spark.read.parquet(f"{work}/ids")

    counts = encoded.select(F.inline("used")).groupBy("token").agg(F.sum("count").alias("count"))
    # one row per token of the vocabulary, whatever the corpus's size
    ranks = sorted(((r["count"], r["token"]) for r in counts.collect()), key=lambda x: (-x[0], x[1]))
    table = [(i, token, count) for i, (count, token) in enumerate(ranks)]
    spark.createDataFrame(table, "rank long, token long, count long").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(max((t for _, t, _ in table), default=0) + 1, "<u4")
    rank[[t for _, t, _ in table]] = np.arange(len(table))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), narrow) for x in batch.column(1)]
            control, data = zip(*(pack(rank[x]) for x in ids), strict=True) if ids else ((), ())
            sizes = np.array([len(x) for x in ids], np.int64)
            ends = at + np.cumsum(sizes)
            columns = [np.full(len(ids), shard), ends - sizes, batch.column(0), sizes, pa.array(control, pa.binary()), pa.array(data, pa.binary())]
            at = int(ends[-1]) if len(ends) else at
            yield pa.record_batch([pa.array(x) for x in columns], ["shard", "place", "doc_id", "n_tokens", "control", "data"])

    # ids are put in order before they are compressed: finding the ranges reads the rows twice
    ordered = encoded.where(F.col("ids").isNotNull()).select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    packed = ordered.mapInArrow(compress, "shard long, place long, doc_id long, n_tokens long, control binary, data binary")
    packed.write.option("compression", "zstd").parquet(f"{path}/shards")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: tokens before the document, its own number of tokens, and the
    ids as little-endian unsigned 32-bit integers."""
    return _read(spark, path, "ids binary", lambda ids: ids.tobytes(), pa.binary())


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: as :func:`read_store`, with the CRC-32 of the bytes of ``ids``."""
    return _read(spark, path, "ids_crc32 long", lambda ids: zlib.crc32(ids.tobytes()), pa.int64())


def _read(spark: SparkSession, path: str, column: str, of, kind: pa.DataType) -> DataFrame:
    table = spark.read.parquet(f"{path}/ranks").orderBy("rank").select("token").collect()
    token = np.array([r["token"] for r in table], "<u4")
    shards = spark.read.parquet(f"{path}/shards")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, _, sizes, control, data = batch.columns
            found = [of(token[unpack(c.as_py(), d.as_py(), n)]) for c, d, n in zip(control, data, sizes.to_pylist(), strict=True)]
            yield pa.record_batch([*batch.columns[:4], pa.array(found, kind)], ["shard", "place", "doc_id", "n_tokens", column.split()[0]])

    rows = shards.select("shard", "place", "doc_id", "n_tokens", "control", "data").mapInArrow(
        decode, f"shard long, place long, doc_id long, n_tokens long, {column}"
    )
    # one row per shard
    before = shards.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        F.col("shard").alias("of"),
        (F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
    )
    return rows.join(before, F.col("shard") == F.col("of")).select(
        "doc_id", (F.coalesce("before", F.lit(0)) + F.col("place")).alias("start"), "n_tokens", column.split()[0]
    )
