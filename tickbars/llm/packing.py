"""Documents packed into training sequences of a fixed length, with little room left over.

Each sequence is filled by minimum bin slack: it takes the longest piece that
is left and, by a subset-sum table kept as one bit per possible length, the
combination of other pieces that fills the rest best; these pieces are then
gone.  Only how many pieces there are of each length matters for that, so the
driver plans on at most one number per length, and repeats a combination for
as many sequences as the pieces allow.  The plan stays as small for any corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.text import text_rows
from tickbars.llm.tokens import shared_encoder
from tickbars.session import run_dir

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fullest(counts: dict[int, int], room: int) -> Counter:
    """How many of each length fill ``room`` best; longer pieces are tried first."""
    steps, reach = [], [1]
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, many = min(counts[length], room // length), 1
        while left:
            take = min(many, left)
            steps.append((length, take))
            reach.append((reach[-1] | reach[-1] << length * take) & ((2 << room) - 1))
            left, many = left - take, many * 2
        if reach[-1] >> room:
            break
    filled, chosen = reach[-1].bit_length() - 1, Counter()
    for (length, take), before in zip(reversed(steps), reversed(reach[:-1]), strict=True):
        if not before >> filled & 1:
            chosen[length] += take
            filled -= length * take
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first, each, sequence, offset): of the pieces of a length, numbered from 0, those from
    ``first`` on go to sequences from ``sequence`` on, ``each`` to a sequence, side by side from ``offset``."""
    left, used, rows, sequence = dict(counts), Counter(), [], 0
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = fullest({k: n for k, n in rest.items() if n}, capacity - longest) + Counter([longest])
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, each in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], each, sequence, offset))
            used[length] += times * each
            offset += length * each
            left[length] -= times * each
            if not left[length]:
                del left[length]
        sequence += times
    return rows


def pack_sequences(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` of each piece of a document.

    Every text is encoded whole and ended with ``end_id``.  A document of more
    than ``capacity`` tokens is cut into pieces of that length, the last of
    which may be shorter; others are one piece.  ``start`` is the piece's place
    in its document, ``offset`` its place in its sequence, where pieces follow
    each other without gaps.  Null and empty texts are one end id.  Repeated
    rows are packed each, with their ``doc_id`` (or null).
    """
    spark, encoder, end = documents.sparkSession, shared_encoder(documents.sparkSession, tokenizer_path), np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = encoder(), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            texts = words.encode(batch.column(1))
            for doc, found in zip(batch.column(0).to_pylist(), texts, strict=True):
                ids = found.tobytes() + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            kinds = (pa.int64(), pa.int32(), *[pa.int64()] * 5)
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.record_batch([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    work = run_dir(spark, "packing")
    text_rows(documents).mapInArrow(cut, f"{_PIECE}, task long, nth long").write.parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")

    # number the pieces of a length through all tasks
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).select(
        *[c.split()[0] for c in _PIECE.split(", ")], (F.col("before") + F.col("nth")).alias("number")
    )

    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # lengths in the high bits, so that one sorted array serves all of them
        firsts = (slots[:, 0] << 44) + slots[:, 1]
        for batch in batches:
            length, number = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            _, first, each, sequence, offset = slots[np.searchsorted(firsts, (length << 44) + number, "right") - 1].T
            turn, side = np.divmod(number - first, each)
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence + turn), pa.array(offset + side * length)], [*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.mapInArrow(place, f"{_PIECE}, sequence_id long, offset long")
