"""Documents packed into training sequences that all hold the same mixture of sources.

Each source is a queue of tokens.  A round of deficit round-robin fills one
sequence: every queue is owed its share of the tokens, is served whole slices of
a few tokens, and what it is still owed (its deficit) goes on to the next
sequence.  The share is the source's part of all tokens, the only one at which
all queues last to the end.

What a queue has been served after any number of slices follows from a formula,
so a task finds the place of its own documents without running the rounds
before; deficits carry over from one task's documents to the next task's.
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

from tickbars.llm.tokens import shared_encoder
from tickbars.session import run_dir

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Sources with the most tokens have a queue each; all others share the last one.
QUEUES = 1024


class Rounds:
    """Who is served when: slices of all queues in the order in which they fill the sequences."""

    def __init__(self, tokens: list[int], capacity: int, piece: int):
        self.piece, self.capacity, self.turns = piece, capacity, capacity // piece
        slices = [n // piece for n in tokens]
        # products of slice numbers must be exact; beyond 64 bits, Python's own integers are
        self.kind = np.int64 if sum(slices) < 2**31 else object
        self.slices = np.array(slices, self.kind)
        self.left = np.append(np.cumsum(self.slices[::-1])[::-1], 0)
        self.full = int(self.left[0]) // self.turns
        # what fills no whole sequence: each queue's last tokens, one queue after another
        self.ends = np.concatenate(list(self.served(np.array([self.full])))) * piece
        rest = np.array(tokens, np.int64) - self.ends
        self.rest_at, total = np.cumsum(rest) - rest, int(rest.sum())
        lengths = [capacity] * (total // capacity) + [1 << k for k in reversed(range(capacity.bit_length())) if total % capacity >> k & 1]
        self.rest_edges = np.cumsum([0, *lengths])

    def served(self, sequence: np.ndarray) -> Iterator[np.ndarray]:
        """For each queue, how many slices it has been served before each sequence."""
        given = sequence.astype(self.kind) * self.turns
        for mine, left in zip(self.slices, self.left, strict=False):
            got = given * mine // max(left, 1)
            yield got.astype(np.int64)
            given = given - got

    def ahead(self, sequence: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Slices of other queues before the queue's own in its sequence, less those that it got earlier."""
        result, others = np.zeros(len(queue), np.int64), np.zeros(len(queue), np.int64)
        for q, (before, after) in enumerate(zip(self.served(sequence), self.served(sequence + 1), strict=True)):
            mine = queue == q
            result[mine] = others[mine] - before[mine]
            others += after - before
        return result

    def turn(self, queue: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """When the ``nth`` slice of a queue is served, counted over all queues."""
        at = np.zeros(len(nth), self.kind)
        for q in reversed(range(len(self.slices))):
            here, after = queue == q, queue > q
            at[here] = -(-(nth[here].astype(self.kind) + 1) * self.left[q] // max(self.slices[q], 1)) - 1
            if after.any():
                at[after] = at[after] * self.left[q] // self.left[q + 1]
        return at

    def places(self, queue: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where the tokens from ``first`` to before ``last`` of each queue go.

        Returns, for each piece, its row, its start in the queue, its length, its sequence and its place there.
        """
        head = np.minimum(last, np.maximum(first, self.ends[queue]))
        # slices of whole sequences
        low, many = first // self.piece, np.where(head > first, -(-head // self.piece) - first // self.piece, 0)
        row = np.repeat(np.arange(len(queue)), many)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + low[row]
        sequence = (self.turn(queue[row], nth) // self.turns).astype(np.int64)
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (sequence[1:] != sequence[:-1])
        row, nth, sequence = row[new], nth[new], sequence[new]
        start = np.maximum(first[row], nth * self.piece)
        stop = np.minimum(head[row], np.append(start[1:], 0))
        closing = np.append(row[1:] != row[:-1], True)[: len(row)]
        stop[closing] = head[row][closing]
        offset = self.ahead(sequence, queue[row]) * self.piece + start
        # what is left at the queue's end
        tail = np.flatnonzero(last > head)
        a = self.rest_at[queue[tail]] + head[tail] - self.ends[queue[tail]]
        b = a + last[tail] - head[tail]
        from_, to = np.searchsorted(self.rest_edges, a, "right") - 1, np.searchsorted(self.rest_edges, b, "left")
        cut = np.repeat(np.arange(len(tail)), to - from_)
        k = np.arange(len(cut)) - np.repeat(np.cumsum(to - from_) - (to - from_), to - from_) + from_[cut]
        p, q = np.maximum(a[cut], self.rest_edges[k]), np.minimum(b[cut], self.rest_edges[k + 1])
        return tuple(
            np.concatenate(x)
            for x in (
                (row, tail[cut]),
                (start, p - a[cut] + head[tail][cut]),
                (stop - start, q - p),
                (sequence, self.full + k),
                (offset, p - self.rest_edges[k]),
            )
        )


def mix_sequences(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, piece: int = 64, queues: int = QUEUES
) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` of each piece of a document.

    Every text is encoded whole and ended with ``end_id``; ``doc_tokens`` counts
    both.  ``start`` is the piece's place in its document, ``offset`` that in its
    sequence, where pieces follow each other without gaps.  All sequences but the
    last few are full; these have lengths of a power of two, so nothing is padded.
    A source's part of a full sequence is its part of all tokens, but for about
    two slices of ``piece`` tokens; ``capacity`` must be a power of two and a
    multiple of ``piece``.  Null and empty texts are one end id, rows without a
    source are a source of their own, and repeated rows are packed each.
    """
    spark, encoder = documents.sparkSession, shared_encoder(documents.sparkSession, tokenizer_path)
    work = run_dir(spark, "mixing")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = encoder(), TaskContext.get().partitionId(), Counter()
        kind = "<u2" if len(words.ends) <= 1 << 16 else "<u4"
        for batch in batches:
            ids, before = [], []
            for source, found in zip(batch.column(2).to_pylist(), words.encode(batch.column(1)), strict=True):
                ids.append(np.append(found, end_id).astype(kind).tobytes())
                before.append(seen[source])
                seen[source] += len(found) + 1
            columns = [batch.column(0), batch.column(2), pa.array([task] * len(ids)), pa.array(before, pa.int64()), pa.array(ids, pa.binary())]
            width = pa.array([int(kind[2])] * len(ids), pa.int32())
            yield pa.record_batch([*columns, width], ["doc_id", "source", "task", "before", "ids", "width"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), F.col("source").cast("string").alias("source"))
    rows.mapInArrow(encode, "doc_id long, source string, task long, before long, ids binary, width int").write.parquet(f"{work}/ids")
    stored = spark.read.parquet(f"{work}/ids")

    # one row for each task and source
    counts = stored.groupBy("source", "task").agg(F.sum(F.octet_length("ids") / F.col("width")).cast("long").alias("n"))
    counts.write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    largest = counts.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "source").limit(queues - 1).collect()
    numbers = spark.createDataFrame([(r["source"], q) for q, r in enumerate(largest)], "source string, queue int")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    queued = counts.join(numbers, same(counts, numbers), "left").select(counts["source"], "task", "n", F.coalesce("queue", F.lit(len(largest))).alias("queue"))
    rest = queued.where(F.col("queue") == len(largest)).agg(F.sum("n")).first()[0] or 0
    rounds = Rounds([*(r["n"] for r in largest), rest], capacity, piece)
    earlier = Window.partitionBy("queue").orderBy("task", "source").rowsBetween(Window.unboundedPreceding, -1)
    starts = queued.select("source", F.col("task").alias("of"), "queue", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, queue, first, texts = batch.column(0), batch.column(1).to_numpy(), batch.column(2).to_numpy(), batch.column(3)
            ids = [np.frombuffer(x.as_buffer(), f"<u{w}").astype("<u4") for x, w in zip(texts, batch.column(4).to_pylist(), strict=True)]
            sizes = np.array([len(x) for x in ids], np.int64)
            row, start, length, sequence, offset = rounds.places(queue, first, first + sizes)
            start = start - first[row]
            sums = [zlib.crc32(ids[i][a : a + n]) for i, a, n in zip(row.tolist(), start.tolist(), length.tolist(), strict=True)]
            columns = [docs.take(pa.array(row)), *map(pa.array, (start, length)), pa.array(sums, pa.int64()), *map(pa.array, (sizes[row], sequence, offset))]
            yield pa.record_batch(columns, [c.split()[0] for c in _PIECE.split(", ")])

    placed = stored.join(starts, same(stored, starts) & (stored["task"] == starts["of"]))
    return placed.select("doc_id", "queue", (F.col("before") + F.col("first")).alias("first"), "ids", "width").mapInArrow(place, _PIECE)
