"""Repeated passages, found by recompression.

Recompression shortens a sequence in turns: runs of one symbol become one
symbol, and then neighbours of which the first falls in one half of the
alphabet and the second in the other become one.  New symbols and halves
follow from hashes of what they stand for, so that every task gives equal runs
and pairs the same name.  What a symbol stands for and whether it arises
depends on a few words around it only.  So equal passages have equal symbols
inside, wherever they stand.

Each window of words has an anchor: of the symbols that its own words settle,
one of the highest level, and of these the smallest.  Equal windows have equal
anchors.  A first exchange reveals the anchors that several documents share;
a second one compares the names of the windows around those alone.

Documents are dealt to parts, and symbols to buckets.  A part sends each
bucket one array, and gets one bit for each of its symbols back, in the same
order.  So the exchanged rows are few, and however often a passage occurs, a
part asks for it once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import parts_of, text_rows

_FAR = np.int64(1) << 40
_AT_ONCE = 1 << 14
_ASK = "bucket int, part int, names binary, docs binary"
_ANSWER = "part int, bucket int, kind int, bits binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Symbols:
    """A sequence of symbols: names, first words, and the span of words that settles each (``low`` to ``high``)."""

    def __init__(self, name, first, low, high, text):
        self.name, self.first, self.low, self.high, self.text = name, first, low, high, text

    def _around(self) -> tuple[np.ndarray, np.ndarray]:
        """``low`` of the symbol before and ``high`` of that after; far away where a text begins or ends."""
        before, after = np.full(len(self.name), -_FAR), np.full(len(self.name), _FAR)
        same = self.text[1:] == self.text[:-1]
        before[1:][same], after[:-1][same] = self.low[:-1][same], self.high[1:][same]
        return before, after

    def runs(self) -> Symbols:
        """Runs of one symbol become one symbol."""
        start = np.ones(len(self.name), bool)
        start[1:] = (self.name[1:] != self.name[:-1]) | (self.text[1:] != self.text[:-1])
        at = np.flatnonzero(start)
        length = np.diff(np.append(at, len(start)))
        before, after = self._around()
        name = np.where(length > 1, _mix(self.name[at] + length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), self.name[at])
        return Symbols(name, self.first[at], before[at], after[at + length - 1], self.text[at])

    def pairs(self, turn: int) -> Symbols:
        """Neighbours become one symbol where the first is in one half of the alphabet and the second in the other."""
        half = (_mix(self.name + np.uint64(turn)) >> np.uint64(17)) & np.uint64(1) == 1
        opens = np.zeros(len(half), bool)
        opens[:-1] = half[:-1] & ~half[1:] & (self.text[1:] == self.text[:-1])
        closes = np.zeros(len(half), bool)
        closes[1:] = opens[:-1]
        at = np.flatnonzero(~closes)
        pair, after_at = opens[at], np.minimum(at + 1, len(half) - 1)
        before, after = self._around()
        name = np.where(pair, _mix(self.name[at] * np.uint64(0x9E3779B97F4A7C15) + self.name[after_at]), self.name[at])
        # a symbol that stays single is settled by the neighbour it might have joined
        low = np.where(pair | half[at], self.low[at], np.minimum(self.low[at], before[at]))
        high = np.where(pair, self.high[after_at], np.where(half[at], np.maximum(self.high[at], after[at]), self.high[at]))
        return Symbols(name, self.first[at], low, high, self.text[at])


def window_names(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit name for each run of ``width`` words."""
    count, name = max(0, len(words) - width + 1), np.uint64(0)
    factors = _mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(width):
        name = name + words[k : k + count] * factors[k]
    return _mix(name)


def anchors(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """The anchor of the window that starts at each word (meaningless where it would leave the text)."""
    count, top = len(words), np.uint64(2**64 - 1)
    place = np.arange(count)
    now = Symbols(words, place, place, place + 1, text)
    levels = [now]
    for turn in range(max(0, width.bit_length() - 2)):
        now = now.runs().pairs(turn)
        levels.append(now)
    best = np.full(count, top)
    for level in reversed(levels):
        name, low, high = np.full(count + width, top), np.full(count + width, -_FAR), np.full(count + width, _FAR)
        name[level.first], low[level.first], high[level.first] = level.name, level.low, level.high
        # blocks that stay in the processor's cache while each start is compared with its window's symbols
        for at in range(0, count, _AT_ONCE):
            mine = best[at : at + _AT_ONCE]
            if (mine != top).all():
                continue
            place, found = np.arange(at, at + len(mine)), np.full(len(mine), top)
            for k in range(width):
                here = slice(at + k, at + k + len(mine))
                settled = (low[here] >= place) & (high[here] <= place + width)
                np.minimum(found, name[here], out=found, where=settled)
            np.copyto(mine, found, where=mine == top)
    return best


class Part:
    """Some documents' words and windows."""

    def __init__(self, table: pa.Table, width: int):
        order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
        self.doc_ids = table["doc_id"].to_numpy()[order]
        self.words = [(t.as_py() or b"").split() for t in table["text"].take(pa.array(order))]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        digest = xxhash.xxh64_digest
        named = b"".join([digest(w) for words in self.words for w in words])
        self.names = np.frombuffer(named, ">u8").astype(np.uint64)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        ends = np.repeat(np.cumsum(self.sizes), self.sizes)
        #: first words of all windows
        self.starts = np.flatnonzero(np.arange(len(ends)) + width <= ends)
        self.docs = self.doc_ids[self.text[self.starts]]
        self.width = width
        #: anchors, each once for the windows in a row that have it, and which of them each window has
        found, new = anchors(self.names, self.text, width)[self.starts], np.ones(len(self.starts), bool)
        new[1:] = (found[1:] != found[:-1]) | (self.docs[1:] != self.docs[:-1])
        self.anchors, self.anchor_docs, self.anchor = found[new], self.docs[new], np.cumsum(new) - 1

    def windows(self) -> np.ndarray:
        return window_names(self.names, self.width)[self.starts] if len(self.starts) else np.zeros(0, np.uint64)


def _asked(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names in order, the smallest and the largest document of each, and where each name went."""
    unique, first, back = np.unique(names, return_index=True, return_inverse=True)
    last = np.zeros(len(unique), np.int64)
    last[back] = np.arange(len(names))  # names stand in order of documents
    return unique, docs[first], docs[last], back


def _bucket(names: np.ndarray, buckets: int) -> np.ndarray:
    return (_mix(names + np.uint64(99)) % np.uint64(buckets)).astype(np.int64)


def _answers(table: pa.Table, kind: int) -> dict[int, np.ndarray]:
    rows = zip(table["kind"].to_pylist(), table["bucket"].to_pylist(), table["bits"].to_pylist(), strict=True)
    return {b: np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool) for k, b, bits in rows if k == kind}


def _told(names: np.ndarray, answers: dict[int, np.ndarray], buckets: int) -> np.ndarray:
    """The answer for each of the distinct names, from the buckets that were asked."""
    bucket, out = _bucket(names, buckets), np.zeros(len(names), bool)
    order = np.argsort(bucket, kind="stable")
    which, start, many = np.unique(bucket[order], return_index=True, return_counts=True)
    for b, at, n in zip(which.tolist(), start.tolist(), many.tolist(), strict=True):
        out[order[at : at + n]] = answers[b][:n]
    return out


def _ask(part: int, names: np.ndarray, docs: np.ndarray, buckets: int) -> pa.Table:
    bucket = _bucket(names, buckets)
    order = np.argsort(bucket, kind="stable")
    which, start, many = np.unique(bucket[order], return_index=True, return_counts=True)
    pieces = [order[at : at + n] for at, n in zip(start.tolist(), many.tolist(), strict=True)]
    return pa.table({
        "bucket": pa.array(which, pa.int32()),
        "part": pa.array(np.full(len(which), part), pa.int32()),
        "names": pa.array([names[x].tobytes() for x in pieces], pa.binary()),
        "docs": pa.array([docs[x].tobytes() for x in pieces], pa.binary()),
    })


def repeated_words(documents: DataFrame, width: int = 13, part_bytes: int = 8 << 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: texts without passages of documents with a smaller ``doc_id``.

    Words are separated by ASCII white space.  A word goes if it lies in a run
    of ``width`` words that also stands in a document with a smaller
    ``doc_id``; all runs are judged on the texts as given.  The words that
    stay are joined by single spaces.  Null and empty texts have no words.  Rows
    with the same ``doc_id`` do not count as earlier than each other; rows
    without one stay whole and count for no other.
    """
    rows = text_rows(documents)
    parts = parts_of(documents, part_bytes)
    known = rows.where("doc_id is not null").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))

    def reveal(table: pa.Table) -> pa.Table:
        part = Part(table, width)
        names, low, high, _ = _asked(part.anchors, part.anchor_docs)
        # an anchor that one document holds alone matters only if another part has it too
        return _ask(table["part"][0].as_py(), names, (low != high).astype(np.int8), parts)

    def shared(table: pa.Table) -> pa.Table:
        names = [np.frombuffer(x, np.uint64) for x in table["names"].to_pylist()]
        several = [np.frombuffer(x, np.int8) for x in table["docs"].to_pylist()]
        _, back, many = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
        here = np.bincount(back, np.concatenate(several), len(many)) > 0
        return _reply(table, (here | (many > 1))[back], names, 0)

    def compare(key, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return _ask(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), parts)
        part = Part(left, width)
        names, low, _, _ = _asked(*_suspects(part, right)[1:])
        return _ask(key[0].as_py(), names, low, parts)

    def _suspects(part: Part, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows whose anchors several documents share: places, names, documents."""
        unique, _, _, back = _asked(part.anchors, part.anchor_docs)
        at = np.flatnonzero(_told(unique, _answers(answers, 0), parts)[back][part.anchor])
        return at, part.windows()[at], part.docs[at]

    def earlier(table: pa.Table) -> pa.Table:
        names = [np.frombuffer(x, np.uint64) for x in table["names"].to_pylist()]
        docs = np.concatenate([np.frombuffer(x, np.int64) for x in table["docs"].to_pylist()])
        _, back = np.unique(np.concatenate(names), return_inverse=True)
        least = np.full(back.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, back, docs)
        return _reply(table, least[back] < docs, names, 1)

    def _reply(table: pa.Table, bits: np.ndarray, names: list[np.ndarray], kind: int) -> pa.Table:
        ends = np.cumsum([len(x) for x in names])[:-1]
        return pa.table({
            "part": table["part"],
            "bucket": table["bucket"],
            "kind": pa.array(np.full(table.num_rows, kind), pa.int32()),
            "bits": pa.array([np.packbits(x).tobytes() for x in np.split(bits, ends)], pa.binary()),
        })

    def remove(key, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return _kept([], [], [], [])
        part = Part(left, width)
        at, names, docs = _suspects(part, right)
        unique, low, _, back = _asked(names, docs)
        seen = (_told(unique, _answers(right, 1), parts))[back] | (low[back] < docs)
        edge = np.zeros(len(part.names) + 1, np.int64)
        start = part.starts[at[seen]]
        np.add.at(edge, start, 1)
        np.add.at(edge, start + width, -1)
        gone = np.cumsum(edge)[:-1] > 0
        removed, texts, end = [], [], 0
        for words, size in zip(part.words, part.sizes.tolist(), strict=True):
            mine, end = gone[end : end + size], end + size
            removed.append(int(mine.sum()))
            texts.append(b" ".join([words[i] for i in np.flatnonzero(~mine)] if removed[-1] else words))
        return _kept(part.doc_ids, part.sizes, removed, texts)

    asked = known.groupBy("part").applyInArrow(reveal, _ASK)
    answers = asked.groupBy("bucket").applyInArrow(shared, _ANSWER)
    compared = known.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(compare, _ASK)
    told = compared.groupBy("bucket").applyInArrow(earlier, _ANSWER)
    done = known.groupBy("part").cogroup(answers.union(told).groupBy("part")).applyInArrow(remove, _KEPT)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(t.as_py() or b"").split() for t in batch.column(1)]
            table = _kept(batch.column(0), [len(w) for w in words], [0] * len(words), [b" ".join(w) for w in words])
            yield from table.to_batches()

    return done.union(rows.where("doc_id is null").mapInArrow(whole, _KEPT))


_KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


def _kept(doc_ids, sizes, removed, texts) -> pa.Table:
    return pa.table({
        "doc_id": pa.array(doc_ids, pa.int64()),
        "n_words": pa.array(sizes, pa.int64()),
        "n_removed": pa.array(removed, pa.int64()),
        "kept_text": pa.array([t.decode() for t in texts], pa.string()),
    })


