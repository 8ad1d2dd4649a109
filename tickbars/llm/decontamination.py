"""Benchmark passages in a corpus.

An item's text is cut into windows of consecutive words.  A window can only
occur where all of its shingles (three words in a row) do, so it is enough to
look for the one that the whole corpus holds least often: the prefix of the
window's shingles in order of rarity.  Where that shingle stands in a
document, its place in the window gives the only possible start; the window
must fit between the document's ends, and then every word is compared.

Items are taken in blocks of bounded size, each of which goes over all
documents, so a benchmark of any size works in the same memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import alnum_words, text_rows

SHINGLE = 3
_FOUND = "doc_id long, content long, n_words long, spans binary, items array<string>"


class Windows:
    """The windows of some items, with words as numbers from 1 on (0 is any other word, and fills short windows).

    All items' words stand in one array, and a window is a place in it, so the
    index takes little more memory than the items' words.
    """

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        self.numbers: dict[bytes, int] = {}
        self.width = width
        pieces, sizes, named = [], [], []
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in alnum_words(text)]
            if words:
                named.append(item)
                sizes.append(len(words))
                pieces.append(np.array(words + [0] * (width - len(words)), np.int32))
        self.items: list[str] = named
        self.text = np.concatenate([np.zeros(0, np.int32), *pieces])
        size = np.array(sizes, np.int64)
        room = np.maximum(size, width)
        begin = np.cumsum(room) - room
        starts, owner = _ranges(begin, room - width + 1)
        _, first, same = np.unique(self._names()[starts], return_index=True, return_inverse=True)
        #: where each different window stands, and how many words it has
        self.at, self.lengths = starts[first], np.minimum(size[owner[first]], width)
        #: numbers of the items that hold each window, one window after another
        pairs = np.unique(same * max(1, len(named)) + owner)
        self.owner = pairs % max(1, len(named))
        self.owned = np.searchsorted(pairs // max(1, len(named)), np.arange(len(first) + 1))
        # windows with fewer words than a shingle have one shorter shingle
        self.spans = np.unique(np.minimum(self.lengths, SHINGLE)).tolist()
        held, _ = _ranges(begin, np.maximum(size - SHINGLE + 1, 1))
        self.shingles, which = np.unique(self.codes(np.append(self.text, [0] * SHINGLE), SHINGLE)[held], return_inverse=True)
        self.shingle_at = np.zeros(len(self.text), np.int32)
        self.shingle_at[held] = which

    def _names(self) -> np.ndarray:
        """A number for the ``width`` words from each place on; equal words have equal numbers, others do not."""
        name, span = self.text.astype(np.int64), 1
        while span < self.width and len(name):
            step = min(span, self.width - span)
            pair = name[:-step] * (name.max() + 1) + name[step:]
            name, span = np.unique(pair, return_inverse=True)[1], span + step
        return name

    def codes(self, words: np.ndarray, span: int) -> np.ndarray:
        """One number for each shingle of ``span`` words; two share one only beyond two million different words."""
        base, count = len(self.numbers) + 1, max(0, len(words) - span + 1)
        code = np.zeros(count, np.int64)
        for k in range(SHINGLE):
            code = code * base + (words[k : k + count] if k < span else 0)
        return code

    def read(self, text: bytes | None) -> np.ndarray:
        get = self.numbers.get
        return np.array([get(w, 0) for w in alnum_words(text)], np.int64)

    def count(self, text: bytes | None) -> np.ndarray:
        """Which shingles the text holds, once for each time, as places in ``shingles``."""
        words = self.read(text)
        return np.concatenate([np.zeros(0, np.int64), *(_places(self.shingles, self.codes(words, n))[1] for n in self.spans)])

    def index(self, counts: np.ndarray) -> None:
        """Choose each window's rarest shingle; windows that lack one in the corpus are left out."""
        rank = np.zeros(len(counts), np.int64)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        best, place = np.full(len(self.at), len(counts)), np.zeros(len(self.at), np.int64)
        for k in range(max(1, self.width - SHINGLE + 1)):
            holds = np.flatnonzero(k < np.maximum(self.lengths - SHINGLE + 1, 1))
            now = rank[self.shingle_at[self.at[holds] + k]]
            less = now < best[holds]
            best[holds[less]], place[holds[less]] = now[less], k
        which = self.shingle_at[self.at + place]
        order = np.argsort(which, kind="stable")
        self.window = order[counts[which[order]] > 0]
        self.place = place[self.window]
        self.rare, self.first, self.many = np.unique(self.shingles[which[self.window]], return_index=True, return_counts=True)
        del self.shingle_at

    def find(self, text: bytes | None) -> tuple[int, np.ndarray, list[str]]:
        """Number of words, rows (first word, end) where windows stand, and their items."""
        words = self.read(text)
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for span in self.spans:
            at, which = _places(self.rare, self.codes(words, span))
            entry, found = _ranges(self.first[which], self.many[which])
            start, window = at[found] - self.place[entry], self.window[entry]
            fits = (start >= 0) & (start + self.lengths[window] <= len(words)) & (np.minimum(self.lengths[window], SHINGLE) == span)
            start, window = start[fits], window[fits]
            for k in range(self.width if len(start) else 0):
                beyond = k >= self.lengths[window]
                same = beyond | (words[np.minimum(start + k, len(words) - 1)] == self.text[self.at[window] + k])
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
        start, window = np.concatenate(starts), np.concatenate(windows)
        held = np.unique(window)
        owners, _ = _ranges(self.owned[held], self.owned[held + 1] - self.owned[held])
        items = sorted({self.items[i] for i in np.unique(self.owner[owners]).tolist()})
        return len(words), np.stack([start, start + self.lengths[window]], axis=1), items


def _ranges(first: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges that begin at ``first`` and hold ``many``, and which range each is from."""
    which = np.repeat(np.arange(len(many)), many)
    return np.arange(len(which)) + (first - np.cumsum(many) + many)[which], which


def _places(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``codes`` holds values of the sorted array ``known``, and which."""
    if not len(known) or not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    which = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    at = np.flatnonzero(known[which] == codes)
    return at, which[at]


def _joined(spans: np.ndarray) -> np.ndarray:
    """Overlapping or touching spans as one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > ends[:-1]])) if len(spans) else np.zeros(0, np.int64)
    return np.stack([spans[new, 0], ends[np.append(new[1:], len(spans)) - 1]], axis=1) if len(spans) else spans


def contamination(documents: DataFrame, items: DataFrame, width: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """``doc_id, n_words, spans, items``: where windows of benchmark items stand in each document.

    Words are lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII
    characters.  ``items(item_id, text)`` gives windows of ``width`` words; an
    item with fewer words is one window, one without words none.  ``spans``
    are arrays of ``first`` and ``end`` (exclusive) word numbers, apart from
    each other; ``items`` are the ids, as text in ascending order, of items
    with a window in the document.  Null and empty texts have no words.  Rows
    that repeat both ``doc_id`` and text give one row; rows without
    ``doc_id`` are kept.
    """
    spark, rows = documents.sparkSession, text_rows(documents)
    named = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = named.agg(F.sum(F.octet_length("text").cast("long")).alias("n")).first()["n"] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = []
    for block in range(blocks):
        mine = named.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).where("item_id is not null and text is not null")
        windows = Windows([(r["item_id"], bytes(r["text"])) for r in mine.collect()], width)
        shared = spark.sparkContext.broadcast(windows)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.shingles), np.int64)
            for batch in batches:
                for text in batch.column(1):
                    np.add.at(total, shared.value.count(text.as_py()), 1)
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["shingle", "n"])

        counts = np.zeros(len(windows.shingles), np.int64)
        # one row per shingle of the block
        seen = rows.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
        counts[seen["shingle"].to_numpy()] = seen["n"].to_numpy()
        windows.index(counts)
        indexed = spark.sparkContext.broadcast(windows)

        def find(batches: Iterator[pa.RecordBatch], indexed=indexed) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [t.as_py() for t in batch.column(1)]
                n, spans, names = zip(*(indexed.value.find(t) for t in texts), strict=True) if texts else ((), (), ())
                content = pa.array([xxhash.xxh64_intdigest(t or b"") - (1 << 63) for t in texts], pa.int64())
                packed = pa.array([_joined(s).tobytes() for s in spans], pa.binary())
                yield pa.record_batch([batch.column(0), content, pa.array(n, pa.int64()), packed, pa.array(names, pa.list_(pa.string()))], ["doc_id", "content", "n_words", "spans", "items"])

        found.append(rows.mapInArrow(find, _FOUND))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [_joined(np.frombuffer(b"".join(x), np.int64).reshape(-1, 2)) for x in batch.column(2).to_pylist()]
            structs = [[{"first": a, "end": b} for a, b in s.tolist()] for s in spans]
            yield pa.record_batch([*batch.columns[:2], pa.array(structs, kind), batch.column(3)], ["doc_id", "n_words", "spans", "items"])

    each = reduce(DataFrame.union, found).groupBy("doc_id", "content").agg(
        F.first("n_words").alias("n_words"),
        F.collect_set("spans").alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return each.drop("content").mapInArrow(
        join, "doc_id long, n_words long, spans array<struct<first: long, end: long>>, items array<string>"
    )


def without_contaminated(documents: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The rows in whose text no window of an item stands; all columns stay.

    Each row is judged by its own text, whatever other rows have its ``doc_id``,
    and items without an ``item_id`` count like any other.
    """
    row = F.xxhash64(documents["doc_id"], documents["text"])
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    found = contamination(documents.select(row.alias("doc_id"), "text"), named, width)
    hit = found.where(F.size("items") > 0).select(F.col("doc_id").alias("hit")).distinct()
    return documents.join(hit, row == hit["hit"], "left_anti")
