"""Phrases whose words stand together more often than chance would have it.

A phrase is frequent only if the phrases inside it are.  So frequent words are
joined to pairs, frequent pairs that overlap to phrases of three words, and so
on.  Documents are read once, as parts of a few megabytes; from then on a part is
an array with a number at each place, the frequent phrase that starts there.

Phrases of a length are numbered by frequency, and pairs of numbers form tiles:
those in full tiles, where frequent phrases meet, are counted by direct address in
a dense table, the others as a sorted list of coordinates.  Spark adds up the
counts of all parts in buckets of pairs, and the pairs that are frequent are
numbered anew.  A part sends a bucket its pairs as one packed row, and gets their
new numbers back in the same order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.text import parts_of
from tickbars.session import run_dir

#: Lower-cases A-Z and turns every character that ends a piece of text into a comma.
_PIECES = bytes(0x2C if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
#: Bytes of text that make a part.
PART_BYTES = 4 << 20
#: A tile has so many numbers on each side, as a power of two, and is full from so many pairs on.
_SIDE, _FULL = 10, 1 << 15
#: Parts whose pairs make a bucket.
_PARTS_OF_BUCKET = 4

_PACKED = "part long, bucket int, data binary"
_WORDS = f"{_PACKED}, lang string, words array<string>"
_NUMBERED = f"{_PACKED}, id long, lang string, word string, f long, n long"
_COUNTED = f"{_PACKED}, id long, a long, b long, f long"


def pack(*columns: np.ndarray) -> bytes:
    """Columns of small numbers, compressed with all their first bytes together, then all second ones."""
    planes = np.stack([c.astype("<u4") for c in columns]).view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1)
    return len(columns[0]).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, columns: int) -> np.ndarray:
    """The columns that :func:`pack` got."""
    size = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], 4 * size * columns, "zstd"), np.uint8).reshape(columns, 4, size)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4").reshape(columns, size).astype(np.int64)


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each distinct pair of two numbers stands first, how often it occurs, and which one stands at each place."""
    across = (int(b.max(initial=0)) >> _SIDE) + 1
    tile = (a >> _SIDE) * across + (b >> _SIDE)
    tiles, held = np.unique(tile, return_counts=True)
    which, first, counts, rest = np.empty(len(a), np.int64), [], [], np.ones(len(a), bool)
    done = 0
    for t in tiles[held >= _FULL]:
        here = np.flatnonzero(tile == t)
        rest[here] = False
        low = (1 << _SIDE) - 1
        cell = (a[here] & low) << _SIDE | b[here] & low
        table = np.bincount(cell, minlength=1 << 2 * _SIDE)
        filled = np.flatnonzero(table)
        counts.append(table[filled])
        table[filled] = np.arange(len(filled))
        nth = table[cell]
        starts = np.empty(len(filled), np.int64)
        starts[nth[::-1]] = here[::-1]
        first.append(starts)
        which[here] = nth + done
        done += len(filled)
    left = np.flatnonzero(rest)
    _, starts, nth, many = np.unique(a[left] << 32 | b[left], return_index=True, return_inverse=True, return_counts=True)
    which[left] = nth + done
    return np.concatenate([*first, left[starts]]), np.concatenate([*counts, many]), which


def _table(schema: str, **columns: list | np.ndarray | pa.Array) -> pa.Table:
    """Columns by name; those of the schema that are not given are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    rows = len(next(iter(columns.values())))
    fields = [c.split() for c in schema.split(", ")]
    return pa.table([pa.array(columns[c], kinds[k]) if c in columns else pa.nulls(rows, kinds[k]) for c, k in fields], [c for c, _ in fields])


def _read(part_bytes: int, buckets: int):
    """Split texts into parts, and send the words of each to their buckets.

    A part's state has a number at each place: a word's, from 1 on, or 0 between pieces.
    """

    def part(number: int, texts: dict[str, list[bytes]]) -> pa.Table:
        states, sent, known = [], [], 0
        for lang, found in sorted(texts.items()):
            marked = b" , ".join(found).translate(_PIECES).replace(b",", b" , ") + b" ,"
            split = pc.ascii_split_whitespace(pa.array([marked], pa.binary()).cast(pa.string())).flatten().dictionary_encode()
            ids, names = split.indices.to_numpy(), split.dictionary
            bucket = (hash_array(names.to_numpy(zero_copy_only=False), categorize=False) % buckets).astype(np.int64)
            bucket[pc.is_in(names, pa.array(["", ","])).to_numpy(zero_copy_only=False)] = buckets
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            place = np.zeros(len(names), np.int64)
            place[order[: edges[-1]]] = np.arange(edges[-1]) + known + 1
            states.append(place[ids])
            counts, names = np.bincount(ids, minlength=len(names))[order], names.take(pa.array(order))
            for k in np.flatnonzero(np.diff(edges)):
                i, j = edges[k], edges[k + 1]
                sent.append((k, pack(counts[i:j]), lang, names[i:j].to_pylist()))
            known += int(edges[-1])
        sent.append((-1, pack(np.concatenate(states)), None, None))
        held, data, langs, words = zip(*sent, strict=True)
        return _table(_WORDS, part=[number] * len(sent), bucket=held, data=data, lang=langs, words=words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held, number = defaultdict(list), 0, TaskContext.get().partitionId() << 20
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts[lang].append(text)
                held += len(text)
                if held >= part_bytes:
                    yield from part(number, texts).to_batches()
                    texts, held, number = defaultdict(list), 0, number + 1
        if texts:
            yield from part(number, texts).to_batches()

    return run


def _add_up_words(buckets: int, least: int):
    """As :func:`_add_up` for words; a row without a number has how many words of a language the bucket got."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        bucket, words = key[0].as_py(), table["words"].combine_chunks()
        sizes = pc.list_value_length(words).to_numpy()
        langs = table["lang"].combine_chunks().take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        # words hold no white space
        names = pc.binary_join_element_wise(langs, words.flatten(), "\n").dictionary_encode()
        counts, which = np.concatenate([unpack(x.as_py(), 1)[0] for x in table["data"]]), names.indices.to_numpy()
        f = np.bincount(which, counts, len(names.dictionary)).astype(np.int64)
        frequent, answers = _numbered(f, which, sizes, least, buckets, bucket)
        split = [x.rsplit("\n", 1) for x in names.dictionary.take(pa.array(frequent)).to_pylist()]
        found = _table(_NUMBERED, id=np.arange(len(frequent)) * buckets + bucket, lang=[x[0] for x in split], word=[x[1] for x in split], f=f[frequent])
        totals = pa.table({"lang": langs, "n": counts}).group_by("lang").aggregate([("n", "sum")])
        all_words = _table(_NUMBERED, lang=totals["lang"].combine_chunks(), n=totals["n_sum"].combine_chunks())
        back = _table(_NUMBERED, part=table["part"].combine_chunks(), bucket=table["bucket"].combine_chunks(), data=answers, lang=table["lang"].combine_chunks())
        return pa.concat_tables([back, found, all_words])

    return run


def _numbered(f: np.ndarray, which: np.ndarray, sizes: np.ndarray, least: int, buckets: int, bucket: int) -> tuple[np.ndarray, list[bytes]]:
    """What is frequent, most frequent first, and the numbers for each part; the first of all buckets get the lowest."""
    frequent = np.flatnonzero(f >= least)
    frequent = frequent[np.argsort(-f[frequent], kind="stable")]
    number = np.zeros(len(f), np.int64)
    number[frequent] = np.arange(len(frequent)) * buckets + bucket + 1
    edges = np.cumsum([0, *sizes])
    return frequent, [pack(number[which[i:j]]) for i, j in zip(edges[:-1], edges[1:], strict=True)]


def _longer(part: int, state: np.ndarray, number: np.ndarray, buckets: int) -> pa.Table:
    """Count the pairs of phrases that follow each other by one word.

    ``state`` tells which of the part's phrases starts at each place (0: none),
    ``number`` the number of each that is frequent (others: -1).
    """
    now = np.append(-1, number)[state]
    at = np.flatnonzero((now[:-1] >= 0) & (now[1:] >= 0))
    a, b = now[at], now[at + 1]
    first, counts, which = count_pairs(a, b)
    a, b = a[first], b[first]
    bucket = (a * 0x9E3779B1 + b * 0x85EBCA6B) % buckets
    order = np.lexsort((b, a, bucket))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    grown = np.zeros(max(len(now) - 1, 0), np.int64)
    grown[at] = place[which] + 1
    a, b, counts, bucket = (x[order] for x in (a, b, counts, bucket))
    edges = np.searchsorted(bucket, np.arange(buckets + 1))
    held = np.flatnonzero(np.diff(edges))
    sent = [pack(np.diff(a[i:j], prepend=0), b[i:j], counts[i:j]) for i, j in zip(edges[held], edges[held + 1], strict=True)]
    buckets_of = pa.array([-1, *held], pa.int32())
    return pa.table([pa.array([part] * len(buckets_of), pa.int64()), buckets_of, pa.array([pack(grown), *sent], pa.binary())], ["part", "bucket", "data"])


def _grown(buckets: int):
    """The next pairs of a part, from its state and the numbers that the buckets sent back."""

    def run(key: tuple, states: pa.Table, answers: pa.Table) -> pa.Table:
        order = [(c, "ascending") for c in ("lang", "bucket") if c in answers.column_names]
        number = np.concatenate([np.zeros(0, np.int64), *(unpack(x.as_py(), 1)[0] for x in answers.sort_by(order)["data"])]) - 1
        return _longer(key[0].as_py(), unpack(states["data"][0].as_py(), 1)[0], number, buckets)

    return run


def _add_up(buckets: int, least: int):
    """Add the counts of a bucket's pairs, number the frequent ones, and answer each part."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        codes, counts = [], []
        for x in table["data"]:
            a, b, n = unpack(x.as_py(), 3)
            codes.append(np.cumsum(a) << 32 | b)
            counts.append(n.astype(np.float64))
        sizes = [len(x) for x in codes]
        codes, which = np.unique(np.concatenate(codes), return_inverse=True)
        # sums of doubles are exact below 2 ** 53
        f = np.bincount(which, np.concatenate(counts), len(codes)).astype(np.int64)
        frequent, answers = _numbered(f, which, sizes, least, buckets, key[0].as_py())
        back = _table(_COUNTED, part=table["part"].combine_chunks(), bucket=table["bucket"].combine_chunks(), data=answers)
        pairs = codes[frequent]
        number = np.arange(len(frequent)) * buckets + key[0].as_py()
        return pa.concat_tables([back, _table(_COUNTED, id=number, a=pairs >> 32, b=pairs & 0xFFFFFFFF, f=f[frequent])])

    return run


def _scored(f: Column, n: Column, left: Column, right: Column) -> Column:
    """The lowest score of all cuts, with the frequencies of the two sides; exact beyond 64 bits."""
    wide = lambda x: x.cast("decimal(19,0)")

    def cut(before: Column, k: Column) -> Column:
        after = F.element_at(right, F.size(right) - k)
        score = F.call_function("div", wide(f * 1000) * wide(n), wide(before) * wide(after))
        return F.struct(score.alias("score"), k.alias("k"), before.alias("l"), after.alias("r"))

    return F.array_min(F.transform(left, cut))


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, part_bytes: int = PART_BYTES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases of each language with the strongest ties.

    Texts are lower-cased and cut into pieces at ``.,;:!?`` and line breaks;
    phrases of 2 to ``longest`` words lie within a piece.  ``a`` counts a phrase,
    at least ``least`` times, and ``n`` all words of the language.  Each cut of a
    phrase in two, which occur ``l`` and ``r`` times, scores
    ``floor(1000 * a * n / (l * r))``; the weakest cut counts, the first of equal
    ones.  A phrase that never occurs outside a longer one is left out.  Null
    texts are empty, rows without a language are of ``und``, repeated rows count
    each, and all numbers are exact.
    """
    spark, work = documents.sparkSession, run_dir(documents.sparkSession, "collocations")
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    buckets = -(-parts_of(documents, part_bytes) // _PARTS_OF_BUCKET)
    grown = texts.mapInArrow(_read(part_bytes, buckets), _WORDS)
    for size in range(1, longest + 1):
        grown.write.parquet(f"{work}/parts{size}")
        rows = spark.read.parquet(f"{work}/parts{size}")
        add_up, schema = (_add_up_words, _NUMBERED) if size == 1 else (_add_up, _COUNTED)
        counted = rows.where("bucket >= 0").groupBy("bucket").applyInArrow(add_up(buckets, least), schema)
        counted.write.parquet(f"{work}/phrases{size}")
        answers = spark.read.parquet(f"{work}/phrases{size}").where("part IS NOT NULL")
        answers = answers.select("part", "bucket", "data", *["lang"] * (size == 1))
        states = rows.where("bucket < 0").select("part", "data")
        grown = states.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(_grown(buckets), _PACKED)

    frequent = spark.read.parquet(f"{work}/phrases1").where("id IS NOT NULL")
    total = spark.read.parquet(f"{work}/phrases1").where("n IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    read = lambda size: spark.read.parquet(f"{work}/phrases{size}").where("id IS NOT NULL").select("id", "a", "b", "f")
    nothing = F.array().cast("array<long>")
    known = frequent.select("id", "lang", F.col("word").alias("text"), F.col("word").alias("last"), "f", nothing.alias("left"), nothing.alias("right"))
    candidates = []
    for size in range(2, longest + 1):
        # numbers are unique among phrases of one length
        a = known.select(F.col("id").alias("a"), "lang", F.col("text").alias("begin"), F.col("f").alias("fa"), "left")
        b = known.select(F.col("id").alias("b"), "last", F.col("f").alias("fb"), "right")
        grown = read(size).join(a, "a").join(b, "b").select(
            "id", "lang", F.concat_ws(" ", "begin", "last").alias("text"), "last", "f",
            F.array_append("left", F.col("fa")).alias("left"), F.array_append("right", F.col("fb")).alias("right"),
        )
        grown.write.parquet(f"{work}/known{size}")
        known = spark.read.parquet(f"{work}/known{size}")
        own = known
        if size < longest:
            # of the phrases around one, those longer by a word are the most frequent
            around = read(size + 1).select(F.explode(F.array("a", "b")).alias("id"), F.col("f").alias("around"))
            own = known.join(around.groupBy("id").agg(F.max("around").alias("around")), "id", "left").where("around IS NULL OR around < f").drop("around")
        candidates.append(own)
    every = reduce(DataFrame.unionByName, candidates).join(total, "lang")
    scored = every.withColumn("cut", _scored(F.col("f"), F.col("n"), F.col("left"), F.col("right")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "text")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", F.col("text").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )
