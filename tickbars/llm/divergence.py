"""How far the term frequencies of each source are from those of other sources and of their language.

A term's share in a group of documents depends on nothing but how often it
occurs there.  So the divergence of two groups needs no term by itself, only how
many terms occur ``i`` times in one group and ``j`` times in the other.  Terms
get numbers by frequency, and each pair of a group and a count has a bitmap of
the terms that occur so often in the group.  Two bitmaps joined with AND, and
their bits counted, give one joint cell.  Cells with a count of zero follow from
the group's own counts: they are what the other cells leave.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.session import run_dir

#: Lower-cases A-Z and turns every ASCII character that is no letter into a space.
_LETTERS = bytes(c if 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))
#: Terms that a task counts before it passes them on.
_COUNTED = 500_000
#: Terms whose bitmaps are compared at once, by one task.
_TERMS_AT_ONCE = 1 << 14
SCALE = 1_000_000_000


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "n", "docs"]
    counts: dict[tuple[str, str], list[Counter]] = defaultdict(lambda: [Counter(), Counter()])

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in counts.items():
            size = len(times)
            columns = [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(times.keys(), pa.binary()).cast(pa.string())]
            yield pa.record_batch([*columns, pa.array(times.values(), pa.int64()), pa.array(map(docs.get, times), pa.int64())], names)
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = Counter(text.translate(_LETTERS).split())
            times, docs = counts[lang, source]
            times.update(found)
            docs.update(found.keys())
        if sum(len(times) for times, _ in counts.values()) > _COUNTED:
            yield from flush()
    yield from flush()


def _share(n: Column, of: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (n + 1) / (of + terms))``, exact beyond 64 bits; null without terms."""
    wide = (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.nullif((of + terms).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.call_function("div", wide, whole) + 1


def _apart(p: Column, q: Column) -> Column:
    """``floor((p - q) ** 2 / q)``."""
    return F.call_function("div", (p - q) * (p - q), q)


def _np_apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def joint_cells(
    term: np.ndarray, group: np.ndarray, count: np.ndarray, width: int, start: int = 0
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each pair of group and count (a level): the other levels that share terms with it, and how many.

    Terms are numbers from ``start`` to before ``start + width``.  Levels are
    given by the number of a row that has them.
    """
    _, first, level = np.unique(np.stack([group, count], axis=1), axis=0, return_index=True, return_inverse=True)
    bits = np.zeros((len(first), -(-width // 64)), np.uint64)
    at = term - start
    np.bitwise_or.at(bits, (level.ravel(), at >> 6), np.uint64(1) << (at & 63).astype(np.uint64))
    for k, mine in enumerate(bits):
        words = np.flatnonzero(mine)
        shared = np.bitwise_count(bits[:, words] & mine[words]).sum(axis=1, dtype=np.int64)
        met = np.flatnonzero(shared)
        yield first[k], first[met], shared[met]


def _joint(key: tuple, table: pa.Table) -> pa.Table:
    """Sums over the terms that two groups share, for each ordered pair of groups."""
    table = table.sort_by([("total", "descending"), ("term", "ascending")])
    total, count, p, none = (table[c].to_numpy() for c in ("total", "n", "p", "none"))
    terms, sources = (table[c].combine_chunks().dictionary_encode() for c in ("term", "source"))
    term, group = terms.indices.to_numpy().astype(np.int64), sources.indices.to_numpy().astype(np.int64)
    size = len(sources.dictionary)
    sums = np.zeros((size, size), np.int64)
    last, row = int(term[-1]) + 1, 0
    while row < len(term):
        # the more often terms occur, the more counts they have: fewer of them go together
        start = int(term[row])
        width = min(max((1 << 16) // max(int(total[row]), 1), 64), 4096, last - start)
        end = int(np.searchsorted(term, start + width))
        part = slice(row, end)
        pi, ni, gi = p[part], none[part], group[part]
        for a, others, shared in joint_cells(term[part], gi, count[part], width, start):
            both = _np_apart(pi[a], pi[others]) - _np_apart(pi[a], ni[others]) - _np_apart(ni[a], pi[others]) + _np_apart(ni[a], ni[others])
            np.add.at(sums[gi[a]], gi[others], shared * both)
        row = end
    a, b = np.nonzero(sums)
    named = [sources.dictionary.take(pa.array(x)) for x in (a, b)]
    return pa.table([pa.array([key[0].as_py()] * len(a), pa.string()), *named, pa.array(sums[a, b])], ["lang", "source", "item", "value"])


def source_divergence(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs within its language.

    Terms are lower-cased runs of letters and non-ASCII characters that at least
    ``least_documents`` texts of the language hold.  With shares ``p`` and ``q``
    of a term in the source and in what it is compared with, in parts of
    ``SCALE`` and smoothed by one, the difference is ``floor((p - q) ** 2 / q)``.
    Part ``pair`` sums it over all terms, for every other source of the language;
    part ``term`` lists the ``top_terms`` terms that the source has more of than
    the language.  Null text, language and source count as empty; groups without
    terms are compared too, and repeated rows count each.  All numbers are exact.
    """
    spark, work = documents.sparkSession, run_dir(documents.sparkSession, "divergence")
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    texts = documents.select(*filled, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(_terms, "lang string, source string, term string, n long, docs long")

    # one exchange: terms of a language lie together, so sources and totals need no other
    each = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = each.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    kept.where(F.col("docs") >= least_documents).drop("docs").write.parquet(f"{work}/terms")
    terms = spark.read.parquet(f"{work}/terms")
    flat = terms.select("lang", "term", "total", F.inline("sources"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("all"))
    sums = flat.groupBy("lang", "source").agg(F.sum("n").alias("of"))
    groups = documents.select(*filled).distinct().join(langs, "lang", "left").join(sums, ["lang", "source"], "left").fillna(0)
    none = _share(F.lit(0).cast("long"), F.col("of"), F.col("terms"))
    groups.withColumn("none", none).write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")

    shares = flat.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("of"), F.col("terms")))

    # cells where both counts are above zero
    bucket = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / F.lit(_TERMS_AT_ONCE)))
    blocks = shares.select("lang", "source", "term", "total", "n", "p", "none", bucket.alias("bucket"))
    joint = blocks.groupBy("lang", "bucket").applyInArrow(_joint, "lang string, source string, item string, value long")

    # cells where one count is zero: from each group's own counts
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other"))
    own = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("m")).join(other, "lang").where("source != item")
    p, a, b, m = (F.col(c) for c in ("p", "none", "other", "m"))
    margins = own.groupBy("lang", "source", "item").agg(
        F.sum(m * (_apart(p, b) - _apart(a, b))).alias("mine"), F.sum(m * (_apart(b, p) - _apart(b, a))).alias("theirs")
    )
    mine = margins.select("lang", "source", "item", F.col("mine").alias("value"))
    theirs = margins.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("theirs").alias("value"))
    # as if all counts were zero
    base = groups.join(other, "lang").where("source != item").select("lang", "source", "item", F.coalesce(F.col("terms") * _apart(a, b), F.lit(0)).alias("value"))
    parts = base.unionByName(mine).unionByName(theirs).unionByName(joint.where("source != item"))
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    of_lang = shares.withColumn("q", _share(F.col("total"), F.col("all"), F.col("terms")))
    typical = of_lang.where("p > q").select("lang", "source", F.col("term").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))

    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", order]
    return pairs.select(*columns("pair")).unionByName(typical.select(*columns("term")).where(F.col("rank") <= top_terms))
