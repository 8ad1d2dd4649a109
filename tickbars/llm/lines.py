"""Blocks of lines that documents share, removed but for the first.

Every two lines with words that follow each other are named by the SHA-256 hash of
their text, so a copied block of two such lines or more is found whatever stands
around it, and different lines are not taken for copies.  Only names and places
are exchanged to find the copies, no texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.expressions import SPACE, let


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _pairs(lines: Column) -> Column:
    """``name, first, last`` of each pair of lines with words; only blank lines may stand between the two."""
    with_words = F.filter(
        F.transform(lines, lambda line, i: F.struct(line.alias("text"), i.alias("at"))),
        lambda x: x["text"].rlike(SPACE.replace("[", "[^", 1)),
    )

    def pair(kept: Column) -> Column:
        def of(x: Column, k: Column) -> Column:
            before = F.get(kept, k - 1)
            name = F.unhex(F.sha2(F.concat(before["text"], F.lit("\n"), x["text"]).cast("binary"), 256))
            return F.struct(name.alias("name"), before["at"].alias("first"), x["at"].alias("last"))

        return F.filter(F.transform(kept, of), lambda p: p["name"].isNotNull())

    return let(with_words, pair)


def _cut(documents: DataFrame) -> DataFrame:
    """``doc`` (the row as it came), ``text`` without repeated blocks, and ``n_cut``, how many there were."""
    columns = [F.col(f"`{c}`") for c in documents.columns]
    keyed = documents.select(F.struct(*columns).alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("row"))
    pairs = keyed.select("id", "row", F.inline(let(_lines(F.col("doc.text")), _pairs)))
    repeated = pairs.groupBy("name").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last", "row")).alias("at")).where("n > 1")

    # three equal lines hold their first pair twice, but no second block
    overlaps = F.col("id").eqNullSafe(F.col("at.id")) & (F.col("row") == F.col("at.row")) & (F.col("first") <= F.col("at.last"))
    copies = pairs.join(repeated.select("name", "at"), "name").where(~overlaps)
    gone = copies.select("id", "row", F.explode(F.sequence("first", "last")).alias("line")).groupBy("id", "row").agg(F.collect_set("line").alias("gone"))

    d, g = keyed.alias("d"), gone.alias("g")
    joined = d.join(g, (F.col("d.row") == F.col("g.row")) & F.col("d.id").eqNullSafe(F.col("g.id")), "left")
    left = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone")), lambda i: F.get(lines, i))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(let(_lines(F.col("doc.text")), left), "\n"))
    runs = F.size(F.array_except("gone", F.transform("gone", lambda i: i + 1)))
    return joined.select("doc", text.alias("text"), F.when(F.col("gone").isNull(), 0).otherwise(runs).alias("n_cut"))


def without_repeated_blocks(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated blocks of two lines or more cut from ``text``, and ``n_chunks_removed``.

    Blank lines do not count: a block has two lines with words or more, and loses
    the blank lines inside it too.  A line goes if it and the next or previous one
    stand together at an earlier place: in a row with a smaller ``doc_id``, or
    further up in the same text without overlap.  ``n_chunks_removed`` counts the
    runs of lines that were cut; it takes the place of a column of that name.  All
    other columns stay as they are but ``text``; a null text stays null.  Repeated
    rows are treated alike.  Rows without ``doc_id`` come before all others.
    """
    kept = [F.col("text") if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in documents.columns if c != "n_chunks_removed"]
    return _cut(documents).select(*kept, F.col("n_cut").alias("n_chunks_removed"))


def distinct_blocks(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated blocks of lines, and without rows that had nothing else; all columns stay.

    ``n_chars``, if there is one, counts the characters that are left.
    """
    left = _cut(documents).where((F.col("n_cut") == 0) | F.col("text").rlike(SPACE.replace("[", "[^", 1)))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in documents.columns])
