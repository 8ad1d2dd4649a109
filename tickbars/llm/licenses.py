"""License statements in texts, found by ordered signature rules.

A text that holds no rule's keyword is done after one look.  The others
are reduced to lower-case words, and every rule whose keyword they hold is
tried on them.  Where detections overlap, one that lies within another of the
same or a better rank gives way: "apache license" within "licensed under the
apache license version 2.0" says nothing new.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.expressions import ALNUM_WORD, let
from tickbars.llm.license_rules import GATE, PHRASES, rules

#: How sure a detection of each rank is.
CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.6}
_OPEN, _CLOSE = "\u0001", "\u0002"


def _spans(words: Column, pattern: Column | str) -> Column:
    """``first`` and ``last`` word of each match, in a text of words that are each followed by a space."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    marked = F.split(
        F.regexp_replace(words, F.concat(F.lit("(?<![^ ])(?:"), pattern, F.lit(")(?= )")), F.lit(f"{_OPEN}$0{_CLOSE}")), " "
    )

    def places(parts: Column, mark: str) -> Column:
        return F.filter(F.transform(parts, lambda w, i: F.when(w.contains(mark), i)), lambda i: i.isNotNull())

    def both(parts: Column) -> Column:
        return F.zip_with(
            places(parts, _OPEN), places(parts, _CLOSE), lambda a, b: F.struct(a.alias("first"), b.alias("last"))
        )

    return let(marked, both)


def license_scan(documents: DataFrame) -> DataFrame:
    """License statements of each document: ``doc_id, n_words, phrases, detections``.

    ``phrases`` (``first``, ``label``) are all places of the fixed phrases,
    with the number of their first word; ``detections`` (``first``, ``last``,
    ``label``, ``confidence``) are the rules' that no better one covers, in
    order.  Words are lower-cased (A-Z) runs of ASCII letters, digits and
    non-ASCII characters.  Null and empty texts have none.  Each row gives one
    row, repeated ones and those without ``doc_id`` too.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.array_join(F.regexp_extract_all(text, F.lit(f"({ALNUM_WORD})")), " ")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.when(text.rlike(GATE), F.concat(F.translate(found, upper, lower), F.lit(" ")))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_count(text, F.lit(ALNUM_WORD)).cast("long").alias("n_words"),
        words.alias("words"),
    )
    table = F.from_json(
        F.lit(json.dumps([r._asdict() | {"place": k} for k, r in enumerate(rules())])),
        "array<struct<place: int, rank: int, label: string, keyword: string, pattern: string>>",
    )

    def detected(text: Column) -> Column:
        tried = F.filter(table, lambda r: text.contains(r["keyword"]))
        return F.flatten(
            F.transform(
                tried,
                lambda r: F.transform(
                    _spans(text, r["pattern"]),
                    lambda s: F.struct(
                        s["first"].alias("first"), s["last"].alias("last"), r["rank"].alias("rank"), r["place"].alias("place"), r["label"].alias("label")
                    ),
                ),
            )
        )

    def placed(phrase: str, label: str) -> Column:
        named = lambda s: F.struct(s["first"].cast("long").alias("first"), F.lit(label).alias("label"))
        return F.transform(_spans(F.col("words"), phrase), named)

    phrases = F.flatten(F.array(*[placed(phrase, label) for phrase, label in PHRASES]))
    scanned = rows.select(
        "doc_id", "row", "n_words", F.when(F.col("words").isNotNull(), phrases).alias("phrases"), F.when(F.col("words").isNotNull(), detected(F.col("words"))).alias("found")
    )
    each = scanned.select("doc_id", "row", "n_words", "phrases", F.explode_outer("found").alias("d"))
    # whatever covers a detection starts no later and ends no earlier, so it comes before it in this order
    before = (
        Window.partitionBy("row").orderBy(F.col("d.first"), F.col("d.last").desc(), F.col("d.rank"), F.col("d.place")).rowsBetween(Window.unboundedPreceding, -1)
    )
    reach = [F.max(F.when(F.col("d.rank") <= rank, F.col("d.last"))).over(before).alias(f"reach{rank}") for rank in CONFIDENCE]
    covered = F.lit(False)
    for rank in CONFIDENCE:
        covered = covered | ((F.col("d.rank") == rank) & (F.coalesce(F.col(f"reach{rank}"), F.lit(-1)) >= F.col("d.last")))
    sure = F.element_at(F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair]), F.col("d.rank"))
    kept = F.struct(F.col("d.first"), F.col("d.last"), F.col("d.label"), sure.alias("confidence"))
    return (
        each.select("*", *reach)
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.coalesce(F.first("phrases"), F.array()).alias("phrases"),
            F.sort_array(F.collect_list(F.when(F.col("d").isNotNull() & ~covered, kept))).alias("detections"),
        )
        .drop("row")
    )
