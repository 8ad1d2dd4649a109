"""Rules of text quality, kept as a ledger of measurements and failures.

Every rule is evaluated once for each document.  The ledger holds what was
measured and one bit for each rule that the document fails.  A policy is a set
of rules, that is, a bit mask: whether a document stays under any version of
the policy, and what a single rule costs, follows from the ledger without
reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.expressions import SPACE, let, total, words_of

#: Name and failing condition of each rule; its bit is its place here.  Append only: ledgers refer to the places.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("exclamations", "10 * n_exclamations > 3 * n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 25 * n_words"),
    ("no_letters", "5 * n_letter_words < 2 * n_words"),
)
#: Rules of each version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": ("few_words", "repeated_words", "symbols", "exclamations", "repeated_lines", "word_length", "no_letters"),
}
CURRENT = "2"


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    places = {name: k for k, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in POLICIES[policy])


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text holds twice or more."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def starts(ordered: Column) -> Column:
        """Where repeated windows start, in order."""

        def same(x: Column, other: Column) -> Column:
            return F.coalesce(F.get(ordered, other)["h"] == x["h"], F.lit(False))

        return F.sort_array(
            F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])
        )

    def covered(at: Column) -> Column:
        return total(F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))))

    return let(F.sort_array(windows), lambda ordered: let(starts(ordered), covered))


def _ledger(documents: DataFrame, row: Column) -> DataFrame:
    """``row``, the measurements of each text, and ``failures``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(SPACE.replace("[", "[^", 1)))
    facts = documents.select(
        row.alias("row"),
        let(
            words_of(F.col("text")),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_words(w).alias("n_repeat_words"),
                F.size(F.filter(w, lambda x: x.rlike(r"\p{L}"))).cast("long").alias("n_letter_words"),
            ),
        ).alias("w"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), F.size(F.array_distinct(x)).cast("long").alias("distinct"))).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
    )
    flat = facts.select(
        "row",
        *[F.col(f"w.{c}") for c in ("n_words", "word_chars", "n_repeat_words", "n_letter_words")],
        F.col("l.n").alias("n_lines"),
        (F.col("l.n") - F.col("l.distinct")).alias("n_dup_lines"),
        "n_symbols",
        "n_exclamations",
    )
    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, (_, fails) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return flat.withColumn("failures", failures)


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements of each text, and ``failures`` with a bit for each rule that it fails.

    Null and empty texts measure zero and fail ``few_words``.
    """
    return _ledger(documents, F.col("doc_id").cast("long")).withColumnRenamed("row", "doc_id")


def passes(policy: str = CURRENT) -> Column:
    """Whether a ledger's row passes a version of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would stay without it."""
    of_policy = F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long"))
    sums = ledger.groupBy(of_policy.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, (name, _) in enumerate(RULES) if name in POLICIES[policy]])
    each = sums.select("bits", "n", F.explode(rules).alias("r"))
    failing, alone = F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("bits") == F.col("r.bit")
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(failing, F.col("n")).otherwise(0)).alias("n_failing"), F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("n_failing_alone")
    )


def good_documents(documents: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The rows whose own text passes a policy; all columns stay.  Nothing is exchanged."""
    return _ledger(documents, F.struct(*[F.col(f"`{c}`") for c in documents.columns])).where(passes(policy)).select("row.*")
