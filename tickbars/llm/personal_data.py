"""Personal data in texts: fixed patterns, and identifiers learned from where these stand.

E-mail addresses, IP addresses, card numbers and phone numbers have fixed
patterns.  They are seeds, and so are long tokens that change between letters and
digits again and again, as only machines write them.  The words around seeds, past
quotes, brackets and signs such as ``=``, are lexical patterns, and other tokens
with many digits stand in the same patterns.  Spark scores the graph of patterns and values in
turns: a pattern is as good as all that stands next to its word is on average,
where ordinary words count nothing, and a value that is no seed is as good as
its patterns.  Values in patterns that score high and stand by enough values are
identifiers too; a seed without a fixed pattern is one only if it stands there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import text_rows
from tickbars.session import run_dir

KINDS = ("email", "ip", "card", "phone")
OTHER = "identifier"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# possessive, and from a run's first digit on: the same matches in time linear in the text
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TOKEN = re.compile(r"(?<!\S)(?=[^\s0-9]*+[0-9])\S++")
_EDGES = "\"'()[]{}<>,;:.!?"
#: What may stand between a value and the words next to it.
_BETWEEN = r"""[\x20\x09-\x0D"'()\[\]{}<>,;:.!?=|`]"""
_WORD = _BETWEEN.replace("[", "[^", 1)
_WORD_BEFORE, _WORD_AFTER = re.compile(f"({_WORD}+){_BETWEEN}*\\Z"), re.compile(f"{_BETWEEN}*({_WORD}+)")
#: A token with fewer characters or digits is no candidate.
_LENGTH, _DIGITS = 8, 4
#: Machine-made: so many characters, and so many changes between letters and digits.
_LONG, _CHANGES = 16, 4
_CHANGE = re.compile("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in _DOMAIN.finditer(text):
        start, step = m.start(), 64
        while start > done:
            piece = text[max(done, start - step) : start]
            left = len(piece.rstrip(_LOCAL))
            start -= len(piece) - left
            if left:
                break
            step *= 2
        if start < m.start():
            done = m.end()
            yield start, done


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of what the fixed patterns match, by kind and place."""
    found = [("email", *s) for s in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_DIGIT.findall(m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The word before, the word after, and the value's own prefix up to an equals sign or colon as a word before."""
    before, after = _WORD_BEFORE.search(text[max(0, start - 60) : start]), _WORD_AFTER.match(text[end : end + 60])
    prefix = re.match(f"({_WORD}{{1,40}}){_BETWEEN}*[=:]", text[start:end])
    return [f"{mark} {m[1].lower()}" for mark, m in (("before", prefix or before), ("after", after)) if m]


def _candidates(text: str, fixed: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    taken = sorted((a, b) for _, a, b in fixed)
    at = 0
    for m in _TOKEN.finditer(text) if _DIGIT.search(text) else ():
        token = m.group()
        start = m.start() + len(token) - len(token.lstrip(_EDGES))
        end = m.start() + len(token.rstrip(_EDGES))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        free = at == len(taken) or taken[at][0] >= end
        if free and end - start >= _LENGTH and len(_DIGIT.findall(token)) >= _DIGITS:
            yield start, end


def _machine_made(value: str) -> bool:
    return len(value) >= _LONG and value.replace("-", "").replace("_", "").isalnum() and len(_CHANGE.findall(value)) >= _CHANGES


_SPAN = "struct<kind: string, start: long, end: long>"
_MENTION = "array<struct<start: long, end: long, fixed: boolean, seed: boolean, value: string, patterns: array<string>>>"


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    mention = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("fixed", pa.bool_()), ("seed", pa.bool_()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
    for batch in batches:
        fixed, near = [], []
        for raw in batch.column(1):
            text = (raw.as_py() or b"").decode()
            mine = fixed_spans(text)
            places = [(a, b, True) for _, a, b in mine] + [(a, b, False) for a, b in _candidates(text, mine)]
            fixed.append([{"kind": k, "start": a, "end": b} for k, a, b in mine])
            near.append([{"start": a, "end": b, "fixed": s, "seed": s or _machine_made(text[a:b]), "value": text[a:b], "patterns": _patterns(text, a, b)} for a, b, s in places])
        yield pa.record_batch([batch.column(0), pa.array(fixed, pa.list_(span)), pa.array(near, pa.list_(mention))], ["doc_id", "fixed", "mentions"])


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, total``: how often each word stands in the texts, in lower case."""
    words = documents.select(F.explode(F.split(F.lower("text"), f"{_BETWEEN}+")).alias("word"))
    return words.where("word != ''").groupBy("word").agg(F.count("*").alias("total"))


def learned_values(mentions: DataFrame, words: DataFrame, rounds: int = 3, least_score: float = 0.75, least_values: int = 10) -> DataFrame:
    """``value``: what stands in good patterns, of ``mentions(value, fixed, seed, patterns)`` and ``words(word, total)``."""
    each = mentions.select("value", "fixed", "seed", F.explode("patterns").alias("pattern"))
    edges = each.groupBy("value", "pattern").agg(F.max("fixed").alias("fixed"), F.max("seed").alias("seed"), F.count("*").alias("times"))
    # every place of a pattern's word has something next to it, mostly an ordinary word
    named = edges.select("pattern", F.substring_index("pattern", " ", -1).alias("word")).distinct()
    places = named.join(words, "word").select("pattern", "total")
    scores = edges.withColumn("score", F.col("seed").cast("double"))
    for turn in range(rounds):
        sums = scores.groupBy("pattern").agg(F.sum(F.col("score") * F.col("times")).alias("sum"), F.sum("times").alias("times"), F.count("*").alias("n"))
        patterns = sums.join(places, "pattern", "left").select("pattern", (F.col("sum") / F.greatest("times", "total")).alias("good"), "n")
        if turn == rounds - 1:
            break
        joined = edges.join(patterns, "pattern")
        values = joined.groupBy("value").agg(F.avg("good").alias("good"), F.max("seed").alias("seed"))
        scored = values.select("value", F.when(F.col("seed"), 1.0).otherwise(F.col("good")).alias("score"))
        scores = edges.join(scored, "value")
    good = patterns.where((F.col("good") >= least_score) & (F.col("n") >= least_values)).select("pattern")
    return edges.where("NOT fixed").join(good, "pattern", "left_semi").select("value").distinct()


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, fixed, learned``: spans (``kind, start, end``, in code points, end exclusive) of personal data.

    ``fixed`` are the matches of the fixed patterns, by kind and place;
    ``learned`` are other identifiers, of kind ``identifier``.  Null and empty
    texts have none.  Each row gives one row, repeated ones and those without
    ``doc_id`` too.
    """
    spark, work = documents.sparkSession, run_dir(documents.sparkSession, "personal_data")
    scanned = text_rows(documents).mapInArrow(_mentions, f"doc_id long, fixed array<{_SPAN}>, mentions {_MENTION}")
    scanned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work}/mentions")
    rows = spark.read.parquet(f"{work}/mentions")
    each = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    word_counts(documents).write.parquet(f"{work}/words")
    values = learned_values(each, spark.read.parquet(f"{work}/words"))
    span = F.struct(F.lit(OTHER).alias("kind"), "start", "end")
    learned = each.where("NOT fixed").join(values, "value", "left_semi").groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("learned"))
    return rows.join(learned, "row", "left").select("doc_id", "fixed", F.coalesce("learned", F.array().cast(f"array<{_SPAN}>")).alias("learned"))
