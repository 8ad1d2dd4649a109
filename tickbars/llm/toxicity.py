"""Toxic texts: gradient-boosted trees over a few dense features, calibrated.

The features are rates: how often words of an insult lexicon occur, how near
they stand to a second person, capitals, punctuation, and letters disguised by
signs or digits.  The lexicon has fixed words, and words and word beginnings
that labelled toxic texts use far more often than others.  The lexicon, the
trees and the calibration are learned from different labelled rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import alnum_words, text_rows
from tickbars.session import run_dir

#: Insults that hold without any label.
INSULTS = (
    "asshole bastard bitch brainless clown coward creep cretin crap damn degenerate despicable dimwit disgusting dumb "
    "dumbass dunce failure filth filthy fool freak garbage hate idiot idiotic ignorant imbecile incompetent jerk "
    "kill lame liar loser lunatic maggot miserable moron moronic nasty parasite pathetic pig psycho rat repulsive "
    "revolting rubbish scum shit shut sicko slut stupid sucker sucks trash ugly useless vermin vile weirdo worthless "
    "arschloch blödmann depp dreck dummkopf hure idioten mistkerl schwein trottel versager "
    "connard connasse crétin débile imbécile ordure salaud salope "
    "cabrón estúpido gilipollas idiota imbécil mierda pendejo puta"
).split()
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre tú ti usted ustedes vosotros"
).split()
FEATURES = ("fixed", "learned", "beginnings", "distinct", "near_you", "second_person", "capitals", "exclamations", "punctuation", "disguised")
#: Letters of a word's beginning.
_BEGINNING = 5
_NEAR = 5
_DISGUISED = re.compile(rb"[A-Za-z]+[0-9*@$#]+[A-Za-z]+")
_UPPER, _SIGNS = bytes(range(65, 91)), bytes(c for c in range(33, 127) if not chr(c).isalnum())


class Lexicon:
    """Words and beginnings, with how far each speaks for a toxic text."""

    def __init__(self, words: dict[bytes, float], beginnings: dict[bytes, float]):
        self.words, self.beginnings = words, beginnings
        self.fixed = {w.encode() for w in INSULTS}
        self.second = {w.encode() for w in SECOND_PERSON}

    def features(self, text: bytes | None) -> list[float]:
        """The values of ``FEATURES``; all zero for null and empty texts."""
        text = text or b""
        words = alnum_words(text)
        if not words:
            return [0.0] * len(FEATURES)
        known, starts = self.words, self.beginnings
        heavy = [(i, w) for i, w in enumerate(words) if w in known or w in self.fixed or w[:_BEGINNING] in starts]
        second = [i for i, w in enumerate(words) if w in self.second]
        near = 0
        if heavy and second:
            at, place = np.array([i for i, _ in heavy]), np.array(second)
            after = np.searchsorted(place, at)
            gap = np.minimum(np.abs(at - place[np.minimum(after, len(place) - 1)]), np.abs(at - place[np.maximum(after - 1, 0)]))
            near = int((gap <= _NEAR).sum())
        n, size = len(words), len(text)
        return [
            sum(w in self.fixed for _, w in heavy) / n,
            sum(known.get(w, 0.0) for _, w in heavy) / n,
            sum(starts.get(w[:_BEGINNING], 0.0) for _, w in heavy) / n,
            float(len({w for _, w in heavy})),
            near / n,
            len(second) / n,
            (size - len(text.translate(None, _UPPER))) / size,
            text.count(b"!") / n,
            (size - len(text.translate(None, _SIGNS))) / size,
            len(_DISGUISED.findall(text)) / n,
        ]


def remainder(doc_id: Column) -> Column:
    """CRC-32 of the id as text, modulo 5; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5


def _weights(toxic: Counter, other: Counter, n_toxic: int, n_other: int, size: int) -> dict[bytes, float]:
    """The strongest log odds ratios of document frequencies, at least three standard errors above an eightfold rate."""
    found = []
    for word, n in toxic.items():
        a, b = n + 0.5, other[word] + 0.5
        ratio, error = np.log(a / (n_toxic + 1)) - np.log(b / (n_other + 1)), np.sqrt(1 / a + 1 / b)
        if n >= 5 and ratio - error > np.log(4):
            found.append((float(min(ratio, 5.0)), word))
    return {w: r for r, w in sorted(found, reverse=True)[:size]}


def learn_lexicon(documents: DataFrame, labels: DataFrame, size: int) -> Lexicon:
    """``labels(doc_id, toxic)`` of bounded size choose the texts whose words are counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(alnum_words(text.as_py()))
                found.update((0, w, toxic) for w in words)
                found.update((1, w, toxic) for w in {w[:_BEGINNING] for w in words if len(w) > _BEGINNING})
                found[2, b"", toxic] += 1
        kind, word, toxic = zip(*found, strict=True) if found else ((), (), ())
        yield pa.record_batch([pa.array(kind, pa.int32()), pa.array(word, pa.binary()), pa.array(toxic, pa.int32()), pa.array(found.values(), pa.int64())], ["kind", "word", "toxic", "n"])

    chosen = text_rows(documents).join(F.broadcast(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id").select("text", "toxic")
    sums = chosen.mapInArrow(count, "kind int, word binary, toxic int, n long").groupBy("kind", "word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("other")
    )
    # words of five toxic texts or more, of a bounded number of texts
    counts = {k: (Counter(), Counter()) for k in range(3)}
    for r in sums.where("toxic >= 5 or kind = 2").collect():
        for counter, n in zip(counts[r["kind"]], (r["toxic"], r["other"]), strict=True):
            counter[bytes(r["word"])] = n
    totals = [c[b""] for c in counts[2]]
    return Lexicon(*(_weights(*counts[k], *totals, size) for k in (0, 1)))


def toxicity(documents: DataFrame, labels: DataFrame, train_rows: int = 50_000, lexicon_size: int = 1000, trees: int = 20) -> DataFrame:
    """``doc_id, held_out, score``: how likely each text is toxic, from 0 to 1.

    Only rows of ``labels(doc_id, toxic)`` whose ids' CRC-32, as text, is no
    multiple of 5 are learned from; ``held_out`` marks the others.  At most
    about ``train_rows`` labelled rows are used, chosen by a hash of the id.
    Nothing but the text enters a score.  Null and empty texts are scored like
    any text without words, repeated rows each.  Without labels of either
    kind, two made-up examples stand for them: a text without insults, and one
    with nothing else.
    """
    spark, work = documents.sparkSession, run_dir(documents.sparkSession, "toxicity")
    fold = remainder(F.col("doc_id"))
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic")).withColumn("fold", fold).where("fold != 0")
    share = min(1.0, train_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    lexicon = spark.sparkContext.broadcast(learn_lexicon(documents, known.where("fold in (1, 2)"), lexicon_size))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([lexicon.value.features(t.as_py()) for t in batch.column(1)], float).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column(0), *map(pa.array, values.T)], ["doc_id", *FEATURES])

    text_rows(documents).mapInArrow(measure, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)).write.parquet(f"{work}/features")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spark.read.parquet(f"{work}/features"))

    made_up = [(-1 - k, *(float(k),) * 5, *(0.0,) * 5, k, fold) for k in (0, 1) for fold in (3, 4)]
    examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        spark.createDataFrame(made_up, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES) + ", toxic int, fold long")
    )
    columns = ("features", F.col("toxic").cast("double").alias("label"), "fold")
    learned = rows.join(F.broadcast(known), "doc_id").select(*columns).union(examples.select(*columns))
    learned.write.parquet(f"{work}/examples")
    learned = spark.read.parquet(f"{work}/examples").coalesce(4)
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.2, seed=7).fit(learned.where("fold in (1, 3)"))
    raw = vector_to_array("probability")[1].alias("raw")
    curve = IsotonicRegression(featuresCol="raw").fit(model.transform(learned.where("fold = 4")).select(raw, "label"))
    scored = curve.transform(model.transform(rows).select("doc_id", raw))
    return scored.select("doc_id", (remainder(F.col("doc_id")) == 0).alias("held_out"), F.least(F.lit(1.0), F.greatest(F.lit(0.0), "prediction")).alias("score"))
