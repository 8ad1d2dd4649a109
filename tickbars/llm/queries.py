"""Corpus jobs over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.collocations import collocations
from tickbars.llm.decontamination import contamination
from tickbars.llm.divergence import source_divergence
from tickbars.llm.licenses import license_scan
from tickbars.llm.lines import without_repeated_blocks
from tickbars.llm.mixing import mix_sequences
from tickbars.llm.packing import pack_sequences
from tickbars.llm.personal_data import KINDS, personal_data
from tickbars.llm.quality import measured, passes
from tickbars.llm.simhash import near_duplicates
from tickbars.llm.substrings import repeated_words
from tickbars.llm.token_store import checksums, write_store
from tickbars.llm.toxicity import toxicity
from tickbars.session import run_dir
from tickbars.sources.tables import read_table

#: File name of the tokenizer in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
END_OF_PIECE = 1


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token store, and report what it holds of each document."""
    path = run_dir(spark, "tokens")
    write_store(read_table(spark, data_dir, "documents"), path, tokenizer_path(), END_OF_DOCUMENT)
    return checksums(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_path(), END_OF_PIECE, 4096)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document when passages of 13 words or more that an earlier one holds are removed."""
    found = repeated_words(read_table(spark, data_dir, "documents"), width=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, by windows of ten words."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), width=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def texts_without_repeated_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one holds."""
    found = without_repeated_blocks(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "text", "n_chunks_removed")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, the rules it fails, and whether it stays under the current policy."""
    facts = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured(read_table(spark, data_dir, "documents")).select(
        *facts, (~passes("base")).alias("base_failed"), passes().alias("kept"), "failures"
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document: those of fixed phrases, and those of all signature rules."""
    found = license_scan(read_table(spark, data_dir, "documents"))
    first, named = F.transform("phrases", lambda p: p["first"]), F.transform("phrases", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, F.transform("detections", lambda d: d["label"]))).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: by fixed patterns, and with the learned identifiers."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(of_kind, KINDS),
        F.sha2(listed(F.col("fixed")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("fixed", "learned")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones that are not held out."""
    found = toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the words of each source differ from those of the others, and which words make the difference."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def mixed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens with one mixture of sources."""
    return mix_sequences(read_table(spark, data_dir, "documents"), tokenizer_path(), END_OF_PIECE, 2048)


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance would have it."""
    return collocations(read_table(spark, data_dir, "documents"))
