"""Words of texts as bytes, and tables of documents as the operators read them.

Texts travel to Python tasks as UTF-8 bytes: ASCII white space and letters can
be handled bytewise, since every byte of a non-ASCII character is 0x80 or more.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_ALNUM = bytes(
    c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20
    for c in range(256)
)


def alnum_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; null has none."""
    return (text or b"").translate(_ALNUM).split()


def text_rows(documents: DataFrame) -> DataFrame:
    """``doc_id`` (long) and ``text`` (UTF-8 bytes) alone, whatever other columns there are."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def parts_of(documents: DataFrame, part_bytes: int, least: int = 1) -> int:
    """How many parts of about ``part_bytes`` of text the documents make; reads the whole column once."""
    total = documents.agg(F.sum(F.octet_length(F.col("text")).cast("long")).alias("n")).first()["n"] or 0
    return max(least, math.ceil(total / part_bytes))
