"""Phrases, compared with a plain count of all word runs."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tickbars.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(docs, least, top, longest=5):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {q[i:j] for q, a in found.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= f[q[i:j]]}
        rows = []
        for p, a in found.items():
            if p not in inside:
                cuts = [(1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((score, a, " ".join(p), f[p[:k]], f[p[k:]]))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        result += [(lang, i + 1, p, a, left, right, total[lang], score) for i, (score, a, p, left, right) in enumerate(rows[:top])]
    return sorted(result)


def test_pairs_in_full_and_sparse_tiles(monkeypatch):
    monkeypatch.setattr(collocations, "_SIDE", 3)
    monkeypatch.setattr(collocations, "_FULL", 200)
    rng = np.random.default_rng(1)
    a, b = (np.minimum(rng.geometric(0.1, 5000), 60) for _ in range(2))
    first, counts, which = collocations.count_pairs(a, b)
    pairs = [(a[i], b[i]) for i in first]
    assert dict(zip(pairs, counts, strict=True)) == Counter(zip(a, b, strict=True)) and len(set(pairs)) == len(pairs)
    assert all(pairs[w] == (x, y) for w, x, y in zip(which, a, b, strict=True))
    assert all(len(x) == 0 for x in collocations.count_pairs(a[:0], b[:0]))


def test_packed_columns_come_back():
    columns = [np.array(x) for x in ([0, 1, 2**32 - 1], [7, 256, 65_536])]
    assert (collocations.unpack(collocations.pack(*columns), 2) == columns).all()
    assert collocations.unpack(collocations.pack(columns[0][:0]), 1).shape == (1, 0)


def test_phrases_are_those_of_a_plain_count(spark):
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "é", "a-b", '"x', " ", "\x1c", "0"]
    docs = [(None, None), ("en", ""), ("", " ,, "), ("en", "\t one"), ("es", "solo")]
    for i in range(300):
        text = [rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(rng.randint(1, 60))]
        text[3:3] = ["new york city hall stands ", "of the people ! "] * rng.randint(0, 2)
        docs.append((rng.choice([None, "en", "de", ""]), "".join(text)))
    docs += [("en", "again and again and again " * 400)] * 2
    frame = spark.createDataFrame([(*d, 1, 2, "x") for d in docs], "lang string, text string, id long, f long, phrase string")
    for least, top, part_bytes in ((20, 2000, 1 << 20), (5, 7, 500)):
        found = collocations.collocations(frame, least=least, top=top, part_bytes=part_bytes)
        assert sorted(map(tuple, found.collect())) == _expected(docs, least, top)
    assert not collocations.collocations(frame.limit(0)).count()
