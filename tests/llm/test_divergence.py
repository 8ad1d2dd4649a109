"""Divergence of sources, compared with a plain loop over all terms."""

import re
from collections import Counter, defaultdict

import numpy as np

from tests.llm import rows
from tickbars.llm.divergence import joint_cells, source_divergence

TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+").findall
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(docs):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        found = [t.translate(LOWER) for t in TERMS(text or "")]
        counts[lang or "", source or ""].update(found)
        holding[lang or ""].update(set(found))
    result = []
    for lang, docs_of in holding.items():
        kept = [t for t, n in docs_of.items() if n >= 3]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        whole = sum(groups.values(), Counter())

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        apart = lambda p, q: (p - q) ** 2 // q
        of = {s: shares(c) for s, c in groups.items()}
        q = shares(whole)
        for s, p in of.items():
            pairs = [(o, sum(apart(p[t], of[o][t]) for t in kept)) for o in of if o != s]
            terms = [(t, apart(p[t], q[t])) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, 200)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                result += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(found[:limit])]
    return result


def test_joint_cells_are_those_of_a_plain_count():
    rng = np.random.default_rng(2)
    keep = rng.random((300, 5)) < 0.4
    term, group = np.nonzero(keep)
    count = rng.integers(1, 5, len(term))
    expected = Counter()
    for t in range(300):
        here = [(g, c) for g, c, at in zip(group, count, term, strict=True) if at == t]
        expected.update((a, b) for a in here for b in here)
    found = Counter()
    for a, others, shared in joint_cells(term + 70, group, count, 300, 70):
        found.update({((group[a], count[a]), (group[b], count[b])): int(n) for b, n in zip(others, shared, strict=True)})
    assert found == expected


def test_values_are_those_of_a_loop_over_all_terms(spark):
    texts = rows.texts(7, 300)
    langs, sources = [None, "", "en", "en", "en", "x"], [None, "", "a", "b", "c", "d", "e"]
    docs = [(langs[i % 6], sources[i * i % 7], t) for i, t in enumerate(texts)] + [("en", "blank", None), ("alone", "s", "only here")] * 2
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, source string, text string, n long, term string")
    assert sorted(map(tuple, source_divergence(frame).collect())) == sorted(_expected(docs))
    assert not source_divergence(frame.limit(0)).count()
