"""Duplicates, compared with all pairs and all windows of small made-up texts."""

import random
import re

import numpy as np
import xxhash

from tests.llm import rows
from tickbars.llm import lines, simhash, substrings
from tickbars.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _groups(nodes, linked):
    """The smallest member of each node's component, by brute force."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_values_two_bits_apart_share_a_key():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = [1 << int(a) | 1 << int(b) for a, b in rng.integers(0, 64, (300, 2))]
    near = values ^ np.array(flips, np.uint64)
    found = [{(r, k) for r, k in zip(*map(np.ndarray.tolist, simhash.segment_keys(x)), strict=True)} for x in (values, near)]
    assert {r for r, _ in found[0] & found[1]} == set(range(300))


def test_groups_are_those_of_all_pairs(spark):
    texts = rows.texts()
    prints = []
    for text in texts:
        words = WORDS((text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = _groups(range(len(texts)), linked)
    found = simhash.near_duplicates(rows.documents(spark, texts)).collect()
    assert {tuple(r) for r in found} == {(i, f"{p:016x}", groups[i]) for i, p in enumerate(prints)}
    kept = simhash.one_of_each_group(rows.documents(spark, texts))
    assert kept.columns == rows.documents(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_links_of_close_fingerprints_form_chains(spark, monkeypatch):
    # fingerprints that a chain of two-bit steps joins, and others far away
    chain = [sum(3 << 2 * k for k in range(n)) for n in range(12)] + [0xFFFF << 40, 0x1FFFF << 40]
    frame = spark.createDataFrame([(100 - i, b) for i, b in enumerate(chain)], "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda documents, shingle: documents)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(frame).collect()}
    assert found == {100 - i: 89 if i < 12 else 87 for i in range(14)}


def test_components_of_paths_stars_and_loops(spark, scratch):
    edges = [(i, i + 1) for i in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (55, 50), (50, 55)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), f"{scratch}/c").collect()
    nodes = {n for e in edges for n in e}
    assert {tuple(r) for r in found} == set(_groups(nodes, edges).items())
    assert not connected_components(spark.createDataFrame([], "a long, b long"), f"{scratch}/d").count()


def test_repeated_passages_go_wherever_they_stand(spark):
    texts = rows.texts(2)
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = WORDS(text or "")
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for i, text in enumerate(texts):
        words, gone = WORDS(text or ""), set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                gone |= set(range(k, k + 13))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    for part_bytes in (1 << 20, 20_000):
        found = substrings.repeated_words(rows.documents(spark, texts), 13, part_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert not substrings.repeated_words(rows.documents(spark, []), 13).count()


def test_blocks_of_lines_stay_once(spark):
    block = [f"line {k} of a block that was copied" for k in range(12)]
    texts = ["\n".join(["own first", *block, "own last"]), None, "", "other\n" + "\n".join(block), "a\nb", "alone"]
    found = {r.doc_id: r for r in lines.without_repeated_blocks(rows.documents(spark, texts)).collect()}
    assert all(found[i].text == texts[i] for i in (0, 1, 2, 4, 5))
    left = found[3].text.split("\n")
    assert left[0] == "other" and len(left) < 8 and found[3].n_chunks_removed > 0
    assert found[3].text == "other" and found[3].n_chunks_removed == 1


def test_short_blocks_go_from_the_middle_of_texts(spark):
    rng = random.Random(4)
    own = lambda n: [f"own line {rng.random()}" for _ in range(n)]
    blocks = [[f"line {k} of block {n}.{b}" for k in range(n)] for n in range(2, 7) for b in range(8)]
    texts = ["\n".join(own(2) + block + own(3)) for block in blocks]
    around = [(own(3), own(2)) for _ in blocks]
    texts += ["\n".join(a + block + b) for block, (a, b) in zip(blocks, around, strict=True)]
    found = {r.doc_id: r for r in lines.without_repeated_blocks(rows.documents(spark, texts)).collect()}
    for i, (a, b) in enumerate(around):
        assert found[i].text == texts[i] and not found[i].n_chunks_removed
        assert found[len(blocks) + i].text == "\n".join(a + b) and found[len(blocks) + i].n_chunks_removed == 1


def test_lines_go_where_all_pairs_say_so(spark):
    rng = random.Random(9)
    texts = ["\n".join(rng.choices(["", " ", *"abcdefgh"], k=rng.randint(1, 9))) for _ in range(60)]
    texts += [None, "z\nz\nz\nz\nz", "z\nz", "y\ny\ny"]
    first = {}
    for i, text in enumerate(texts):
        split = (text or "").split("\n")
        solid, gone = [k for k, line in enumerate(split) if line.strip()], set()
        for k, m in zip(solid, solid[1:], strict=False):
            doc, _, last = first.setdefault((split[k], split[m]), (i, k, m))
            if doc != i or k > last:
                gone |= set(range(k, m + 1))
        texts[i] = text, text and "\n".join(line for k, line in enumerate(split) if k not in gone)
    found = {r.doc_id: r.text for r in lines.without_repeated_blocks(rows.documents(spark, [t for t, _ in texts])).collect()}
    assert found == {i: left for i, (_, left) in enumerate(texts)}


def test_a_heading_beside_a_blank_line_stays(spark):
    texts = ["Introduction\n\nfirst text", "Introduction\n\nsecond text", "Introduction\n\nfirst text"]
    documents = rows.documents(spark, texts).selectExpr("*", "'own' AS n_chunks_removed", "4 AS n_cut", "5 AS doc")
    found = {r.doc_id: r for r in lines.without_repeated_blocks(documents).collect()}
    assert [found[i].text for i in range(3)] == [*texts[:2], ""] and found[2].n_chunks_removed == 1
    kept = lines.distinct_blocks(documents)
    assert kept.columns == documents.columns
    assert {(r.doc_id, r.text, r.n_chunks_removed, r.n_cut) for r in kept.collect()} == {(i, texts[i], "own", 4) for i in (0, 1)}
    assert not lines.distinct_blocks(documents.limit(0)).count()
