"""Mixed sequences, checked token by token and against a plain count of what each source was owed."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import rows
from tickbars.llm.mixing import Rounds, mix_sequences
from tickbars.llm.queries import tokenizer_path


@pytest.mark.parametrize("seed", range(6))
def test_every_token_has_one_place_and_every_sequence_the_mixture(seed):
    rng = random.Random(seed)
    tokens = [rng.choice([0, 5, 63, 64, 900, 20_000, 70_000]) for _ in range(rng.randint(1, 9))]
    rounds = Rounds(tokens, 512, 16)
    queue, first, last = [], [], []
    for q, n in enumerate(tokens):
        cuts = sorted({0, n, *(rng.randrange(n) for _ in range(n // 300))})
        for a, b in zip(cuts, cuts[1:], strict=False):
            queue.append(q), first.append(a), last.append(b)
    row, start, length, sequence, offset = rounds.places(*(np.array(x, np.int64) for x in (queue, first, last)))
    held, mixture = defaultdict(list), defaultdict(Counter)
    covered = Counter()
    for i, a, n, s, o in zip(row, start, length, sequence, offset, strict=True):
        assert n > 0 and first[i] <= a and a + n <= last[i]
        held[s].append((o, n))
        mixture[s][queue[i]] += n
        covered[i] += n
    assert all(covered[i] == b - a for i, (a, b) in enumerate(zip(first, last, strict=True)))
    for s, pieces in held.items():
        end = 0
        for o, n in sorted(pieces):
            assert o == end
            end += n
        assert end == 512 if s < sum(tokens) // 512 else end & end - 1 == 0
        if s < rounds.full:
            assert all(abs(mixture[s][q] - 512 * n / sum(tokens)) <= 3 * 16 + 1 for q, n in enumerate(tokens))


def test_places_are_the_same_with_large_numbers():
    tokens = [123_456, 7_890, 55_555]
    small, large = Rounds(tokens, 256, 8), Rounds(tokens, 256, 8)
    large.kind, large.slices, large.left = object, large.slices.astype(object), large.left.astype(object)
    args = np.arange(3), np.zeros(3, np.int64), np.array(tokens)
    for a, b in zip(small.places(*args), large.places(*args), strict=True):
        assert (a == b).all()


def test_pieces_hold_the_documents_tokens(spark):
    texts = rows.texts(5)
    documents = rows.documents(spark, texts)
    sources = "CASE doc_id % 4 WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN 'a' ELSE concat('b', doc_id % 7) END"
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    for queues in (1024, 3):
        found = mix_sequences(documents.selectExpr("* EXCEPT (source)", f"{sources} AS source"), tokenizer_path(), 1, 256, 16, queues).collect()
        of_doc, of_sequence = defaultdict(list), defaultdict(list)
        for r in found:
            assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length])
            of_doc[r.doc_id].append((r.start, r.length))
            of_sequence[r.sequence_id].append((r.offset, r.length))
        for pieces in [*of_doc.values(), *of_sequence.values()]:
            pieces.sort()
            assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert all(sum(n for _, n in of_doc[i]) == len(x) for i, x in enumerate(ids))
        sizes = [sum(n for _, n in x) for x in of_sequence.values()]
        assert max(sizes) <= 256 and all(n & n - 1 == 0 for n in sizes)
    assert not mix_sequences(rows.documents(spark, []), tokenizer_path(), 1).count()


