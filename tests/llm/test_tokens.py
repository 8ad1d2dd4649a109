"""Token stores and packed sequences, compared with the tokenizer's own ids."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import rows
from tickbars.llm import packing, token_store, tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD = ["It's don't!! we'll.", "x<|endoftext|>y", "É́ ́x İ ΣΑΣ ſ", "12 34.5,6;; ...a!?", "日本語。テスト 'S 's't", "ﬁ ǅ ẞ", "word». a². ٣."]


def test_words_give_the_ids_of_the_text(path):
    encoder, library = tokens.WordEncoder(tokens.read_tokenizer(path)), Tokenizer.from_file(path)
    texts = [t or "" for t in rows.texts(7)] + ODD
    for _ in range(2):
        found = encoder.encode([t.encode() for t in texts])
        assert [x.tolist() for x in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_numbers_come_back():
    for count in (0, 1, 4, 1001):
        numbers = np.random.default_rng(count).integers(0, 2**32, count) >> np.arange(count) % 32
        assert (token_store.unpack(*token_store.pack(numbers), count) == numbers).all()


def test_store_holds_all_ids_in_order(spark, scratch, path):
    texts = rows.texts(8) + ODD
    token_store.write_store(rows.documents(spark, texts), f"{scratch}/s", path, 2)
    library, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in token_store.read_store(spark, f"{scratch}/s").collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_store.checksums(spark, f"{scratch}/s").collect()}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[i].start, found[i].n_tokens, bytes(found[i].ids), sums[i]) == (start, len(ids), ids.tobytes(), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_pieces_fill_sequences_without_gaps(spark, path):
    found = packing.pack_sequences(rows.documents(spark, rows.texts(9)), path, 1, 64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    for pieces in documents.values():
        pieces.sort()
        assert all(start == 64 * k == 64 * piece for k, (piece, start, _) in enumerate(pieces))
        assert all(n == 64 for _, _, n in pieces[:-1])
    assert len(sequences) <= -(-sum(r.length for r in found) // 64) + 1


def test_fullest_combination():
    assert packing.fullest({7: 1, 5: 2, 3: 1}, 10) == {5: 2} or packing.fullest({7: 1, 5: 2, 3: 1}, 10) == {7: 1, 3: 1}
    assert packing.fullest({6: 3}, 11) == {6: 1} and not packing.fullest({}, 5)
