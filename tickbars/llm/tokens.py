"""Token ids of whole texts with the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
_PUNCTUATION, _DIGITS = ".,;:!?", "0123456789"
#: Bytes that a task spends on remembered words; beyond them, it starts afresh.
_REMEMBERED = 128 << 20
#: What a word takes besides its letters: a place in the table, the string's head, its number and its ids.
_OF_A_WORD = 180
_TEXTS_AT_ONCE = 2000
_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    For tokenizers that lower-case, drop white space, and split letters from
    digits and punctuation, so that a text's ids are those of its words in
    turn.  Each word of a batch is looked up once, and only words that were not
    met before go through the library.  The ids of all known words lie one
    after another in one array.
    """

    def __init__(self, tokenizer_json: str, end_of_word: str = "</w>"):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.ends = np.zeros(self.library.get_vocab_size(with_added_tokens=True), bool)
        for token, number in self.library.get_vocab().items():
            self.ends[number] = token.endswith(end_of_word)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids, self.edges = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _each(self, texts: list[str]) -> list[bytes]:
        """The library's ids of each text, as bytes."""
        return [np.array(x.ids, "<u4").tobytes() for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _library_ids(self, words: list[str]) -> dict[str, bytes]:
        """Words of plain letters go through the library together; a token with a word's end closes each."""
        letters = [w for w in words if _PLAIN(w)]
        ids = np.frombuffer(self._each([" ".join(letters)])[0], "<u4")
        stops, packed = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist(), ids.tobytes()
        found = {w: packed[a:b] for w, a, b in zip(letters, [0, *stops[:-1]], stops, strict=True)} if letters else {}
        others = [w for w in words if w not in found]
        return found | dict(zip(others, self._each(others), strict=True))

    def _learn(self, words: list[str]) -> None:
        """Add new, distinct words, and what is left of them without punctuation at the end."""
        cores = []
        for word in words:
            core = word.rstrip(_PUNCTUATION)
            # punctuation after a letter or digit is encoded apart from it
            apart = core and len(core) < len(word) and (core[-1].isalpha() or core[-1] in _DIGITS)
            cores.append(core if apart else word)
        tails = list({w[len(c) :] for w, c in zip(words, cores, strict=True)})
        tail_ids = dict(zip(tails, self._each(tails), strict=True))
        new = self._library_ids([c for c in dict.fromkeys(cores) if c not in self.known])
        old, edges = self.ids.tobytes(), self.edges
        found = dict(new)
        for word, core in zip(words, cores, strict=True):
            if word not in found:
                at = self.known.get(core)
                ids = new[core] if at is None else old[4 * edges[at] : 4 * edges[at + 1]]
                found[word] = ids + tail_ids[word[len(core) :]]
        self.held += sum(map(len, found)) + _OF_A_WORD * len(found)
        self.known.update(zip(found, range(len(self.known), len(self.known) + len(found)), strict=True))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found.values()), "<u4")])
        self.edges = np.concatenate([edges, edges[-1] + np.cumsum([len(x) // 4 for x in found.values()], dtype=np.int64)])

    def _places(self, words: list[str]) -> np.ndarray:
        """Where each word stands among the known ones."""
        place = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(place < 0)
        if not len(missing):
            return place
        if self.held > _REMEMBERED:
            self._forget()
            missing = range(len(words))
        self._learn([words[i] for i in missing])
        place[missing] = [self.known[words[i]] for i in missing]
        return place

    def encode(self, texts: pa.Array | list[bytes | None]) -> Iterator[np.ndarray]:
        """Each text's ids as unsigned 32-bit integers; null and blank texts have none."""
        texts = pc.fill_null(pa.array(texts, pa.binary()).cast(pa.string()), "")
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            yield from self._encode(texts.slice(at, _TEXTS_AT_ONCE))

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        # may hold a special token, which the library finds before it lower-cases
        special = pc.match_substring(texts, "<|")
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(special, "", texts)))
        words = split.flatten().dictionary_encode()
        place = self._places(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        start = self.edges[place]
        many = self.edges[place + 1] - start
        ends = np.cumsum(many)
        ids = self.ids[np.arange(many.sum()) + np.repeat(start - ends + many, many)]
        stops = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(split).to_numpy())].tolist()
        for i, (whole, a, b) in enumerate(zip(special.to_pylist(), [0, *stops[:-1]], stops, strict=True)):
            yield np.frombuffer(self._each([texts[i].as_py()])[0], "<u4") if whole else ids[a:b]


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, a few MB; tasks get it from the driver and need no file of their own."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _kept(key: int, tokenizer_json: str) -> WordEncoder:
    """This process's encoder.  Tasks import this function, so they find what earlier tasks left here."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def shared_encoder(spark: SparkSession, path: str):
    """A function for tasks that gives the encoder; a Python worker keeps it, with its words, between tasks."""
    text = spark.sparkContext.broadcast(read_tokenizer(path))
    key = zlib.crc32(text.value.encode())
    return lambda: _kept(key, text.value)
