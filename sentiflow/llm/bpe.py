"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

A word's symbols form a doubly linked list.  A priority queue holds the merge rank
of every adjacent pair; the lowest rank is merged first, and entries whose symbols
have changed since they were queued are skipped.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import regex
from pyspark.sql import Column

from sentiflow.llm.arrow_text import sha256_hex, text_struct

# All but Latin, Greek and Cyrillic text and common punctuation: there Python's tables of case,
# classes, white space and composition may differ from the tokenizer library's.
_UNCOMMON = re.compile("[^\0-\x1b\x20-\u052f\u2010-\u2027\u2030-\u205e\u20ac]")
_MEMO_WORDS = 250_000


@lru_cache(1)
def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def in_byte_alphabet(word: str) -> str:
    if word.isascii() and word.isprintable() and " " not in word:
        return word
    alphabet = byte_alphabet()
    return "".join([alphabet[b] for b in word.encode()])


class Memo(dict):
    """Results of a function of one string, of which the recently used ones are kept.

    Frequent words stay although most words of a corpus are rare: a full memo becomes
    the older half, from which what is still in use moves over.
    """

    def __init__(self, of: Callable[[str], tuple[int, ...]], size: int = _MEMO_WORDS):
        super().__init__()
        self._of, self._size, self._older = of, size, {}

    def __missing__(self, key: str) -> tuple[int, ...]:
        value = self._older.get(key)
        if value is None:
            value = self._of(key)
            if len(key) > 64:
                return value
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class Merges:
    """The merge table of a vocabulary: the rank of each pair of ids and the id it becomes."""

    def __init__(self, model: dict):
        ids = model["vocab"]
        self._rank = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self._merged = [ids[a + b] for a, b in model["merges"]]

    def apply(self, symbols: list[int]) -> list[int]:
        """The ids of one word after all merges, lowest rank first and leftmost among equals."""
        n = len(symbols)
        if n < 2:
            return symbols
        rank_of, merged = self._rank.get, self._merged
        symbols = [*symbols, 0]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        # An entry is rank * n + position, so that plain integers order the queue.
        queue = [rank * n + i for i in range(n - 1)
                 if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = after[i]
            if j >= n or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = merged[rank], -1
            k = after[i] = after[j]
            before[k] = i
            if k < n and (rank := rank_of(symbols[i] << 32 | symbols[k])) is not None:
                heapq.heappush(queue, rank * n + i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] << 32 | symbols[i])) is not None:
                heapq.heappush(queue, rank * n + h)
        return [s for s in symbols[:n] if s >= 0]


class WordCodec:
    """Encoder and decoder for a vocabulary of lower-case words with a word-end suffix.

    ``definition`` is the JSON text of the tokenizer file.  Texts are composed (NFC)
    and lower-cased, white space is dropped, and special strings inside a text become
    their special ids, as the file asks.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self._ids = model["vocab"]
        self._merges = Merges(model)
        self._suffix = model["end_of_word_suffix"] or ""
        self._special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(split["pattern"]["Regex"])
        self._definition = definition
        self._library = None
        self._of_run = Memo(self._encode_run)
        size = 1 + max([*self._ids.values(), *self._special.values()])
        self.tokens = [""] * size
        for token, i in [*self._ids.items(), *self._special.items()]:
            self.tokens[i] = token

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word that is given in the byte alphabet."""
        ids = self._ids
        return tuple(self._merges.apply([*map(ids.__getitem__, word[:-1]), ids[word[-1] + self._suffix]]))

    def _encode_run(self, run: str) -> tuple[int, ...]:
        """Ids of the characters between two white spaces, which may hold several words."""
        words = self._words.findall(run)
        if len(words) == 1:
            return self._encode_word(in_byte_alphabet(words[0]))
        return tuple([i for word in words for i in self._of_run[word]])

    def _encode_rare(self, text: str) -> list[int]:
        """As ``encode`` for a text with uncommon characters, whose classes the library decides."""
        if self._library is None:
            from tokenizers import Tokenizer
            self._library = Tokenizer.from_str(self._definition)
        words = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))
        return [i for word, _ in words for i in self._encode_word(word)]

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text; an empty text has none."""
        if "<|" in text:
            pieces = self._special_pattern.split(text)
            if len(pieces) > 1:
                return [i for p in pieces for i in ([self._special[p]] if p in self._special else self.encode(p))]
        if _UNCOMMON.search(text):
            return self._encode_rare(text)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final sigma
        return list(chain.from_iterable(map(self._of_run.__getitem__, text.lower().split())))

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, joined by one space."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode(text: Column, definition: str) -> Column:
    """Token ids of each whole text as an array; a null text counts as empty."""
    def start():
        codec = word_codec(definition)
        return lambda data: (codec.encode(data.decode()),)
    return text_struct(text, "ids array<int>", start)["ids"]


def round_trip_digests(text: Column, definition: str) -> Column:
    """Each whole text encoded and decoded again, as a struct of digests.

    Fields: ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by one space) and
    ``decoded_sha256``.  The ids themselves, several times the size of the text, stay
    in the task.
    """
    def start():
        codec = word_codec(definition)
        decimals = [str(i) for i in range(len(codec.tokens))]

        def digests(data: bytes) -> tuple[int, str, str]:
            ids = codec.encode(data.decode())
            return (len(ids), sha256_hex(" ".join(map(decimals.__getitem__, ids)).encode()),
                    sha256_hex(codec.decode(ids).encode()))
        return digests
    return text_struct(text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start)


@lru_cache(1)
def word_codec(definition: str) -> WordCodec:
    """The codec of a tokenizer file's text, kept for the next tasks of the same worker."""
    return WordCodec(definition)
