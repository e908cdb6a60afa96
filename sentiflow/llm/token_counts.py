"""Token counts of a byte-level BPE vocabulary, from a finite-state transducer.

Reading a word byte by byte, the transducer knows for every place where a token may
still begin which token ended there and how many tokens that took.  That is all a
further byte can depend on, so these facts are its state, and each transition is
annotated with the change of the token count.  States and transitions are compiled
when a text first needs them.

Long texts are read in chunks.  What a chunk does to the state before it is a map of
its own: only the part before its first word boundary depends on that state.  Maps
compose associatively, so the chunks are read apart and then joined pairwise.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from typing import NamedTuple

import regex
from pyspark.sql import Column

from sentiflow.llm.arrow_text import text_struct
from sentiflow.llm.bpe import _UNCOMMON, Memo, Merges, byte_alphabet

CHUNK_CHARS = 1 << 16
_MAX_STATES = 150_000
# The split pattern of the byte-level pre-tokenizer.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A word always begins where white space follows something else.
_RUNS = re.compile(r"\s*\S+|\s+")
_BOUNDARY = re.compile(r"(?<=\S)(?=\s)")


class WordTransducer:
    """Counts the tokens of single words, given as bytes."""

    def __init__(self, model: dict):
        codes = {c: b for b, c in enumerate(byte_alphabet())}
        self._symbols = [model["vocab"][c] for c in byte_alphabet()]
        self._merges = Merges(model)
        self._token = {bytes([codes[c] for c in token]): i for token, i in model["vocab"].items()
                       if all(c in codes for c in token)}
        self._bytes_of = {i: token for token, i in self._token.items()}
        self._beginnings = {token[:n] for token in self._token for n in range(1, len(token) + 1)}
        self._fits: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = ((b"", -1, 0),)
        self._states, self._number, self._next = [start], {start: 0}, [{}]

    def _follows(self, last: int, token: int) -> bool:
        """Whether encoding the bytes of both tokens gives just these two (``last`` -1: nothing before)."""
        known = self._fits.get((last, token))
        if known is None:
            data = (self._bytes_of[last] if last >= 0 else b"") + self._bytes_of[token]
            known = self._merges.apply([self._symbols[b] for b in data]) == [i for i in (last, token) if i >= 0]
            if len(self._fits) >= 4 * _MAX_STATES:
                self._fits.clear()
            self._fits[last, token] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition of one state on one byte: next state and change of the count."""
        growing, ended = [], None
        for begun, last, behind in self._states[state]:
            begun += bytes((byte,))
            if begun in self._beginnings:
                growing.append((begun, last, behind))
                token = self._token.get(begun)
                if ended is None and token is not None and self._follows(last, token):
                    ended = token, behind + 1
        token, change = ended
        facts = (*((begun, last, behind - change) for begun, last, behind in growing), (b"", token, 0))
        number = self._number.setdefault(facts, len(self._states))
        if number == len(self._states):
            self._states.append(facts)
            self._next.append({})
        self._next[state][byte] = number, change
        return number, change

    def count(self, word: bytes) -> int:
        if len(self._states) > _MAX_STATES:
            self._reset()
        state = total = 0
        transitions = self._next
        for byte in word:
            state, change = transitions[state].get(byte) or self._compile(state, byte)
            total += change
        return total


class StateMap(NamedTuple):
    """What a chunk adds: text before its first word boundary, tokens up to the last one, text after it.

    Without a boundary ``after`` is None and ``before`` is the whole chunk.
    """

    before: str
    tokens: int
    after: str | None


class TokenCounter:
    """Counts tokens as the tokenizer file ``definition`` (its JSON text) gives them.

    Special strings inside a text count as one token each.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        self._definition = definition
        self._word = WordTransducer(parts["model"])
        self._of_run, self._of_word = Memo(self._count_run), Memo(lambda word: self._word.count(word.encode()))
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in parts["added_tokens"]))
        self._library = None

    def _count_run(self, run: str) -> int:
        return sum(map(self._of_word.__getitem__, _WORDS.findall(run)))

    def _count_between(self, text: str) -> int:
        """Tokens of text that begins and ends at word boundaries."""
        if _UNCOMMON.search(text):  # the library decides the classes of uncommon characters
            if self._library is None:
                from tokenizers import Tokenizer
                self._library = Tokenizer.from_str(self._definition)
            at, total = 0, 0
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text):
                total += self._word.count(text[start:end].encode())
            return total
        return sum(map(self._of_run.__getitem__, _RUNS.findall(text)))

    def state_map(self, chunk: str) -> StateMap:
        first = _BOUNDARY.search(chunk)
        if first is None:
            return StateMap(chunk, 0, None)
        start = first.start()
        near_end = [m.start() for m in _BOUNDARY.finditer(chunk, max(start, len(chunk) - 1000))]
        last = near_end[-1] if near_end else start
        return StateMap(chunk[:start], self._count_between(chunk[start:last]), chunk[last:])

    def compose(self, left: StateMap, right: StateMap) -> StateMap:
        """The map of two adjoining chunks."""
        if left.after is None:
            return StateMap(left.before + right.before, right.tokens, right.after)
        if right.after is None:
            return StateMap(left.before, left.tokens, left.after + right.before)
        joined = self._count_between(left.after + right.before)
        return StateMap(left.before, left.tokens + joined + right.tokens, right.after)

    def _count_plain(self, text: str, chunk_chars: int) -> int:
        if len(text) <= chunk_chars:
            return self._count_between(text)
        maps = [self.state_map(text[i: i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i: i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        before, tokens, after = maps[0]
        return self._count_between(before) + tokens + self._count_between(after or "")

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text; an empty text has none."""
        between = self._special.split(text)
        return len(between) - 1 + sum([self._count_plain(part, chunk_chars) for part in between])


def count_tokens(text: Column, definition: str) -> Column:
    """Tokens of each whole text as a bigint; a null text counts as empty."""
    def start():
        counter = token_counter(definition)
        return lambda data: (counter.count(data.decode()),)
    return text_struct(text, "n bigint", start)["n"]


@lru_cache(1)
def token_counter(definition: str) -> TokenCounter:
    """The counter of a tokenizer file's text, kept for the next tasks of the same worker."""
    return TokenCounter(definition)
