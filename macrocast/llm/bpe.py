"""Byte-level byte-pair encoding: token counts, token ids and decoding.

A word starts as one symbol for each UTF-8 byte, held in a doubly linked list. A heap holds the adjacent pairs
that the vocabulary can merge, lowest rank first; entries whose pair has changed since are skipped. The token
count of a word is its number of bytes less the number of merges, so counting needs no identifiers.

Texts are split into words as byte-level vocabularies do: a word carries the space before it. As most words
recur, each worker keeps the results of recent pieces of text in a table of bounded size.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrocast.llm.texts import prepare, vocabulary

# Contractions, then letters, digits or other signs with the space before them, then white space.
WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

KEPT_PIECES = 300_000
LONGEST_KEPT = 64


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class _Irregular(Exception):
    """White space beside a space: the text can't be cut there."""


class _Pieces(dict):
    """Results for pieces of text between single spaces, each taken with the space before it.

    A full table becomes the older one, from which pieces that are used again come back.
    """

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, piece: str):
        if (result := self.older.get(piece)) is None:
            if not piece or piece[0].isspace() or piece[-1].isspace():
                raise _Irregular
            result = self.compute(" " + piece)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= KEPT_PIECES // 2:
                self.older = dict(self)
                self.clear()
            self[piece] = result
        return result


class BytePairs:
    """One vocabulary, read from the text of its JSON file."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        ids = file["model"]["vocab"]
        letters = byte_letters()
        self.first = [ids[letters[byte]] for byte in range(256)]
        # Rank of each pair of ids, as one number, and the id that each rank merges to.
        self.merges, self.merged = {}, []
        for rank, pair in enumerate(file["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        back = {letter: byte for byte, letter in letters.items()}
        self.strings = {i: bytes(back[letter] for letter in word) for word, i in ids.items()}
        self.strings |= {i: word.encode() for word, i in self.special.items()}
        word_count = lru_cache(50_000)(lambda word: len(word.encode()) - self.merge(word)[1])
        word_ids = lru_cache(50_000)(lambda word: np.array(self.merge(word)[0], "<i4").tobytes())
        self._counts = _Pieces(lambda piece: sum(map(word_count, WORDS.findall(piece))))
        self._ids = _Pieces(lambda piece: b"".join(map(word_ids, WORDS.findall(piece))))

    def merge(self, word: str) -> tuple[list[int], int]:
        """The symbols that are left of a word, and how many merges it took. A heap entry is ``rank * n + place``."""
        symbols = [self.first[byte] for byte in word.encode()]
        n, get, merged = len(symbols), self.merges.get, self.merged
        ranks = [get(a << 32 | b) for a, b in zip(symbols, symbols[1:])]
        heap = [rank * n + i for i, rank in enumerate(ranks) if rank is not None]
        if not heap:
            return symbols, 0
        heapify(heap)
        # ``ranks`` holds the rank of each symbol and the one after it now, so entries of changed pairs are known as stale.
        ranks.append(None)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges = 0
        while heap:
            rank, i = divmod(heappop(heap), n)
            if ranks[i] != rank:
                continue
            j = after[i]
            symbols[i] = symbol = merged[rank]
            symbols[j], ranks[j] = -1, None
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                ranks[i] = found = get(symbol << 32 | symbols[k])
                if found is not None:
                    heappush(heap, found * n + i)
            else:
                ranks[i] = None
            if (h := before[i]) >= 0:
                ranks[h] = found = get(symbols[h] << 32 | symbol)
                if found is not None:
                    heappush(heap, found * n + h)
        return [symbol for symbol in symbols if symbol >= 0], merges

    def _segments(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text cut at special tokens, each part with whether it is one."""
        for i, part in enumerate(self._special.split(text)):
            if part:
                yield part, i % 2 == 1

    @staticmethod
    def _fold(text: str, pieces: _Pieces, join: Callable):
        head, *rest = text.split(" ")
        try:
            if rest and head[-1:].isspace():
                raise _Irregular
            return join([pieces.compute(head), *map(pieces.__getitem__, rest)])
        except _Irregular:
            return pieces.compute(text)

    def count(self, text: str) -> int:
        """Number of tokens, without making them."""
        return sum(1 if special else self._fold(part, self._counts, sum) for part, special in self._segments(text))

    def encode(self, text: str) -> np.ndarray:
        """Token ids (int32)."""
        parts = (
            np.array([self.special[part]], "<i4").tobytes() if special else self._fold(part, self._ids, b"".join)
            for part, special in self._segments(text)
        )
        return np.frombuffer(b"".join(parts), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings of the ids, joined; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(2)
def load(definition: str) -> BytePairs:
    return BytePairs(definition)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, text: str | Column = "text") -> Column:
    """Column with the number of tokens of each whole text; null counts as empty.

    ``tokenizer``: path of a byte-level BPE file in JSON, or the folder of ``byte_bpe_50k.json``.
    """
    source = vocabulary(prepare(docs.sparkSession), tokenizer, "byte_bpe_50k.json")

    @F.arrow_udf("bigint")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load(source.value)
        for batch in batches:
            yield pa.array([model.count(t.as_py() or "") for t in batch], pa.int64())

    return counts(text)


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text: str | Column = "text") -> Column:
    """Column with the token ids (array<int>) of each whole text; null counts as empty."""
    source = vocabulary(prepare(docs.sparkSession), tokenizer, "byte_bpe_50k.json")

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load(source.value)
        for batch in batches:
            ids = [model.encode(t.as_py() or "") for t in batch]
            ends = np.cumsum([0, *map(len, ids)], dtype="i4")
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "i4"), *ids]))

    return encoded(text)


def decode_ids(docs: DataFrame, tokenizer: str | None = None, ids: str | Column = "ids") -> Column:
    """Column with the text of each array of token ids; null counts as empty."""
    source = vocabulary(prepare(docs.sparkSession), tokenizer, "byte_bpe_50k.json")

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load(source.value)
        for batch in batches:
            yield pa.array([model.decode(x.values.to_numpy()) if x.is_valid else "" for x in batch], pa.string())

    return decoded(ids)
