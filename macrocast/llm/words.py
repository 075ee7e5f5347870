"""Words of many texts at once as NumPy arrays: positions, owners and 64-bit hashes.

A word is a run of UTF-8 bytes without ASCII white space. Hashes depend on the bytes alone, so they agree between
workers and runs. Texts are handled in groups of bounded size; a single longer text makes a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 18

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Lower-case form of each byte: only A to Z change.
LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], np.uint8)

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, GROUP_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@dataclass
class Words:
    """Words of consecutive texts. ``text`` is the index of a word's text within the group."""

    first: int  # index of the group's first text in the batch
    n: int  # number of texts
    data: np.ndarray  # bytes of all texts
    ends: np.ndarray  # n + 1 offsets of the texts in data
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.n)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every run of ``size`` words; a text of fewer words, but not none, is one run."""
        total = len(self.hash)
        value = np.zeros(max(total - size + 1, 0), np.uint64)
        for i in range(size):
            value = mix(value + self.hash[i : i + len(value)] + np.uint64(i + 1))
        inside = self.text[: len(value)] == self.text[size - 1 :][: len(value)]
        counts = self.counts()
        short = np.flatnonzero((counts > 0) & (counts < size))
        begin = np.cumsum(counts) - counts
        rest = np.empty(len(short), np.uint64)
        for k, i in enumerate(short):
            whole = np.uint64(len(self.hash[begin[i] : begin[i] + counts[i]]))
            for word in self.hash[begin[i] : begin[i] + counts[i]]:
                whole = mix(np.array([whole + word]))[0]
            rest[k] = whole
        return np.concatenate([self.text[: len(value)][inside], short]), np.concatenate([value[inside], rest])


def distinct(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values within each text."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def words(batch: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a batch of texts in groups; null texts have none. With ``lower``, A to Z hash as a to z."""
    texts = pa.array(batch).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1)
        yield _group(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], first, lower)
        first = last


def _group(data: np.ndarray, ends: np.ndarray, first: int, lower: bool) -> Words:
    data = LOWER[data] if lower else data
    inside = ~SPACE[data]
    edge = ends[:-1][np.diff(ends) > 0]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[edge] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edge[1:] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_FACTOR, len(data)), out=total[1:])
    value = (total[end] - total[start]) * _power(_INVERSE, len(data) + 1)[start]
    text = np.searchsorted(ends, start, "right") - 1
    return Words(first, len(ends) - 1, data, ends, text, start, end, mix(value))
