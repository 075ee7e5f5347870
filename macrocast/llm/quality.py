"""Quality rules for whole texts: minimum length, repetition, and distance from ordinary prose.

A text's mix of character classes and of common words is compared with that of ordinary prose by Jensen-Shannon
distance (0: the same mix, 1: nothing in common). Words are compared with each known language and the nearest
counts, so the language needn't be known. Texts too short for stable shares skip that comparison, and so do texts with
hardly any of the common words: they are in another language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrocast.llm.texts import prepare
from macrocast.llm.words import Words, distinct, mix, words

MIN_WORDS = 50
MAX_REPEATED = 0.5

# Shares of character classes in ordinary prose: lower case, accented letters and digits; upper case; white space;
# punctuation; symbols.
PROSE = [0.80, 0.025, 0.150, 0.024, 0.001]
MAX_CHARACTER_DISTANCE = 0.165

# Shares of the most common words in ordinary prose.
COMMON = {
    "en": {"the": 0.065, "of": 0.035, "and": 0.03, "to": 0.027, "a": 0.02, "in": 0.02, "is": 0.01, "that": 0.01},
    "fr": {"de": 0.05, "la": 0.03, "le": 0.025, "et": 0.022, "les": 0.02, "des": 0.02, "en": 0.013, "que": 0.01},
    "de": {"der": 0.035, "die": 0.035, "und": 0.03, "in": 0.018, "den": 0.013, "von": 0.01, "zu": 0.01, "das": 0.01},
    "es": {"de": 0.06, "la": 0.04, "que": 0.03, "el": 0.03, "en": 0.027, "y": 0.025, "a": 0.02, "los": 0.017},
}
MIN_COMMON_WORDS = 200
MAX_WORD_DISTANCE = 0.27
# A text is in none of these languages if fewer of its words are common ones. Its word distance is 0.
MIN_COMMON_SHARE = 0.01

SYMBOLS = list(b"#*$%&|<>")
RESULT = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "character_distance:double,word_distance:double>"
)


def _classes() -> np.ndarray:
    """Class of each byte, in the order of PROSE; -1 for the later bytes of a character."""
    of = np.full(256, 4)
    of[list(b".,;:!?'\"()-")] = 3
    of[list(b" \t\n\v\f\r")] = 2
    of[48:58], of[65:91], of[97:123], of[128:192], of[192:] = 0, 1, 0, -1, 0
    return of


def js_distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of shares to the reference; 0 for rows without any."""
    middle = (shares + reference) / 2

    def divergence(part: np.ndarray) -> np.ndarray:
        return np.sum(part * np.log2(np.where(part > 0, part, 1) / np.where(part > 0, middle, 1)), axis=1)

    distance = np.sqrt(np.maximum(divergence(shares) + divergence(np.broadcast_to(reference, shares.shape)), 0) / 2)
    return np.where(shares.sum(axis=1) > 0, distance, 0.0)


def _repeated(group: Words) -> np.ndarray:
    """Words of each text that lie in a run of three words which the text holds twice or more."""
    n = len(group.hash)
    hit = np.zeros(n, bool)
    if n >= 3:
        run = mix(mix(mix(group.hash[:-2]) + group.hash[1:-1]) + group.hash[2:])
        run = mix(run + group.text[:-2].astype(np.uint64))
        at = np.flatnonzero(group.text[:-2] == group.text[2:])
        at = at[np.argsort(run[at])]
        same = run[at[1:]] == run[at[:-1]]
        at = at[np.append(same, False) | np.insert(same, 0, False)] if len(at) else at
        for i in range(3):
            hit[at + i] = True
    return np.bincount(group.text[hit], minlength=group.n)


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _word_codes(names: list[str]) -> np.ndarray:
    """Hashes of single words."""
    return np.concatenate([group.hash for group in words(pa.array(names))])


def measure(texts: pa.Array) -> pa.Array:
    """Counts and distances of each text; null texts count as empty."""
    classes, out = _classes(), []
    known = sorted({word for common in COMMON.values() for word in common})
    codes = _word_codes(known)
    order = np.argsort(codes)
    for group in words(texts, lower=False):
        n = group.n
        owner = np.repeat(np.arange(n), np.diff(group.ends))
        by_byte = np.bincount(owner * 256 + group.data, minlength=n * 256).reshape(n, 256)
        by_class = np.stack([by_byte[:, classes == k].sum(axis=1) for k in range(len(PROSE))], axis=1)
        n_words = group.counts()
        place = np.minimum(np.searchsorted(codes[order], group.hash), len(codes) - 1)
        found = codes[order][place] == group.hash
        table = np.bincount(group.text[found] * len(known) + order[place[found]], minlength=n * len(known))
        table = table.reshape(n, len(known)) / np.maximum(n_words, 1)[:, None]
        nearest, most = np.ones(n), np.zeros(n)
        for common in COMMON.values():
            shares = table[:, [known.index(word) for word in common]]
            most = np.maximum(most, shares.sum(axis=1))
            shares = np.column_stack([shares, np.where(n_words > 0, 1 - shares.sum(axis=1), 0)])
            reference = np.array([*common.values(), 1 - sum(common.values())])
            nearest = np.minimum(nearest, js_distance(shares, reference))
        characters = by_class.sum(axis=1)
        out.append((
            n_words,
            characters - by_class[:, 2],
            by_byte[:, SYMBOLS].sum(axis=1),
            np.array([_repeated_lines(t.as_py() or "") for t in texts.slice(group.first, n)], int),
            _repeated(group),
            js_distance(by_class / np.maximum(characters, 1)[:, None], np.array(PROSE)),
            np.where(most < MIN_COMMON_SHARE, 0.0, nearest),
        ))
    columns = [np.concatenate(column) for column in zip(*out)] if out else [np.empty(0)] * 7
    names = [field.split(":")[0] for field in RESULT[7:-1].split(",")]
    kinds = [pa.int64()] * 5 + [pa.float64()] * 2
    return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def quality(docs: DataFrame, text: str | Column = "text") -> Column:
    """Struct of each whole text's counts, its distances from ordinary prose, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated runs of three. ``kept``: neither
    that nor too far from ordinary prose. A null text counts as empty and isn't kept.
    """
    prepare(docs.sparkSession)

    @F.arrow_udf(RESULT)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield measure(batch)

    return measured(text)


def judged(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct column ``into`` with what :func:`quality` measures, ``base_failed`` and ``kept``."""
    rated = docs.withColumn(into, quality(docs, F.col(text)))
    of = F.col(into)
    failed = (of.n_words < MIN_WORDS) | (of.n_repeat_words > MAX_REPEATED * of.n_words)
    strange = (of.character_distance > MAX_CHARACTER_DISTANCE) | (
        (of.n_words >= MIN_COMMON_WORDS) & (of.word_distance > MAX_WORD_DISTANCE)
    )
    return rated.withColumn(into, of.withField("base_failed", failed).withField("kept", ~failed & ~strange))
