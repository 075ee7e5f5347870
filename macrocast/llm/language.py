"""Language of a text by a string kernel.

The kernel of two texts is the number of letter n-grams (one to three letters, counted once) that both hold, over
the geometric mean of their own numbers. A bounded number of landmark texts stands for the whole corpus (Nyström
approximation), and kernel ridge regression learns one score for each language against the rest. As a score is
linear in the n-grams present, landmarks and coefficients are multiplied once into a table of n-gram weights.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrocast.llm.texts import prepare

# Training texts of each language at most, and how many of them are landmarks.
TRAINING_TEXTS = 400
LANDMARKS = 60
# Landmarks whose n-grams are laid out at once while fitting, which bounds the memory.
BLOCK = 32
# The most frequent letters have codes of their own; 0 is for all others, 1 for what isn't a letter.
LETTERS = 62
RIDGE = 1e-3
UNKNOWN = "und"


def _codes(text: str, alphabet: dict[int, int]) -> np.ndarray:
    """Code of each character of the lower-case text, with runs of other characters than letters as one."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    kinds, where = np.unique(points, return_inverse=True) if len(points) < 2000 else _by_table(points)
    own = np.array([alphabet.get(c, 0) if chr(c).isalpha() else 1 for c in kinds.tolist()], np.int64)
    codes = np.concatenate([[1], own[where], [1]])
    return codes[np.append(True, (codes[1:] != 1) | (codes[:-1] != 1))]


def _by_table(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As np.unique with inverse, without sorting long texts."""
    kinds = np.flatnonzero(np.bincount(points))
    place = np.zeros(kinds[-1] + 1, np.int64)
    place[kinds] = np.arange(len(kinds))
    return kinds, place[points]


def ngrams(text: str, alphabet: dict[int, int]) -> np.ndarray:
    """Sorted codes of the distinct n-grams of one to three characters."""
    size = LETTERS + 2
    one = _codes(text, alphabet)
    two = one[:-1] * size + one[1:]
    three = two[:-1] * size + one[2:]
    seen = np.zeros(size + size**2 + size**3, bool)
    seen[one], seen[size + two], seen[size + size**2 + three] = True, True, True
    return np.flatnonzero(seen)


@dataclass
class LanguageModel:
    languages: list[str]
    alphabet: dict[int, int]
    weights: np.ndarray  # n-gram x language

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1; ``und`` and 0 for a text without letters."""
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        present = ngrams(text, self.alphabet)
        scores = self.weights[present].sum(axis=0) / np.sqrt(len(present))
        best = int(np.argmax(scores))
        return self.languages[best], float(np.clip((1 + scores[best]) / 2, 0, 1))


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Learn from labelled texts; each also counts by a short excerpt, so that short texts are known too."""
    letters = Counter(c for text in texts for c in text.lower() if c.isalpha())
    alphabet = {ord(c): i + 2 for i, (c, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:LETTERS])}
    languages = sorted(set(labels))
    n_grams = sum((LETTERS + 2) ** n for n in (1, 2, 3))
    if not languages:
        return LanguageModel([UNKNOWN], {}, np.zeros((n_grams, 1), "f4"))
    rows, owner = [], []
    for text, label in zip(texts, labels):
        words = text.split()
        at = zlib.crc32(text.encode()) % max(len(words), 1)
        for part in (text, " ".join(words[at : at + 12])):
            rows.append(ngrams(part, alphabet))
            owner.append(languages.index(label))
    seen, chosen = Counter(), []
    for i in range(0, len(rows), 2):
        seen[owner[i]] += 1
        if seen[owner[i]] <= LANDMARKS:
            chosen.append(i)
    size = np.sqrt([len(row) for row in rows])
    kernel = np.empty((len(rows), len(chosen)))
    for first in range(0, len(chosen), BLOCK):
        block = chosen[first : first + BLOCK]
        presence = np.zeros((n_grams, len(block)), "f4")
        for k, i in enumerate(block):
            presence[rows[i], k] = 1 / size[i]
        for i, row in enumerate(rows):
            kernel[i, first : first + len(block)] = presence[row].sum(axis=0) / size[i]
    share = np.bincount(owner, minlength=len(languages))
    weight = 1 / share[owner]  # languages count alike, however many texts they have
    target = np.where(np.arange(len(languages)) == np.array(owner)[:, None], 1.0, -1.0)
    left = kernel.T @ (kernel * weight[:, None]) + RIDGE * (kernel[chosen] + 1e-6 * np.eye(len(chosen)))
    solved = np.linalg.solve(left, kernel.T @ (target * weight[:, None]))
    weights = np.zeros((n_grams, len(languages)), "f4")
    for i, coefficients in zip(chosen, solved):
        weights[rows[i]] += (coefficients / size[i]).astype("f4")
    return LanguageModel(languages, alphabet, weights)


def train(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit on at most ``TRAINING_TEXTS`` whole texts of each language, picked by a hash of their key."""
    known = docs.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
    order = Window.partitionBy(language).orderBy(F.xxhash64(key), key)
    picked = known.select(key, language).withColumn("_place", F.row_number().over(order))
    picked = picked.filter(F.col("_place") <= TRAINING_TEXTS).select(F.col(key).alias("_key"))
    # One row for each picked text: a few hundred for each language, whatever the corpus holds.
    rows = known.join(F.broadcast(picked), F.col(key) == F.col("_key")).select(text, language).collect()
    rows.sort(key=lambda row: (row[1], zlib.crc32(row[0].encode()), row[0]))
    return fit([row[0] for row in rows], [row[1] for row in rows])


def identify(docs: DataFrame, model: LanguageModel, text: str | Column = "text") -> Column:
    """Struct column with the language of each whole text (``lang_pred``) and its ``score`` from 0 to 1."""
    shared = prepare(docs.sparkSession).sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang_pred", "score"],
            )

    return predicted(text)
