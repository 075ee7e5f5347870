"""Regression forests and gradient boosting, one model per group of rows.

Spark deals the groups (a market's months, or one fold of them) over the cluster and each task fits the models of its
groups, so one job fits them all, however many markets there are. A group holds monthly rows of one market only and
stays small.

All trees of a forest grow together, one level at a time. Every split is exact: all features and all cuts between
different values are tried. A forest with fewer trees, a smaller depth or a larger minimum split size is a part of the
full one, so a search grows each forest once and reads the others from it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrocast.config import ship_package

# Trees that grow together; bounds the memory of a level.
TOGETHER = 50

# Values of a level's rows that are compared at once.
CACHED = 1 << 13

# Fits the first two arguments (features, target) and predicts the rows of the third.
Model = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass
class Trees:
    """Nodes of several trees; the first ones are the roots. A leaf has feature -1."""

    roots: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray  # the right child follows the left one
    value: np.ndarray
    rows: np.ndarray

    def predict(self, x: np.ndarray, max_depth: int | None = None, min_split: int = 2) -> np.ndarray:
        """Prediction of each tree (row) for each row of ``x`` (column), as if grown with these limits."""
        node = np.repeat(np.arange(self.roots)[:, None], len(x), axis=1)
        inner = (self.feature >= 0) & (self.rows >= min_split)
        depth = 0
        while inner[node].any() and (max_depth is None or depth < max_depth):
            right = x[np.arange(len(x)), self.feature[node]] > self.cut[node]
            node = np.where(inner[node], self.left[node] + right, node)
            depth += 1
        return self.value[node]


def ranked(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each row among each feature's different values, and these values; a row for each feature."""
    values = [np.unique(column, return_inverse=True) for column in x.T]
    rank = np.array([place for _, place in values], int).reshape(x.shape[1], len(x))
    different = np.zeros(rank.shape)
    for own, (found, _) in zip(different, values):
        own[: len(found)] = found
    return rank, different


def grow(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, min_leaf: int = 1, max_depth: int | None = None, ranks=None
) -> Trees:
    """Grow one tree for each row of ``weights``, which says how often the tree draws each row of ``x``.

    Sizes of nodes and leaves count different rows, not repeated draws. ``ranks`` are those of ``x``, if known.
    """
    rank, different = ranks or ranked(x)
    node, row = np.nonzero(weights)
    weight, base = weights[node, row].astype(float), y.mean()
    target = y - base
    parts, total, depth = [], 0, 0
    while True:
        n = int(node.max()) + 1
        count = np.bincount(node, minlength=n)
        sums = np.bincount(node, weight * target[row], n)
        sizes = np.bincount(node, weight, n)
        feature, cut, left = np.full(n, -1), np.zeros(n), np.zeros(n, int)
        parts.append((feature, cut, left, base + sums / sizes, count))
        total += n
        low, high = np.full(n, np.inf), np.full(n, -np.inf)
        np.minimum.at(low, node, target[row])
        np.maximum.at(high, node, target[row])
        open_ = (count >= max(2, 2 * min_leaf)) & (high > low)
        kept = open_[node]
        if depth == max_depth or not kept.any() or not len(rank):
            break
        row, weight = row[kept], weight[kept]
        ids, at = np.flatnonzero(open_), (np.cumsum(open_) - 1)[node[kept]]
        best, place, lower, upper = _best_cuts(rank, at, row, weight, target, min_leaf)
        split = np.flatnonzero(best > 0)
        if not len(split):
            break
        below, above = different[place[split], lower[split]], different[place[split], upper[split]]
        middle = below / 2 + above / 2
        cut[ids[split]] = np.where((below <= middle) & (middle < above), middle, below)
        feature[ids[split]] = place[split]
        child = np.full(len(ids), -1)
        child[split] = 2 * np.arange(len(split))
        left[ids[split]] = total + child[split]
        kept = child[at] >= 0
        at, row, weight = at[kept], row[kept], weight[kept]
        node = child[at] + (rank[place[at], row] > lower[at])
        depth += 1
    return Trees(len(weights), *(np.concatenate(part) for part in zip(*parts)))


def _best_cuts(rank, node, row, weight, target, min_leaf):
    """For each node the gain of its best cut (0 without one), its feature and the ranks on both sides of it.

    Every node has at least twice ``min_leaf`` rows. Features are taken a few at a time, which keeps them in the
    processor's cache.
    """
    count = np.bincount(node)
    own, ends = np.repeat(np.arange(len(count)), count), np.cumsum(count) - 1
    starts = ends + 1 - count
    seen = np.arange(len(own)) - starts[own] + 1
    # Cuts behind these places leave enough rows on both sides.
    cuts = np.flatnonzero((seen >= min_leaf) & (count[own] - seen >= max(min_leaf, 1)))
    of = own[cuts]
    all_size = np.bincount(node, weight)
    size_before = (np.cumsum(all_size) - all_size)[of]
    all_size = all_size[of]
    pulled, first_key = weight * target[row], node * (rank.max() + 1)
    order, gain = np.empty((len(rank), len(own)), int), np.empty((len(rank), len(cuts)))
    tied = rank.max(axis=1) < rank.shape[1] - 1
    step = max(1, CACHED // len(own))
    for some in (slice(i, i + step) for i in range(0, len(rank), step)):
        keys = rank[some].take(row, axis=1)
        keys += first_key
        order[some] = places = np.argsort(keys, axis=1)
        size = np.cumsum(weight.take(places), axis=1).take(cuts, axis=1)
        size -= size_before
        up_to = np.cumsum(pulled.take(places), axis=1)
        before = np.where(starts > 0, up_to[:, starts - 1], 0)
        all_total = (up_to[:, ends] - before).take(of, axis=1)
        total = up_to.take(cuts, axis=1)
        total -= before.take(of, axis=1)
        rest = all_size - size
        all_total -= total
        all_total /= rest
        total /= size
        total -= all_total
        total *= total
        size *= rest
        size /= all_size
        np.multiply(size, total, out=gain[some])
        if tied[some].any():
            keys = np.take_along_axis(keys, places, axis=1)
            gain[some] *= (keys[:, 1:] != keys[:, :-1]).take(cuts, axis=1)
    firsts = np.searchsorted(of, np.arange(len(count)))
    by_feature = np.maximum.reduceat(gain, firsts, axis=1)
    feature, best = by_feature.argmax(axis=0), by_feature.max(axis=0)
    hits = np.flatnonzero(gain[feature[of], np.arange(len(cuts))] == best[of])
    first = cuts[hits[np.searchsorted(of[hits], np.arange(len(count)))]]
    return best, feature, *(rank[feature, row[order[feature, place]]] for place in (first, first + 1))


def forest(x: np.ndarray, y: np.ndarray, num_trees: int, min_leaf: int, max_depth: int | None = None, seed: int = 42):
    """Trees grown on as many rows as there are, drawn with repetition; a list of blocks of ``Trees``."""
    draws = np.random.default_rng(seed).multinomial(len(y), np.full(len(y), 1 / len(y)), size=num_trees)
    ranks = ranked(x)
    return [grow(x, y, draws[i : i + TOGETHER], min_leaf, max_depth, ranks) for i in range(0, num_trees, TOGETHER)]


def forest_predictions(grown: list[Trees], x: np.ndarray, max_depth: int | None = None, min_split: int = 2) -> np.ndarray:
    """Prediction of each tree of a forest for each row of ``x``."""
    return np.concatenate([trees.predict(x, max_depth, min_split) for trees in grown])


def random_forest(
    num_trees: int = 50, max_depth: int | None = 10, min_leaf: int = 4, min_split: int = 2, seed: int = 42
) -> Model:
    """Mean of trees grown on random draws of the rows."""

    def model(x, y, new):
        return forest_predictions(forest(x, y, num_trees, min_leaf, max_depth, seed), new, max_depth, min_split).mean(axis=0)

    return model


def gradient_boosting(stages: int = 100, max_depth: int = 3, rate: float = 0.1) -> Model:
    """Starts from the mean; each stage adds a small tree fitted to what is left (squared loss)."""

    def model(x, y, new):
        fitted, found, ranks = np.full(len(y), y.mean()), np.full(len(new), y.mean()), ranked(x)
        for _ in range(stages):
            tree = grow(x, y - fitted, np.ones((1, len(y)), int), max_depth=max_depth, ranks=ranks)
            fitted += rate * tree.predict(x)[0]
            found += rate * tree.predict(new)[0]
        return found

    return model


def by_group(rows: DataFrame, group: list[str]):
    """Group rows for model fits. These are small tables but much work, so their partitions must not be merged."""
    spark = rows.sparkSession
    ship_package(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return rows.repartition(parts, *group).groupBy(*group)


def fit_predict_groups(
    train: DataFrame, score: DataFrame, group: list[str], features: list[str], target: str, model: Model, keep: list[str]
) -> DataFrame:
    """Fit ``model`` on each group's training rows and predict that group's ``score`` rows.

    Both tables hold ``group``, ``period`` and the features. Returns the ``keep`` columns of ``score`` with ``predicted``.
    Rows of a group without training rows are left out.
    """
    names = list(dict.fromkeys([*group, "period", *keep, *features]))
    known = train.select(*dict.fromkeys([*group, "period", *features]), F.col(target).alias("_target"))
    rows = known.unionByName(score.select(*names, F.lit(True).alias("_scored")), allowMissingColumns=True)
    schema = T.StructType([*(score.schema[c] for c in keep), T.StructField("predicted", T.DoubleType())])

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        scored = rows["_scored"].notna()
        known, new = rows[~scored].sort_values("period"), rows[scored]
        if known.empty or new.empty:
            return pd.DataFrame(columns=[*keep, "predicted"])
        found = model(*(part.to_numpy(float) for part in (known[features], known["_target"], new[features])))
        return new[keep].assign(predicted=found)

    return by_group(rows, group).applyInPandas(fitted, schema)
