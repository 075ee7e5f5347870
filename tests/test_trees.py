"""Exact tree growing, forests as parts of larger ones, boosting and grouped fits."""

import tracemalloc

import numpy as np
import pytest

from macrocast.models import trees, tuning


def _slow_tree(x, y, w, min_leaf, max_depth, min_split, new, depth=0):
    """Plain recursive regression tree for one new row."""
    mean = np.average(y, weights=w)
    best = (1e-12, None)
    if len(y) >= max(min_split, 2 * min_leaf) and depth != max_depth:
        for f in range(x.shape[1]):
            for a, b in zip(np.unique(x[:, f]), np.unique(x[:, f])[1:]):
                left = x[:, f] <= (a + b) / 2
                if min(left.sum(), (~left).sum()) < min_leaf:
                    continue
                sides = [(w[s].sum(), np.average(y[s], weights=w[s])) for s in (left, ~left)]
                gain = sum(n * (m - mean) ** 2 for n, m in sides)
                if gain > best[0] * (1 + 1e-9):
                    best = (gain, (f, (a + b) / 2))
    if best[1] is None:
        return mean
    f, cut = best[1]
    side = x[:, f] <= cut if new[f] <= cut else x[:, f] > cut
    return _slow_tree(x[side], y[side], w[side], min_leaf, max_depth, min_split, new, depth + 1)


@pytest.mark.parametrize("min_leaf, max_depth, min_split", [(1, None, 2), (2, 3, 5), (4, 10, 10), (1, 0, 2)])
def test_trees_equal_a_plain_recursive_tree(min_leaf, max_depth, min_split):
    random = np.random.default_rng(3)
    x = np.column_stack([random.normal(size=40), random.integers(0, 5, 40), np.ones(40)])
    y = 1e6 + 10 * x[:, 0] + random.normal(size=40)
    draws = random.multinomial(40, np.full(40, 1 / 40), size=4)
    new = np.column_stack([random.normal(size=10), random.integers(0, 5, 10), np.ones(10)])
    # Limits of depth and split size act on the full trees when predicting.
    found = trees.grow(x, y, draws, min_leaf).predict(new, max_depth, min_split)
    for tree, w in enumerate(draws):
        rows = w > 0
        slow = [_slow_tree(x[rows], y[rows], w[rows], min_leaf, max_depth, min_split, row) for row in new]
        assert np.allclose(found[tree], slow, rtol=0, atol=1e-6)


def test_constant_targets_and_single_rows_give_the_mean():
    one = np.ones((1, 2))
    assert trees.random_forest()(one, np.array([7.0]), one) == pytest.approx([7])
    x = np.arange(10.0)[:, None]
    assert trees.gradient_boosting()(x, np.full(10, 3.0), x) == pytest.approx(np.full(10, 3.0))


def test_search_covers_the_whole_grid_and_boosting_learns_a_step():
    import pandas as pd

    random = np.random.default_rng(5)
    rows = pd.DataFrame({"a": random.normal(size=60), "b": random.normal(size=60)})
    rows["y"] = np.where(rows.a > 0, 5.0, -5.0)
    errors = tuning.forest_errors(rows[:40], rows[40:], ["a", "b"], "y")
    assert len(errors) == 108 and max(errors) < 5
    last = trees.random_forest(200, 30, 4, 10)(*(p.to_numpy() for p in (rows[["a", "b"]][:40], rows.y[:40], rows[["a", "b"]][40:])))
    assert errors[-1] == pytest.approx(np.mean((last - rows.y[40:]) ** 2))
    found = trees.gradient_boosting()(rows[["a", "b"]].to_numpy()[:40], rows.y.to_numpy()[:40], rows[["a", "b"]].to_numpy()[40:])
    assert np.mean((found - rows.y[40:]) ** 2) < 5


def test_each_group_is_fitted_on_its_own_rows(spark):
    rows = [(g, i, float(i), (1.0 if g == "a" else -1.0) * (i >= 10)) for g in ("a", "b") for i in range(20)]
    table = spark.createDataFrame([*rows, ("c", 0, 0.0, None)], "g string, period int, x double, y double")
    out = trees.fit_predict_groups(
        table.filter("y is not null"), table, ["g"], ["x"], "y", trees.gradient_boosting(), keep=["g", "period"]
    ).collect()
    assert {row.g for row in out} == {"a", "b"}
    assert all(abs(row.predicted - (row.period >= 10) * (1 if row.g == "a" else -1)) < 0.01 for row in out)


def test_a_level_of_trees_needs_little_memory():
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(400, 45)), rng.normal(size=400)
    draws = rng.multinomial(400, np.full(400, 1 / 400), size=50)
    tracemalloc.start()
    trees.grow(x, y, draws, min_leaf=4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * x.shape[1] * np.count_nonzero(draws) * 8
