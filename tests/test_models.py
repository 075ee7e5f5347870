"""Distributed model fits against direct local computations on small synthetic designs."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from macrocast.models import  svr, tuning
from macrocast.models.design import Design

FEATURES = ["f0", "f1", "f2"]


def _design(spark, n=48, markets=("A", "B"), seed=3):
    """Made-up monthly design rows with a planted linear relation and a few large residuals."""
    rng = np.random.default_rng(seed)
    rows = []
    for m in markets:
        x = rng.normal(size=(n, 3)) * [1.0, 10.0, 0.1]
        y = 5 + x @ [2.0, -0.3, 7.0] + rng.normal(size=n)
        y[::11] += 15
        n_train = int(n * 0.8)
        for i in range(n):
            rows.append((m, dt.date(2000 + i // 12, i % 12 + 1, 1), "train" if i < n_train else "test",
                         i + 1, n, n_train, *map(float, x[i]), float(y[i])))
    schema = ("entity_code string, period date, split string, row_no int, n int, n_train int, "
              "f0 double, f1 double, f2 double, y double")
    return Design(spark.createDataFrame(rows, schema), FEATURES, "y"), pd.DataFrame(rows, columns=[
        "entity_code", "period", "split", "row_no", "n", "n_train", *FEATURES, "y"])


def _svr_reference(x, y, c, eps):
    n, p = x.shape
    w, b, mu = np.zeros(p), float(np.median(y)), float(np.std(y) + 1)

    def smooth(w_, b_, mu_):
        a = np.abs(y - x @ w_ - b_) - eps
        return 0.5 * w_ @ w_ + c * (np.where((a > 0) & (a <= mu_), a * a / (2 * mu_), 0) + np.where(a > mu_, a - mu_ / 2, 0)).sum()

    z = np.hstack([x, np.ones((n, 1))])
    for it in range(600):
        r = y - x @ w - b
        a, s = np.abs(r) - eps, np.sign(r)
        quad, lin = (a > 0) & (a <= mu), a > mu
        d1 = np.where(quad, s * a / mu, 0) + np.where(lin, s, 0)
        d2 = np.where(quad, 1 / mu, 0)
        grad = np.concatenate([w, [0.0]]) - c * z.T @ d1
        hess = c * (z * d2[:, None]).T @ z
        hess[np.arange(p), np.arange(p)] += 1
        hess[p, p] += 1e-9 + (c * n / (np.std(y) + 1) if hess[p, p] < 1e-12 else 0)
        d = -np.linalg.solve(hess, grad)
        t, f0 = 1.0, smooth(w, b, mu)
        while t > 1e-14 and smooth(w + t * d[:p], b + t * d[p], mu) > f0:
            t /= 2
        if t > 1e-14:
            w, b = w + t * d[:p], b + t * d[p]
        if it % 15 == 14:
            mu = max(mu * 0.1, 1e-13)
    return 0.5 * w @ w + c * np.maximum(np.abs(y - x @ w - b) - eps, 0).sum(), np.linalg.norm(w)


def test_linear_svr_reaches_local_optimum(spark):
    design, pdf = _design(spark)
    train = design.rows.where(F.col("split") == "train")
    settings = train.select("entity_code").distinct().select("entity_code", F.lit(1.0).alias("C"), F.lit(0.1).alias("eps"))
    got = {r.entity_code: r for r in svr.fit_linear_svr(train, ["entity_code"], FEATURES, "y", settings).collect()}
    for m, g in pdf[pdf.split == "train"].groupby("entity_code"):
        obj, norm = _svr_reference(g[FEATURES].to_numpy(), g["y"].to_numpy(), 1.0, 0.1)
        assert got[m].objective <= obj * (1 + 1e-9)
        assert abs(np.linalg.norm(got[m].w) - norm) < 1e-4 * max(1.0, norm)


def test_svr_search_fits_once_and_picks_the_lowest_error(spark, capsys):
    design, frame = _design(spark, markets=("A",))
    grid = {"C": [0.1, 10], "eps": [0.01, 0.2]}
    found = tuning.grid_search_svr(spark, design, k=2, grid=grid)
    found.explain()
    assert "InPandas" not in capsys.readouterr().out
    train = frame[frame.split == "train"].sort_values("period")
    size = len(train) // 3
    folds = [(train[: len(train) - k * size], train[len(train) - k * size :][:size]) for k in (2, 1)]
    errors = np.mean([tuning.svr_errors(*fold, design.features, "y", grid) for fold in folds], axis=0)
    row = found.first()
    assert np.isclose(row.cv_mse, errors.min())
    assert (row.C, row.eps) == [(c, e) for c in grid["C"] for e in grid["eps"]][errors.argmin()]
    assert found.count() == (frame.split == "test").sum()
