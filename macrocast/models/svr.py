"""Linear epsilon-insensitive support vector regression, one model per group of rows.

The model minimises ``1/2 |w|^2 + C * sum max(0, |y - w'x - b| - eps)`` with a
free intercept. The loss is smoothed (quadratic within ``mu`` of the tube
edge, so the smoothed objective is within ``C n mu / 2`` of the true one) and
solved by Newton steps while ``mu`` shrinks towards a floor far below the data
scale. An exact finish then solves the optimality conditions for the rows on
the tube edge.

Each group is fitted in one task: it holds one market's months (or one fold of
them), so it stays small, and one job fits all markets, candidates and folds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrocast.models.trees import by_group

STEPS = np.array([0.0] + [2.0 ** -k for k in range(0, 40)])


def _loss_parts(r, eps, mu):
    """Smoothed loss, first and second derivative (w.r.t. r) and exact loss of the tube loss."""
    a = np.abs(r) - eps
    s = np.sign(r)
    quad = (a > 0) & (a <= mu)
    lin = a > mu
    loss = np.where(quad, a * a / (2 * mu), 0.0) + np.where(lin, a - mu / 2, 0.0)
    d1 = np.where(quad, s * a / mu, 0.0) + np.where(lin, s, 0.0)
    d2 = np.where(quad, 1.0 / mu, 0.0)
    exact = np.maximum(a, 0.0)
    return loss, d1, d2, exact


def _objective(z, y, v, c, eps) -> float:
    """Exact objective of the weights and intercept ``v``."""
    return 0.5 * v[:-1] @ v[:-1] + c * np.maximum(np.abs(y - z @ v) - eps, 0).sum()


def _newton(z, y, c, eps, iterations, shrink, floor, tol):
    """Weights and intercept near the minimum, and the last smoothing level."""
    n, q = z.shape
    scale = y.std() + 1.0
    mu, v = scale, np.append(np.zeros(q - 1), y.mean())
    last, settled = np.inf, 0
    own = np.append(np.ones(q - 1), 0.0)  # the intercept isn't penalised
    for _ in range(iterations):
        r = y - z @ v
        _, d1, d2, _ = _loss_parts(r, eps, mu)
        hess = c * (z * d2[:, None]).T @ z + np.diag(own)
        if hess[-1, -1] <= 1e-12 * c * n / mu:
            hess[-1, -1] += c * n / scale
        d = -np.linalg.lstsq(hess, own * v - c * z.T @ d1, rcond=None)[0]
        tried = v[:-1, None] + d[:-1, None] * STEPS
        loss, *_ = _loss_parts(r[:, None] - (z @ d)[:, None] * STEPS, eps, mu)
        values = 0.5 * (tried**2).sum(axis=0) + c * loss.sum(axis=0)
        best = int(np.argmin(values))
        v = v + STEPS[best] * d
        now = _objective(z, y, v, c, eps)
        at_floor = mu <= floor * scale
        settled = settled + 1 if at_floor and abs(last - now) <= tol * max(abs(now), 1e-300) else 0
        if settled >= 2:
            break
        last = now
        # A smaller smoothing level once this one is solved.
        if STEPS[best] >= 0.5 or values[0] - values[best] < 1e-12 * max(abs(values[0]), 1e-300):
            mu = max(mu * shrink, floor * scale)
    return v, mu


def _finish(z, y, v, c, eps, near):
    """Solve the optimality conditions with the rows within ``near`` of the tube edge exactly on it."""
    r = y - z @ v
    beyond = np.abs(r) - eps
    outside, edge = beyond > near, np.abs(beyond) <= near
    q, m = z.shape[1], int(edge.sum())
    a = np.zeros((q + m, q + m))
    a[: q - 1, : q - 1] = np.eye(q - 1)
    a[:q, q:] = -z[edge].T
    a[q:, :q] = z[edge]
    pull = c * (np.sign(r[outside])[:, None] * z[outside]).sum(axis=0)
    found = np.linalg.lstsq(a, np.append(pull, y[edge] - np.sign(r[edge]) * eps), rcond=None)[0][:q]
    return min(v, found, key=lambda w: _objective(z, y, w, c, eps))


def solve(
    x: np.ndarray,
    y: np.ndarray,
    c: float,
    eps: float,
    iterations: int = 400,
    shrink: float = 0.1,
    floor: float = 1e-8,
    tol: float = 1e-11,
) -> tuple[np.ndarray, float]:
    """Weights, with the intercept last, and the exact objective of one model."""
    z = np.column_stack([x, np.ones(len(y))])
    v, mu = _newton(z, y, c, eps, iterations, shrink, floor, tol)
    # The second finish starts from the first one's solution, whose edge set is sharper.
    for _ in range(2):
        v = _finish(z, y, v, c, eps, 100 * mu)
    return v, float(_objective(z, y, v, c, eps))


def fit_linear_svr(
    rows: DataFrame,
    keys: list[str],
    features: list[str],
    target: str,
    settings: DataFrame,
    iterations: int = 400,
    shrink: float = 0.1,
    floor: float = 1e-8,
    tol: float = 1e-11,
) -> DataFrame:
    """Fit one SVR per group of ``keys``.

    ``rows`` holds the training rows (``keys``, features, target);
    ``settings`` holds ``keys``, ``C`` and ``eps`` per model. Returns
    ``keys, C, eps, n, w, b, objective`` (exact objective at the solution).
    """
    data = rows.select(*keys, *[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("double").alias("_y"))
    limits = [F.col("C").cast("double").alias("_c"), F.col("eps").cast("double").alias("_eps")]
    data = data.join(settings.select(*keys, *limits), keys)
    number, weights = T.DoubleType(), T.ArrayType(T.DoubleType())
    results = {"C": number, "eps": number, "n": T.LongType(), "w": weights, "b": number, "objective": number}
    schema = T.StructType([*(data.schema[k] for k in keys), *(T.StructField(*field) for field in results.items())])

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        first = group.iloc[0]
        c, eps, y = float(first["_c"]), float(first["_eps"]), group["_y"].to_numpy(float)
        v, objective = solve(group[features].to_numpy(float), y, c, eps, iterations, shrink, floor, tol)
        found = [c, eps, len(y), v[:-1].tolist(), float(v[-1]), objective]
        return pd.DataFrame([[*(first[k] for k in keys), *found]], columns=schema.names)

    return by_group(data, keys).applyInPandas(fitted, schema)


def svr_predict(rows: DataFrame, models: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Rows with ``predicted = w'x + b`` of their model."""
    dot = F.col("b")
    for j, c in enumerate(features):
        dot = dot + F.col("w")[j] * F.col(c)
    return rows.join(models.select(*keys, "w", "b"), keys).withColumn("predicted", dot).drop("w", "b")
