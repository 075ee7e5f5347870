"""Hyper-parameter search over time-ordered folds.

Candidates are scored by the mean squared error over expanding folds (each
fold trains on all earlier training rows and tests the next block); the best
candidate per market (ties: the earlier one in grid order) is refitted on all
training rows. One job fits the candidates and folds of all markets, dealt
over the cluster by market and fold.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrocast.config import materialize
from macrocast.models import svr, trees
from macrocast.models.design import KEYS, Design
from macrocast.operators.splits import expanding_folds, number_rows

# Forest grid: trees, depth (None = unbounded), minimum split size, minimum leaf size.
FOREST_GRID = {"trees": [50, 100, 200], "depth": [None, 10, 20, 30], "split": [2, 5, 10], "leaf": [1, 2, 4]}
# Linear SVR grid: C and epsilon.
SVR_GRID = {"C": [0.1, 1, 10, 100], "eps": [0.01, 0.1, 0.2]}


def forest_errors(train, test, features: list[str], target: str, grid=FOREST_GRID) -> list[float]:
    """Mean squared error on ``test`` of every forest of the grid fitted on ``train``, in grid order.

    One forest is grown for each leaf size; those with fewer trees, less depth or larger splits are parts of it.
    """
    x, y, new = (rows[columns].to_numpy(float) for rows, columns in ((train, features), (train, target), (test, features)))
    grown = {leaf: trees.forest(x, y, max(grid["trees"]), leaf) for leaf in grid["leaf"]}
    found = {
        (depth, split, leaf): trees.forest_predictions(grown[leaf], new, depth, split)
        for depth, split, leaf in itertools.product(grid["depth"], grid["split"], grid["leaf"])
    }
    return [
        float(np.mean((found[depth, split, leaf][:n].mean(axis=0) - test[target].to_numpy(float)) ** 2))
        for n, depth, split, leaf in itertools.product(*(grid[name] for name in ("trees", "depth", "split", "leaf")))
    ]


def _fold_rows(design: Design, k: int) -> DataFrame:
    """Training rows with their role in each of ``k`` expanding folds."""
    train = number_rows(design.rows.where(F.col("split") == "train").drop("row_no", "n"), KEYS)
    roles = expanding_folds(train, KEYS, k)
    return roles.join(design.rows, [*KEYS, "period"])


def svr_errors(train, test, features: list[str], target: str, grid=SVR_GRID) -> list[float]:
    """Mean squared error on ``test`` of every linear SVR of the grid fitted on ``train``, in grid order."""
    x, y, new = (rows[columns].to_numpy(float) for rows, columns in ((train, features), (train, target), (test, features)))
    models = [svr.solve(x, y, float(c), float(eps))[0] for c, eps in itertools.product(grid["C"], grid["eps"])]
    return [float(((test[target] - new @ v[:-1] - v[-1]) ** 2).mean()) for v in models]


def _pick_best(scores: DataFrame) -> DataFrame:
    w = Window.partitionBy(*KEYS).orderBy(F.col("cv_mse").asc_nulls_last(), F.col("cand"))
    return scores.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")


def _best_settings(design: Design, k: int, settings: DataFrame, errors, name: str) -> DataFrame:
    """Each market's best row of ``settings`` (numbered by ``cand``) and its error, stored.

    ``errors(train, test)`` gives the error of every setting on one fold; a task takes one market's fold at a time.
    """

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("period")
        train, test = rows[rows.role == "train"], rows[rows.role == "test"]
        found = errors(train, test) if len(train) and len(test) else []
        return pd.DataFrame({**{key: rows[key].iloc[0] for key in KEYS}, "cand": range(len(found)), "mse": found})

    rows = _fold_rows(design, k).select(*KEYS, "fold", "period", "role", *design.features, design.target)
    keys = ", ".join(f"{key} string" for key in KEYS)
    fold_mse = trees.by_group(rows, [*KEYS, "fold"]).applyInPandas(searched, f"{keys}, cand int, mse double")
    scores = fold_mse.groupBy(*KEYS, "cand").agg(F.avg("mse").alias("cv_mse"))
    return materialize(_pick_best(scores).join(F.broadcast(settings), "cand").drop("cand"), name)


def grid_search_forest(spark: SparkSession, design: Design, k: int = 5, grid=FOREST_GRID) -> DataFrame:
    """Best forest per market by expanding-fold MSE, refitted; returns test predictions with the chosen setting.

    An unlimited depth is null.
    """
    features, target = design.features, design.target
    settings = list(itertools.product(*(grid[name] for name in ("trees", "depth", "split", "leaf"))))
    settings_df = spark.createDataFrame(
        [(i, *setting) for i, setting in enumerate(settings)], "cand int, trees int, depth int, split_size int, leaf int"
    )

    best = _best_settings(
        design, k, settings_df, lambda train, test: forest_errors(train, test, features, target, grid), "forest-settings"
    )

    def refitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("period")
        train, test = rows[rows.split == "train"], rows[rows.split == "test"]
        chosen = rows.iloc[0]
        depth = None if pd.isna(chosen.depth) else int(chosen.depth)
        model = trees.random_forest(int(chosen.trees), depth, int(chosen.leaf), int(chosen.split_size))
        found = model(*(part.to_numpy(float) for part in (train[features], train[target], test[features])))
        return test[[*KEYS, "period"]].assign(actual=test[target], predicted=found)

    chosen = design.rows.select(*KEYS, "period", "split", *features, target).join(best, KEYS)
    columns = T.StructType([*(chosen.schema[c] for c in [*KEYS, "period"]), *(T.StructField(c, T.DoubleType()) for c in ("actual", "predicted"))])
    final = trees.by_group(chosen, KEYS).applyInPandas(refitted, columns)
    return final.join(best, KEYS).select(
        *KEYS, "period", "actual", "predicted", "trees", "depth", F.col("split_size").alias("min_split"), "leaf", "cv_mse"
    )


def grid_search_svr(spark: SparkSession, design: Design, k: int = 5, grid=SVR_GRID) -> DataFrame:
    """Best linear SVR per market by expanding-fold MSE on scaled features, refitted; test predictions."""
    features, target = design.features, design.target
    settings = [(i, float(c), float(e)) for i, (c, e) in enumerate(itertools.product(grid["C"], grid["eps"]))]
    settings_df = spark.createDataFrame(settings, "cand int, C double, eps double")
    best = _best_settings(
        design, k, settings_df, lambda train, test: svr_errors(train, test, features, target, grid), "svr-settings"
    )
    train = design.rows.where(F.col("split") == "train")
    # Stored, so that no join waits for the fits.
    final = materialize(svr.fit_linear_svr(train, KEYS, features, target, best.select(*KEYS, "C", "eps")), "svr-models")
    test = svr.svr_predict(design.rows.where(F.col("split") == "test"), final, KEYS, features)
    return test.join(best, KEYS).select(
        *KEYS, "period", F.col(target).alias("actual"), "predicted", "C", "eps", "cv_mse"
    )
