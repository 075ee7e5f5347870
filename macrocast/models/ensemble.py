"""Stacked ensemble: out-of-fold base predictions train a least-squares meta-model.

Bases are lasso, ridge, a random forest and gradient boosting. For each of
the ``k`` contiguous blocks of a market's training rows every base is fitted
on the other blocks and predicts the held-out block; those out-of-fold
predictions are the only inputs of the meta-model (ordinary least squares
with intercept). The bases are then refitted on all training rows, and every
row is scored by the meta-model applied to the refitted bases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.config import materialize
from macrocast.models import linear, trees
from macrocast.models.design import KEYS, Design
from macrocast.operators.splits import blocked_fold_column

BASES = ["lasso", "ridge", "random_forest", "gradient_boosting"]


def _tree_groups(rows: DataFrame, k: int):
    """Training and scoring rows for per-(market, fold) tree fits; fold -1 is the full refit."""
    folds = F.explode(F.sequence(F.lit(-1), F.lit(k - 1))).alias("fold")
    train_rows = rows.where(F.col("split") == "train").select("*", folds).where(
        (F.col("fold") == -1) | (F.col("fold") != F.col("block"))
    )
    score_rows = rows.select("*", folds).where(
        (F.col("fold") == -1) | ((F.col("split") == "train") & (F.col("fold") == F.col("block")))
    )
    return train_rows, score_rows


def stacked_ensemble(
    design: Design,
    k: int = 5,
    lasso_alpha: float = 0.1,
    ridge_alpha: float = 1.0,
    forest=None,
    boosting=None,
) -> DataFrame:
    """Rows ``(entity_code, period, split, actual, predicted, <base>_oof, <base>_full...)``."""
    forest = forest or trees.random_forest(num_trees=100, max_depth=None, min_leaf=1)
    boosting = boosting or trees.gradient_boosting(stages=100, max_depth=3, rate=0.1)
    block = F.when(F.col("split") == "train", blocked_fold_column("row_no", "n_train", k)).otherwise(F.lit(-1))
    rows = materialize(design.rows.withColumn("block", block), "stack-rows")
    d = Design(rows, design.features, design.target)
    preds = rows.select(*KEYS, "period", "split", "block", F.col(design.target).alias("actual"))

    for name, solve in (("lasso", linear.lasso(lasso_alpha)), ("ridge", linear.ridge(ridge_alpha))):
        coefs = materialize(linear.fit_out_of_fold(d, F.col("block"), solve), "stack-coefs")
        oof = linear.predict_out_of_fold(
            rows.where(F.col("split") == "train"), design.features, coefs, "block"
        ).select(*KEYS, "period", F.col("predicted").alias(f"{name}_oof"))
        full = linear.predict_out_of_fold(rows.withColumn("_all", F.lit(-1)), design.features, coefs, "_all").select(
            *KEYS, "period", F.col("predicted").alias(f"{name}_full")
        )
        preds = preds.join(oof, [*KEYS, "period"], "left").join(full, [*KEYS, "period"], "left")

    train_rows, score_rows = _tree_groups(rows, k)

    for name, model in (("random_forest", forest), ("gradient_boosting", boosting)):
        out = trees.fit_predict_groups(
            train_rows, score_rows, [*KEYS, "fold"], design.features, design.target, model, keep=[*KEYS, "period", "fold"]
        )
        out = materialize(out, "stack-trees")
        oof = out.where(F.col("fold") >= 0).select(*KEYS, "period", F.col("predicted").alias(f"{name}_oof"))
        full = out.where(F.col("fold") == -1).select(*KEYS, "period", F.col("predicted").alias(f"{name}_full"))
        preds = preds.join(oof, [*KEYS, "period"], "left").join(full, [*KEYS, "period"], "left")
    preds = materialize(preds, "stack-base-predictions")

    meta_train = preds.where(F.col("split") == "train").select(
        *KEYS, "period", "split", *[F.col(f"{b}_oof").alias(b) for b in BASES], "actual"
    )
    meta_design = Design(
        meta_train.join(rows.select(*KEYS, "period", "row_no", "n", "n_train"), [*KEYS, "period"]),
        BASES,
        "actual",
    )
    meta = linear.fit_ols(meta_design)
    dot = F.col("intercept")
    for j, b in enumerate(BASES):
        dot = dot + F.col("coefs")[j] * F.col(f"{b}_full")
    return preds.join(meta.select(*KEYS, "intercept", "coefs"), KEYS).select(
        *KEYS, "period", "split", "actual", dot.alias("predicted"),
        *[f"{b}_oof" for b in BASES], *[f"{b}_full" for b in BASES],
    )
