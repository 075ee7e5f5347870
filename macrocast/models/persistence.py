"""Saving and reloading linear models and scalers as tables.

A saved model is a Parquet table ``(entity_code, position, feature, coef)``
whose position 0 is the intercept and whose other rows list the features in
fitting order. Scoring a reloaded model is a distributed join of the long
feature rows with the coefficients. A market without a saved model, or whose
feature list differs from the table's, is an error. A model fitted on
standardised features comes with its scaler, a table
``(entity_code, feature, mean, scale)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrocast.models.design import KEYS, Design
from macrocast.models.linear import INTERCEPT, coefficient_rows
from macrocast.models.scaling import scaler_params


def save_models(design: Design, models: DataFrame, path: str) -> None:
    coefficient_rows(design, models).write.mode("overwrite").parquet(path)


def save_svr(design: Design, models: DataFrame, path: str) -> None:
    """Save the weights of :func:`macrocast.models.svr.fit_linear_svr` in the layout of linear models."""
    names = F.array(*map(F.lit, [INTERCEPT, *design.features]))
    terms = F.arrays_zip(names.alias("feature"), F.concat(F.array("b"), "w").alias("coef"))
    rows = models.select(*KEYS, F.posexplode(terms).alias("position", "t")).select(*KEYS, "position", "t.feature", "t.coef")
    rows.write.mode("overwrite").parquet(path)


def save_scaler(design: Design, path: str) -> None:
    """Save the training means and scales of a design's features."""
    scaler_params(design).write.mode("overwrite").parquet(path)


def load_scaler(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*KEYS, "feature", "mean", "scale")


def load_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*KEYS, "position", "feature", "coef")


def score_saved(rows: DataFrame, feature_cols: list[str], saved: DataFrame, scaler: DataFrame | None = None) -> DataFrame:
    """Score ``rows`` (``entity_code, period, <features>``) with saved coefficient tables.

    With ``scaler`` the features are first standardised as they were for the fit.
    """
    names = F.sort_array(F.collect_list("feature"))
    lists = saved.where(F.col("feature") != INTERCEPT).groupBy(*KEYS).agg(names.alias("features"))
    wanted = F.array(*map(F.lit, sorted(feature_cols)))
    differing = rows.select(*KEYS).distinct().join(lists, KEYS, "left").where(~F.col("features").eqNullSafe(wanted)).take(5)
    if differing:
        markets = ", ".join(str(row[0]) for row in differing)
        raise ValueError(f"no saved model with the table's features for {markets}")
    long = rows.unpivot([*KEYS, "period"], feature_cols, "feature", "value")
    if scaler is not None:
        scaled = (F.col("value") - F.col("mean")) / F.col("scale")
        long = long.join(scaler, [*KEYS, "feature"]).select(*KEYS, "period", "feature", scaled.alias("value"))
    coefs = saved.where(F.col("feature") != INTERCEPT)
    intercept = saved.where(F.col("feature") == INTERCEPT).select(*KEYS, F.col("coef").alias("_b0"))
    terms = (
        long.join(coefs, [*KEYS, "feature"])
        .groupBy(*KEYS, "period")
        .agg(F.sum(F.col("coef") * F.col("value")).alias("_dot"))
    )
    scored = (
        rows.select(*KEYS, "period")
        .join(intercept, KEYS)
        .join(terms, [*KEYS, "period"], "left")
    )
    predicted = F.col("_b0") + F.coalesce("_dot", F.lit(0.0))
    return scored.select(*KEYS, "period", predicted.cast("double").alias("predicted"))
