"""Stored model predictions (one file per run and model) parsed into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.functions.dates import parse_date

FORECAST_COLUMNS = ["run_id", "entity_code", "target", "model", "period", "actual", "predicted", "split"]
MODELS = ["lasso_cv", "stacked", "mlr", "random_forest", "svr"]


def normalise_model(c="model"):
    """Model label without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", ""))


def typed_forecasts(forecasts: DataFrame) -> DataFrame:
    """All rows but file trailers, with a parsed period and a normalised model name."""
    body = forecasts.where(
        F.col("period_label").isNotNull() | F.col("actual").isNotNull() | F.col("predicted").isNotNull()
    )
    return body.select(
        "forecast_id",
        "run_id",
        "entity_code",
        "target",
        normalise_model("model").alias("model"),
        parse_date(F.trim("period_label"), ["yyyy-MM-dd", "M/d/yyyy"]).alias("period"),
        "actual",
        "predicted",
        "split",
    )


def read_forecasts(forecasts: DataFrame) -> DataFrame:
    """Drop file trailers and repeated rows; parse the period and normalise the model name.

    One row per (run_id, model, period); should two distinct rows remain for
    one key, the one with the smallest ``forecast_id`` is kept.
    """
    rows = typed_forecasts(forecasts)
    payload = F.struct(*[F.col(c) for c in FORECAST_COLUMNS if c not in ("run_id", "model", "period")])
    return (
        rows.groupBy("run_id", "model", "period")
        .agg(F.min_by(payload, F.col("forecast_id")).alias("r"))
        .select(
            "run_id",
            "r.entity_code",
            "r.target",
            "model",
            "period",
            "r.actual",
            "r.predicted",
            "r.split",
        )
    )


# DuckDB reference SQL: the typed rows, and one of them for each run, model and period.
TYPED_FORECASTS_SQL = """
SELECT forecast_id, run_id, entity_code, target, lower(trim(model, E' \\t\\r\\n')) AS model,
       coalesce(CAST(try_strptime(trim(period_label), '%Y-%m-%d') AS DATE),
                CAST(try_strptime(trim(period_label), '%m/%d/%Y') AS DATE)) AS period,
       actual, predicted, split
FROM forecasts
WHERE period_label IS NOT NULL OR actual IS NOT NULL OR predicted IS NOT NULL
"""

READ_FORECAST_FILES_SQL = f"""
SELECT run_id, entity_code, target, model, period, actual, predicted, split FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, model, period ORDER BY forecast_id) AS rk FROM ({TYPED_FORECASTS_SQL}))
WHERE rk = 1
"""
