"""End-to-end forecasting jobs: features, chronological split, model fits, metrics and predictions.

``forecast`` is the scheduled flow for one target (cross-validated lasso and
a stacked ensemble, scored over the full history); ``compare_models`` is the
generic comparison (lasso feature selection, scaling, least squares, a
searched forest and a searched linear SVR). Both write their metric and
prediction tables and return the metrics.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrocast.config import materialize
from macrocast.models import ensemble, linear, persistence, scaling, tuning
from macrocast.models.design import KEYS, Design
from macrocast.plans.report import metric_aggs, finish_metrics, predictions_wide
from macrocast.sources import sinks

PRED_COLUMNS = ["entity_code", "model", "period", "split", "actual", "predicted"]


def model_metrics(preds: DataFrame) -> DataFrame:
    """Test-row accuracy per market and model."""
    rows = preds.where((F.col("split") == "test") & F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    return finish_metrics(rows.groupBy("entity_code", "model").agg(*metric_aggs()), ["entity_code", "model"])


def forecast(design: Design, out_dir: str) -> DataFrame:
    """Cross-validated lasso and stacked ensemble for one target; writes model, predictions and metrics."""
    lasso_models = materialize(linear.fit_lasso_cv(design), "lasso-cv-models")
    persistence.save_models(design, lasso_models, os.path.join(out_dir, "lasso_cv_model"))
    lasso_pred = linear.predict(design, lasso_models).select(
        "entity_code", F.lit("lasso_cv").alias("model"), "period", "split", "actual", "predicted"
    )
    stack_pred = ensemble.stacked_ensemble(design).select(
        "entity_code", F.lit("stacked").alias("model"), "period", "split", "actual", "predicted"
    )
    preds = sinks.write_parquet(
        lasso_pred.unionByName(stack_pred), os.path.join(out_dir, "full_predictions"), ["model"]
    )
    return sinks.write_parquet(model_metrics(preds), os.path.join(out_dir, "metrics"))


def mask_unselected(design: Design, selection: DataFrame) -> Design:
    """Zero the features a market did not select.

    A constant column carries no information for any of the models used here
    (its centred or scaled value is 0 and tree splits ignore it), so this is
    the same as dropping the column, while every market keeps one schema.
    """
    wide = selection.groupBy(*KEYS).agg(
        *[F.max(F.when(F.col("feature") == c, F.col("selected"))).alias(f"_sel_{i}") for i, c in enumerate(design.features)]
    )
    rows = design.rows.join(wide, KEYS).select(
        *[c for c in design.rows.columns if c not in design.features],
        *[F.when(F.coalesce(F.col(f"_sel_{i}"), F.lit(False)), F.col(c)).otherwise(F.lit(0.0)).alias(c)
          for i, c in enumerate(design.features)],
    )
    return Design(materialize(rows.select(*design.rows.columns), "selected-design"), design.features, design.target)


def compare_models(spark: SparkSession, design: Design, out_dir: str, search_forest: bool = True) -> DataFrame:
    """Select features by lasso, scale, then fit least squares, a searched forest and a searched linear SVR.

    Writes the selected features, per-model metrics, the metric-by-model
    comparison, test predictions side by side and the comparison as JSON lines.
    """
    ranked = linear.rank_features(design, linear.fit_lasso_select(design))
    sinks.write_parquet(ranked, os.path.join(out_dir, "selected_features"))
    selected = mask_unselected(design, ranked)
    scaled = scaling.scaled_design(selected)
    scaled = Design(materialize(scaled.rows, "scaled-design"), scaled.features, scaled.target)
    ols = linear.predict(scaled, linear.fit_ols(scaled)).where(F.col("split") == "test").select(
        "entity_code", F.lit("mlr").alias("model"), "period", "split", "actual", "predicted"
    )
    parts = [ols]
    svr_pred = tuning.grid_search_svr(spark, scaled)
    parts.append(svr_pred.select("entity_code", F.lit("svr").alias("model"), "period", F.lit("test").alias("split"),
                                 "actual", "predicted"))
    if search_forest:
        forest = tuning.grid_search_forest(spark, scaled)
        parts.append(forest.select("entity_code", F.lit("random_forest").alias("model"), "period",
                                   F.lit("test").alias("split"), "actual", "predicted"))
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    preds = sinks.write_parquet(preds, os.path.join(out_dir, "test_predictions"))
    metrics = sinks.write_parquet(model_metrics(preds), os.path.join(out_dir, "metrics"))
    comparison = metrics.unpivot(["entity_code", "model"], ["mse", "rmse", "mae", "r2"], "metric", "value")
    sinks.write_parquet(
        comparison.groupBy("entity_code", "metric").pivot("model", ["mlr", "random_forest", "svr"]).agg(F.first("value")),
        os.path.join(out_dir, "comparison"),
    )
    wide = predictions_wide(
        preds.withColumnRenamed("entity_code", "run_id"), ["mlr", "random_forest", "svr"]
    ).withColumnRenamed("run_id", "entity_code")
    sinks.write_parquet(wide, os.path.join(out_dir, "predictions_wide"))
    sinks.write_json_lines(metrics, os.path.join(out_dir, "metrics_json"))
    return metrics
