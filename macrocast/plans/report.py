"""Tables behind the forecast report: accuracy metrics, summaries, comparisons and snapshots.

All inputs are the typed prediction table of
:func:`macrocast.sources.forecasts.read_forecasts`. Groups are (run, model)
prediction series whose length is bounded by the number of months, so the
few windows here order at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrocast.sources.forecasts import MODELS, normalise_model

RUN_MODEL = ["run_id", "model"]
METRICS = ["mse", "rmse", "mae", "r2"]


def both_present():
    return F.col("actual").isNotNull() & F.col("predicted").isNotNull()


def metric_aggs(actual="actual", predicted="predicted"):
    err = F.col(actual) - F.col(predicted)
    return [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(actual).alias("_var"),
    ]


def finish_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
    return df.select(*keys, "n", "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def regression_metrics(preds: DataFrame, keys: list[str] = RUN_MODEL, split: str | None = "test") -> DataFrame:
    """n, MSE, RMSE, MAE and R² (against the population variance of the same actuals)."""
    rows = preds.where(both_present())
    if split is not None:
        rows = rows.where(F.col("split") == split)
    return finish_metrics(rows.groupBy(*keys).agg(*metric_aggs()), keys)


def relative_mae(preds: DataFrame) -> DataFrame:
    """``100 * mean(|error|) / mean(actual)``: a ratio of means."""
    return (
        preds.where(both_present())
        .groupBy(*RUN_MODEL)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("_mae"),
            F.avg("actual").alias("_mean"),
        )
        .select(*RUN_MODEL, "n", F.try_divide(F.lit(100.0) * F.col("_mae"), F.col("_mean")).alias("relative_mae_pct"))
    )


def describe_series(preds: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of actual and predicted values."""
    long = preds.select(*RUN_MODEL, F.expr("stack(2, 'actual', actual, 'predicted', predicted) as (column, v)"))
    q = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        long.where(F.col("v").isNotNull())
        .groupBy(*RUN_MODEL, "column")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("count"),
            F.avg("v").alias("mean"),
            F.stddev_samp("v").alias("std"),
            F.min("v").alias("min"),
            q.alias("_q"),
            F.max("v").alias("max"),
        )
        .select(
            *RUN_MODEL, "column", "count", "mean", "std", "min",
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
        )
    )


def residuals(preds: DataFrame) -> DataFrame:
    res = F.col("actual") - F.col("predicted")
    return preds.select(*RUN_MODEL, "period", res.alias("residual"), F.abs(res).alias("abs_residual"))


def date_range(preds: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows with ``start <= period <= end``; no filter unless both ends are given."""
    if start is None or end is None:
        return preds
    return preds.where(F.col("period").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def latest_snapshot(preds: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("period", "actual", "predicted"), F.col("period"))
    return (
        preds.groupBy(*RUN_MODEL)
        .agg(last.alias("r"))
        .select(*RUN_MODEL, "r.period", "r.actual", "r.predicted")
        .withColumn("abs_error", F.abs(F.col("actual") - F.col("predicted")))
    )


def period_change(preds: DataFrame, span: int = 30) -> DataFrame:
    """Percent change of the actual from the ``span``-th last row to the last row (``span - 1`` steps)."""
    w = Window.partitionBy(*RUN_MODEL).orderBy(F.col("period").desc())
    ranked = preds.select(*RUN_MODEL, "actual", F.row_number().over(w).alias("_rk"))
    agg = ranked.groupBy(*RUN_MODEL).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.max(F.when(F.col("_rk") == 1, F.col("actual"))).alias("_last"),
        F.max(F.when(F.col("_rk") == span, F.col("actual"))).alias("_base"),
    )
    change = F.when(
        F.col("n_rows") > span,
        F.when(F.col("_base") != 0, F.lit(100.0) * (F.col("_last") - F.col("_base")) / F.col("_base")),
    ).otherwise(F.lit(0.0))
    return agg.select(*RUN_MODEL, "n_rows", change.alias("change_pct"))


def pair_predictions(preds: DataFrame, model: str = "lasso_cv", left: str = "EQ_INDEX", right: str = "FX_RATE") -> DataFrame:
    """Join a market's two targets' predictions of one model on period (inner)."""
    m = preds.where(F.col("model") == normalise_model(F.lit(model)))
    a = m.where(F.col("target") == left).select(
        "entity_code", "period", F.col("actual").alias("eq_actual"), F.col("predicted").alias("eq_predicted")
    )
    b = m.where(F.col("target") == right).select(
        "entity_code", "period", F.col("actual").alias("fx_actual"), F.col("predicted").alias("fx_predicted")
    )
    return a.join(b, ["entity_code", "period"]).select(
        "entity_code", "period", "eq_actual", "eq_predicted", "fx_actual", "fx_predicted"
    )


def series_correlation(pairs: DataFrame) -> DataFrame:
    """Pearson correlation over rows where both actuals are present; null when undefined."""
    both = F.col("eq_actual").isNotNull() & F.col("fx_actual").isNotNull()
    x, y = F.when(both, F.col("eq_actual")), F.when(both, F.col("fx_actual"))
    return (
        pairs.groupBy("entity_code")
        .agg(
            F.count_if(both).cast("bigint").alias("n"),
            F.covar_samp(x, y).alias("_cov"),
            F.stddev_samp(x).alias("_sx"),
            F.stddev_samp(y).alias("_sy"),
        )
        .select(
            "entity_code", "n",
            F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("corr"),
        )
    )


def report_bounds(preds: DataFrame) -> DataFrame:
    """Date span and actual range per (entity_code, target), plus the market's span over all targets."""
    per = preds.groupBy("entity_code", "target").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.min("actual").alias("min_actual"),
        F.max("actual").alias("max_actual"),
    )
    w = Window.partitionBy("entity_code")
    return per.select(
        "*", F.min("first_period").over(w).alias("span_first"), F.max("last_period").over(w).alias("span_last")
    )


def predictions_wide(preds: DataFrame, models: list[str] = MODELS) -> DataFrame:
    """Test rows side by side: one row per (run_id, period), one prediction column per model."""
    test = preds.where(F.col("split") == "test")
    return test.groupBy("run_id", "period").agg(
        F.max("actual").alias("actual"),
        *[F.max(F.when(F.col("model") == m, F.col("predicted"))).alias(m) for m in models],
    )


def model_comparison(metrics: DataFrame, models: list[str] = MODELS) -> DataFrame:
    """Metric by model: one row per (run_id, metric), one column per model."""
    long = metrics.unpivot(["run_id", "model"], METRICS, "metric", "value")
    return long.groupBy("run_id", "metric").agg(
        *[F.max(F.when(F.col("model") == m, F.col("value"))).alias(m) for m in models]
    )


def persistence_baseline(preds: DataFrame) -> DataFrame:
    """Metrics of repeating the previous month's actual, over each run's test months."""
    months = preds.groupBy("run_id", "period").agg(F.max("actual").alias("actual"), F.max("split").alias("split"))
    w = Window.partitionBy("run_id").orderBy("period")
    naive = months.select("*", F.lag("actual", 1).over(w).alias("predicted"))
    rows = naive.where((F.col("split") == "test") & both_present())
    return finish_metrics(rows.groupBy("run_id").agg(*metric_aggs()), ["run_id"])


def latest_runs(rows: DataFrame) -> DataFrame:
    """Rows of each market and target's largest run, one for each model and period (the largest ``forecast_id``).

    ``rows`` is the table of :func:`macrocast.sources.forecasts.typed_forecasts`, cut to the months of interest.
    """
    last = F.max_by(F.struct("run_id", "actual", "predicted", "split"), F.struct("run_id", "forecast_id")).alias("r")
    kept = rows.where("period is not null").groupBy("entity_code", "target", "model", "period").agg(last)
    kept = kept.select("entity_code", "target", "model", "period", "r.*")
    newest = F.max("run_id").over(Window.partitionBy("entity_code", "target"))
    return kept.withColumn("_newest", newest).where("run_id = _newest").drop("_newest")


def market_statistics(rows: DataFrame, span: int = 30) -> DataFrame:
    """Latest values, change, distribution and accuracy per market, target and model, and how the two targets correlate.

    Each measure is that of the function of its name above, over the rows of :func:`latest_runs`; all of them come from one
    grouped pass. ``corr`` takes the months in which the model has an actual for both targets.
    """
    keys = ["entity_code", "target", "model"]
    month = Window.partitionBy("entity_code", "model", "period")
    sides = [F.max(F.when(F.col("target") == t, F.col("actual"))).over(month).alias(side) for t, side in (("EQ_INDEX", "_x"), ("FX_RATE", "_y"))]
    from_last = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("period"))).alias("_rk")
    wide = latest_runs(rows).select("*", *sides, from_last)
    both = F.col("_x").isNotNull() & F.col("_y").isNotNull()
    x, y = F.when(both, F.col("_x")), F.when(both, F.col("_y"))
    error = F.col("actual") - F.col("predicted")
    test = F.when(F.col("split") == "test", error)
    grouped = wide.groupBy(*keys).agg(
        F.max_by(F.struct("period", "actual", "predicted"), "period").alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(F.col("_rk") == span, F.col("actual"))).alias("_base"),
        F.count("actual").alias("count"), F.avg("actual").alias("mean"), F.stddev_samp("actual").alias("std"),
        F.min("actual").alias("min"), F.max("actual").alias("max"),
        F.percentile("actual", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.avg(test * test).alias("mse"), F.avg(F.abs(test)).alias("mae"),
        F.var_pop(F.when(test.isNotNull(), F.col("actual"))).alias("_var"),
        F.avg(F.abs(error)).alias("_mae"), F.avg(F.when(error.isNotNull(), F.col("actual"))).alias("_mean"),
        F.covar_samp(x, y).alias("_cov"), F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"),
    )
    last, base = F.col("_last.actual"), F.col("_base")
    change = F.when(F.col("_rows") > span, F.when(base != 0, 100.0 * (last - base) / base)).otherwise(F.lit(0.0))
    return grouped.select(
        *keys, F.col("_last.period").alias("last_period"), last.alias("last_actual"), F.col("_last.predicted").alias("last_predicted"),
        F.abs(last - F.col("_last.predicted")).alias("abs_error"), change.alias("change_pct"),
        "count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
        "mse", "mae", F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).alias("r2"),
        F.when(F.col("_mean") != 0, 100 * F.col("_mae") / F.col("_mean")).alias("relative_mae_pct"),
        F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_cov") / (F.col("_sx") * F.col("_sy"))).alias("corr"),
    )


def audit_actuals(rows: DataFrame, monthly: DataFrame) -> DataFrame:
    """Which observed series each stored run's actual values are closest to, and whether it is the run's target.

    ``rows`` is the table of :func:`macrocast.sources.forecasts.typed_forecasts`, ``monthly`` has one value per market,
    series and month. A difference is the mean absolute one as a percent of the mean absolute actual.
    """
    run = ["run_id", "entity_code", "target"]
    known = F.max_by("actual", F.when(F.col("actual").isNotNull(), F.col("forecast_id"))).alias("actual")
    actuals = rows.where("period is not null").groupBy(*run, F.trunc("period", "month").alias("period")).agg(known)
    values = monthly.where("value is not null").select("entity_code", "period", "series_code", "value")
    compared = actuals.join(values, ["entity_code", "period"], "left").groupBy(*run, "series_code").agg(
        F.count(F.col("actual") - F.col("value")).alias("n"),
        (100 * F.avg(F.abs(F.col("actual") - F.col("value")))).alias("_off"),
        F.avg(F.when(F.col("value").isNotNull(), F.abs("actual"))).alias("_size"),
    )
    compared = compared.withColumn("diff", F.when(F.col("_size") > 0, F.col("_off") / F.col("_size")))
    own = F.col("diff").isNotNull() & (F.col("series_code") == F.col("target"))
    return compared.groupBy(*run).agg(
        F.coalesce(F.max(F.when(own, F.col("n"))), F.lit(0)).alias("n_months"),
        F.max(F.when(own, F.col("diff"))).alias("target_diff_pct"),
        F.min(F.when(F.col("diff").isNotNull(), F.struct("diff", "series_code"))).alias("_closest"),
    ).select(
        *run, "n_months", "target_diff_pct", F.col("_closest.series_code").alias("closest_series"),
        F.col("_closest.diff").alias("closest_diff_pct"), (F.col("_closest.series_code") == F.col("target")).alias("matches"),
    )


def market_overview(preds: DataFrame) -> DataFrame:
    """Overview view: per market, target and model the latest actual and prediction with test accuracy."""
    snap = latest_snapshot(preds)
    metrics = regression_metrics(preds)
    keys = preds.select("run_id", "entity_code", "target").distinct()
    return (
        keys.join(snap, "run_id")
        .join(metrics, ["run_id", "model"], "left")
        .join(relative_mae(preds).select(*RUN_MODEL, "relative_mae_pct"), RUN_MODEL, "left")
        .join(period_change(preds).select(*RUN_MODEL, "change_pct"), RUN_MODEL, "left")
        .select(
            "entity_code", "target", "run_id", "model", "period", "actual", "predicted", "abs_error",
            "change_pct", "n", "mse", "rmse", "mae", "r2", "relative_mae_pct",
        )
    )
