"""Report tables on small hand-built prediction rows."""

import datetime as dt

from pyspark.sql import functions as F

from macrocast.plans import report
from macrocast.sources.forecasts import read_forecasts

SCHEMA = (
    "forecast_id long, run_id long, entity_code string, target string, model string, period_label string, "
    "actual double, predicted double, split string"
)


def raw(spark, rows):
    """Made-up stored prediction rows for the tests."""
    return spark.createDataFrame(rows, SCHEMA)


def test_read_forecasts_cleans_labels_trailers_and_copies(spark):
    rows = [
        (1, 7, "E1", "EQ_INDEX", " Lasso_CV ", "1/31/2020", 10.0, 11.0, "train"),
        (2, 7, "E1", "EQ_INDEX", " Lasso_CV ", "1/31/2020", 10.0, 11.0, "train"),
        (3, 7, "E1", "EQ_INDEX", "lasso_cv", "2020-02-29", 12.0, None, "test"),
        (4, 7, "E1", "EQ_INDEX", "lasso_cv", None, None, None, None),
    ]
    out = read_forecasts(raw(spark, rows)).orderBy("period").collect()
    assert [(r.model, r.period, r.actual, r.predicted) for r in out] == [
        ("lasso_cv", dt.date(2020, 1, 31), 10.0, 11.0),
        ("lasso_cv", dt.date(2020, 2, 29), 12.0, None),
    ]


def _preds(spark, actuals, predicted=None, split="test"):
    predicted = predicted or [a + 1 for a in actuals]
    rows = [
        (7, "E1", "EQ_INDEX", "m", dt.date(2000 + i // 12, i % 12 + 1, 1), float(a), float(p), split)
        for i, (a, p) in enumerate(zip(actuals, predicted))
    ]
    return spark.createDataFrame(
        rows,
        "run_id long, entity_code string, target string, model string, period date, actual double, "
        "predicted double, split string",
    )


def test_regression_metrics_and_constant_actual(spark):
    m = report.regression_metrics(_preds(spark, [1, 2, 3], [1, 2, 5])).collect()[0]
    assert (m.n, round(m.mse, 12), round(m.mae, 12)) == (3, round(4 / 3, 12), round(2 / 3, 12))
    assert abs(m.r2 - (1 - (4 / 3) / (2 / 3))) < 1e-12
    const = report.regression_metrics(_preds(spark, [5, 5, 5])).collect()[0]
    assert const.r2 is None


def test_relative_mae_is_a_ratio_of_means(spark):
    r = report.relative_mae(_preds(spark, [1, 3], [2, 1])).collect()[0]
    assert abs(r.relative_mae_pct - 100 * 1.5 / 2) < 1e-12
    zero = report.relative_mae(_preds(spark, [1, -1], [1, -1])).collect()[0]
    assert zero.relative_mae_pct is None


def test_period_change_spans_29_steps(spark):
    thirty = report.period_change(_preds(spark, list(range(1, 31)))).collect()[0]
    assert (thirty.n_rows, thirty.change_pct) == (30, 0.0)
    thirty_one = report.period_change(_preds(spark, list(range(1, 32)))).collect()[0]
    assert abs(thirty_one.change_pct - 100 * (31 - 2) / 2) < 1e-12


def test_correlation_null_for_constant_side(spark):
    pairs = spark.createDataFrame(
        [("E1", 1.0, 5.0), ("E1", 2.0, 5.0), ("E2", 1.0, 2.0), ("E2", 2.0, 4.0)],
        "entity_code string, eq_actual double, fx_actual double",
    )
    got = {r.entity_code: (r.n, r.corr) for r in report.series_correlation(pairs).collect()}
    assert got["E1"] == (2, None)
    assert abs(got["E2"][1] - 1.0) < 1e-12


def test_persistence_baseline_uses_previous_month(spark):
    p = _preds(spark, [1, 2, 4, 8], split="test")
    m = report.persistence_baseline(p).collect()[0]
    assert m.n == 3
    assert abs(m.mae - (1 + 2 + 4) / 3) < 1e-12


def test_date_range_needs_both_ends(spark):
    p = _preds(spark, [1, 2, 3, 4])
    assert report.date_range(p, "2000-02-01", None).count() == 4
    assert report.date_range(p, "2000-02-01", "2000-03-01").count() == 2


def test_model_comparison_round_trip(spark):
    metrics = report.regression_metrics(
        _preds(spark, [1, 2, 3], [1, 2, 5]).unionByName(
            _preds(spark, [1, 2, 3], [2, 2, 3]).withColumn("model", F.lit("svr"))
        ).withColumn("model", F.when(F.col("model") == "m", "mlr").otherwise(F.col("model")))
    )
    wide = report.model_comparison(metrics)
    back = wide.unpivot(["run_id", "metric"], ["mlr", "svr"], "model", "value").where(F.col("value").isNotNull())
    flat = {(r.model, r.metric): r.value for r in back.collect()}
    for r in metrics.collect():
        assert flat[(r.model, "mse")] == r.mse
