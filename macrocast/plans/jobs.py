"""Named jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result DataFrame. Jobs that persist a table write
below ``out_dir`` (default: ``<checkpoint root>/macrocast-out``, the shared
folder named by ``spark.checkpoint.dir``) and replace their earlier output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrocast.config import CORE_SERIES, checkpoint_root, finish, materialize
from macrocast.functions.dates import calendar_columns, cyclical_month, iso_date, month_label
from macrocast.operators import fill, outliers, profile, splits, windows
from macrocast.plans import exposure, features, report
from macrocast.sources import catalog, landed, quotes, sdmx, sinks
from macrocast.sources.forecasts import read_forecasts, typed_forecasts
from macrocast.sources.observations import current_observations as _current
from macrocast.sources.observations import series_coverage as _coverage
from macrocast.sources.observations import to_period as _to_period
from macrocast.sources.observations import upsert_current
from macrocast.sources.point_in_time import point_in_time_panel as _point_in_time
from macrocast.sources.tables import read_table
from macrocast.models import ensemble as _ensemble
from macrocast.models import linear as _linear
from macrocast.models import persistence as _persist
from macrocast.models import scaling as _scaling
from macrocast.models import svr as _svr
from macrocast.models import trees as _trees
from macrocast.models import tuning as _tuning
from macrocast.models.design import make_design
from macrocast.models.walk_forward import walk_forward as _walk_forward
from macrocast.plans import forecast as _forecast

SERIES_KEYS = ["entity_code", "series_code"]


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None, data_dir: str | None = None) -> str:
    """Folder of one job's output: ``<out_dir>/<name>``.

    Without ``out_dir`` the default lies under the checkpoint root and is kept
    apart per input folder, so tables merged across runs (the current-value
    table) never mix data of different sources.
    """
    if out_dir:
        return os.path.join(out_dir, name)
    source = hashlib.sha1(os.path.abspath(data_dir or "").encode()).hexdigest()[:10]
    return os.path.join(checkpoint_root(spark), "macrocast-out", source, name)


# --- observation store -------------------------------------------------------


def current_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current value per (entity_code, series_code, stamp), upserted into a current-value table."""
    obs = read_table(spark, data_dir, "observations")
    return upsert_current(spark, obs, output_dir(spark, "current_observations", out_dir, data_dir))


def to_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month of every observation: first day, last day and yyyy-MM label."""
    return _to_period(read_table(spark, data_dir, "observations"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows, non-null values and stamp span per market and series."""
    return _coverage(_current(read_table(spark, data_dir, "observations")))


def resample_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly last non-null value per market and series; empty months inside a span are null rows."""
    return features.monthly_series(read_table(spark, data_dir, "observations"))


def point_in_time_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest value of every core series as known at each month end, for backtests; written per market."""
    panel = _point_in_time(read_table(spark, data_dir, "observations"))
    return sinks.write_parquet(panel, output_dir(spark, "point_in_time_panel", out_dir, data_dir), ["entity_code"])


def _monthly(spark, data_dir):
    return resample_last(spark, data_dir)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly values with gaps carried forward from the last known value."""
    return fill.forward_fill(_monthly(spark, data_dir), SERIES_KEYS)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-filled monthly values with each series' leading gap filled from its first value."""
    return fill.backward_fill(_monthly(spark, data_dir), SERIES_KEYS)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly values 1, 3, 6 and 12 rows back."""
    return windows.lag_features(_monthly(spark, data_dir), SERIES_KEYS)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean and sample std over 3, 6 and 12 rows, null unless the window is full."""
    return windows.rolling_stats(_monthly(spark, data_dir), SERIES_KEYS)


def prior_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of the three rows before each month."""
    return windows.prior_rolling_stats(_monthly(spark, data_dir), SERIES_KEYS)


def lagged_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous month's change: value one row back minus two rows back."""
    return windows.lagged_diff(_monthly(spark, data_dir), SERIES_KEYS)


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated quartiles and 1.5 IQR fences per market and series."""
    return outliers.iqr_bounds(_monthly(spark, data_dir), SERIES_KEYS)


def iqr_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly values clamped to their market and series fences, with a clipped flag."""
    m = _monthly(spark, data_dir).select(*SERIES_KEYS, "period", "value")
    return outliers.iqr_clip(m, SERIES_KEYS)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, cyclical month encoding and text labels per market month."""
    periods = _monthly(spark, data_dir).select("entity_code", "period").distinct()
    return periods.select(
        "entity_code", "period", *calendar_columns("period")
    ).select(
        "*", *cyclical_month("MONTH"), month_label("period").alias("label"),
        iso_date(F.last_day("period")).alias("month_end"),
    )


def merge_monthly_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Inner panel of the eight core series with calendar parts; written per market."""
    panel = features.monthly_panel(_monthly(spark, data_dir), "inner")
    if not write:
        return panel
    return sinks.write_parquet(panel, output_dir(spark, "monthly_panel", out_dir, data_dir), ["entity_code"])


def align_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer monthly panel: months held by any core series, one column per series."""
    return features.monthly_panel(_monthly(spark, data_dir), "outer")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel months and missing months per market and core series."""
    return profile.null_profile(align_outer(spark, data_dir), ["entity_code"], CORE_SERIES)


def zero_fill_flags(spark: SparkSession, data_dir: str, flag_zeros: bool = False) -> DataFrame:
    """Outer panel read long, gaps set to zero and flagged."""
    return fill.zero_fill_long(align_outer(spark, data_dir), ["entity_code"], CORE_SERIES, flag_zeros)


def macro_features_inner(spark: SparkSession, data_dir: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Equity-index feature table over the inner panel; written per market."""
    feats = features.macro_features_inner(read_table(spark, data_dir, "observations"))
    if not write:
        return feats
    return sinks.write_parquet(feats, output_dir(spark, "macro_features_inner", out_dir, data_dir), ["entity_code"])


def macro_features_outer(spark: SparkSession, data_dir: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Exchange-rate feature table over the outer panel from 2005 with gap flags; written per market."""
    feats = features.macro_features_outer(read_table(spark, data_dir, "observations"))
    if not write:
        return feats
    return sinks.write_parquet(feats, output_dir(spark, "macro_features_outer", out_dir, data_dir), ["entity_code"])


def chronological_split(spark: SparkSession, data_dir: str, test_share: float = 0.2,
                        out_dir: str | None = None) -> DataFrame:
    """Train / test labels per market; writes both sides and the list of markets left out."""
    feats = macro_features_inner(spark, data_dir, write=False)
    labelled = splits.chronological_split(feats, ["entity_code"], test_share)
    base = output_dir(spark, "chronological_split", out_dir, data_dir)
    written = sinks.write_parquet(labelled, os.path.join(base, "rows"), ["split"])
    sinks.write_parquet(splits.split_report(feats, ["entity_code"], test_share), os.path.join(base, "left_out"))
    return written.select("entity_code", "period", "row_no", "split")


def _train_rows(spark, data_dir):
    feats = macro_features_inner(spark, data_dir, write=False)
    labelled = splits.chronological_split(feats, ["entity_code"])
    train = labelled.where(F.col("split") == "train").select("entity_code", "period")
    return splits.number_rows(train, ["entity_code"])


def blocked_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five contiguous blocks of each market's training rows."""
    return splits.blocked_folds(_train_rows(spark, data_dir), ["entity_code"], k)


def expanding_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window folds over each market's training rows."""
    return splits.expanding_folds(_train_rows(spark, data_dir), ["entity_code"], k)


def export_series_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The inner monthly panel as header CSV, DATE at month end, read back typed."""
    panel = merge_monthly_panel(spark, data_dir, write=False)
    out = panel.select(
        "entity_code", F.last_day("period").alias("DATE"), *CORE_SERIES, "YEAR", "MONTH", "QUARTER"
    )
    return sinks.write_csv(out, output_dir(spark, "monthly_panel_csv", out_dir, data_dir))


# --- quote feed --------------------------------------------------------------


def dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current quote per ticker and timestamp."""
    return quotes.dedupe_quotes(read_table(spark, data_dir, "quotes"))


def ingest_quote_series(spark: SparkSession, data_dir: str, start: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Monthly close series per ticker; rejected tickers are written beside it."""
    series, rejected = quotes.ingest_quote_series(
        read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "instruments"), start
    )
    base = output_dir(spark, "quote_series", out_dir, data_dir)
    sinks.write_parquet(rejected, os.path.join(base, "rejected"))
    return sinks.write_parquet(series, os.path.join(base, "series"), ["ticker"])


def series_history_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """History verdict per quoted ticker and per statistical payload.

    With ``strict`` any verdict that is not ok raises an error before a result is returned.
    """
    out = quotes.quote_history_verdicts(read_table(spark, data_dir, "quotes")).unionByName(
        sdmx.sdmx_history_verdicts(read_table(spark, data_dir, "sdmx_payloads"))
    )
    if strict:
        failed = out.where("verdict != 'ok'").take(5)
        if failed:
            raise ValueError(f"history check failed for {', '.join(row.source_key for row in failed)}")
    return out


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile fences of closes per ticker over the whole feed, within a small rank error."""
    deduped = quotes.dedupe_quotes(read_table(spark, data_dir, "quotes"))
    return outliers.approx_iqr_bounds(deduped, ["ticker"], "close")


def quote_close_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a ticker has closes beyond the fences of its history, for review of the feed."""

    def found() -> DataFrame:
        closes = quotes.current_closes(read_table(spark, data_dir, "quotes")).where("close is not null")
        closes = materialize(closes, "closes")
        bounds = materialize(outliers.approx_iqr_bounds(closes, ["ticker"], "close"), "fences")
        return outliers.monthly_outliers(closes, bounds, ["ticker"], "ts", "close")

    return finish(spark, found, "quote-outliers")


def equity_currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each stock moves with its market's exchange rate once the market index is accounted for."""
    series, _ = quotes.ingest_quote_series(read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "instruments"))
    return exposure.currency_exposure(materialize(series, "closes"))


def approx_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct quoted tickers per month."""
    return profile.approx_distinct_per_month(read_table(spark, data_dir, "quotes"), "ts", "ticker")


# --- payloads, landed files, catalog ------------------------------------------


def ingest_sdmx_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Observations of the latest usable payload; per-payload rejection reasons are written beside them."""
    payloads = read_table(spark, data_dir, "sdmx_payloads")
    base = output_dir(spark, "sdmx_series", out_dir, data_dir)
    sinks.write_parquet(sdmx.payload_verdicts(payloads).where(F.col("verdict") != "ok"), os.path.join(base, "rejected"))
    obs = sdmx.ingest_sdmx_series(payloads, read_table(spark, data_dir, "series_catalog"))
    return sinks.write_parquet(obs, os.path.join(base, "observations"), ["indicator_id"])


def ingest_landed_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dated series from landed CSV lines; written per market and series."""
    series = landed.ingest_landed_series(read_table(spark, data_dir, "landed_files"))
    return sinks.write_parquet(series, output_dir(spark, "landed_series", out_dir, data_dir), ["entity_code", "series"])


def detect_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landed series is already monthly, from its first date gap."""
    return landed.detect_monthly(landed.landed_lines(read_table(spark, data_dir, "landed_files")))


def clean_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generic cleaned feature table of the landed series; written, replacing earlier output."""
    series = landed.ingest_landed_series(read_table(spark, data_dir, "landed_files"))
    table = features.clean_feature_table(series)
    return sinks.write_parquet(table, output_dir(spark, "clean_feature_table", out_dir, data_dir))


def _collection(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["series_catalog", "instruments", "quotes", "sdmx_payloads", "landed_files"]
    return catalog.ingest_catalog(*(read_table(spark, data_dir, name) for name in names))


def ingest_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All catalogued sources in one job, written as one collection partitioned by series_code."""
    coll = _collection(spark, data_dir)
    path = output_dir(spark, "series_collection", out_dir, data_dir)
    coll.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("series_code").parquet(path)
    return spark.read.schema(coll.schema).parquet(path).select(*coll.columns)


def refresh_feature_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned, lagged and rolled monthly values of every catalogued series of every market; written per market."""
    table = features.refreshed_features(materialize(_collection(spark, data_dir), "collection"))
    return sinks.write_parquet(table, output_dir(spark, "feature_store", out_dir, data_dir), ["entity_code"])


# --- stored predictions --------------------------------------------------------


def read_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prediction files as a clean typed table."""
    return read_forecasts(read_table(spark, data_dir, "forecasts"))


def regression_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """MSE, RMSE, MAE and R squared of stored test predictions per run and model; written."""
    metrics = report.regression_metrics(read_forecast_files(spark, data_dir))
    if not write:
        return metrics
    return sinks.write_parquet(metrics, output_dir(spark, "regression_metrics", out_dir, data_dir))


def relative_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error as a percent of the mean actual per run and model."""
    return report.relative_mae(read_forecast_files(spark, data_dir))


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, quartiles and range of actual and predicted values per run and model."""
    return report.describe_series(read_forecast_files(spark, data_dir))


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual and absolute residual of every stored prediction."""
    return report.residuals(read_forecast_files(spark, data_dir))


def forecast_date_range(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Stored predictions within an inclusive date range (all rows unless both ends are given)."""
    return report.date_range(read_forecast_files(spark, data_dir), start, end)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest actual, prediction and absolute error per run and model."""
    return report.latest_snapshot(read_forecast_files(spark, data_dir))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change of the actual over the last 30 stored rows per run and model."""
    return report.period_change(read_forecast_files(spark, data_dir))


def pair_predictions(spark: SparkSession, data_dir: str, model: str = "lasso_cv") -> DataFrame:
    """A market's equity-index and exchange-rate predictions of one model, joined on month."""
    return report.pair_predictions(read_forecast_files(spark, data_dir), model)


def series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of a market's equity-index and exchange-rate actuals over shared months."""
    return report.series_correlation(pair_predictions(spark, data_dir))


def report_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date span and actual range per market and target, for report axes."""
    return report.report_bounds(read_forecast_files(spark, data_dir))


def predictions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of all models side by side per run and month."""
    return report.predictions_wide(read_forecast_files(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric by model table per run."""
    return report.model_comparison(regression_metrics(spark, data_dir, write=False))


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of repeating the previous month's actual on each run's test months."""
    return report.persistence_baseline(read_forecast_files(spark, data_dir))


def export_model_comparison_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-run model metrics written as JSON lines and read back."""
    metrics = regression_metrics(spark, data_dir, write=False)
    return sinks.write_json_lines(metrics, output_dir(spark, "model_metrics_json", out_dir, data_dir))


def market_report(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Overview table of the report: one row per market, target and model within the date range."""
    preds = report.date_range(read_forecast_files(spark, data_dir), start, end)
    return report.market_overview(preds)


def market_statistics(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Latest values, change, distribution and accuracy of each market's forecasts, and how its two targets correlate."""
    return report.market_statistics(report.date_range(typed_forecasts(read_table(spark, data_dir, "forecasts")), start, end))


def audit_forecast_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored runs whose actual values belong to another observed series than their target."""
    return report.audit_actuals(typed_forecasts(read_table(spark, data_dir, "forecasts")), resample_last(spark, data_dir))


# --- linear models --------------------------------------------------------------


INDEX_TARGET = "EQ_INDEX"
FX_TARGET = "FX_RATE"


def _persisted(design):
    """Write a design's rows once: every model pass re-reads them (one row per market-month)."""
    from macrocast.models.design import Design

    return Design(materialize(design.rows, "design"), design.features, design.target)


def index_design(spark: SparkSession, data_dir: str, test_share: float = 0.2):
    """Equity-index design: inner features labelled train / test, cached."""
    return _persisted(make_design(macro_features_inner(spark, data_dir, write=False), INDEX_TARGET, test_share))


def fx_design(spark: SparkSession, data_dir: str, test_share: float = 0.2):
    """Exchange-rate design: outer features labelled train / test, cached."""
    return _persisted(make_design(macro_features_outer(spark, data_dir, write=False), FX_TARGET, test_share))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features standardised per market on training rows, one row per row and feature."""
    return _scaling.standard_scale_long(index_design(spark, data_dir))


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares per market (minimum norm when singular): test-month predictions."""
    d = index_design(spark, data_dir)
    pred = _linear.predict(d, _linear.fit_ols(d))
    return pred.where(F.col("split") == "test").select("entity_code", "period", "actual", "predicted")


def ridge_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge (alpha 1) coefficients per market and feature, with the intercept."""
    d = index_design(spark, data_dir)
    coefs = _linear.coefficient_rows(d, _linear.fit_ridge(d, alpha))
    return coefs.select("entity_code", "feature", "coef")


def lasso_fit(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Lasso (alpha 0.1) per market: training rows and attained objective."""
    d = index_design(spark, data_dir)
    return _linear.fit_lasso(d, alpha).select("entity_code", "n_train", "objective")


def score_history(spark: SparkSession, data_dir: str, alpha: float = 0.1, out_dir: str | None = None) -> DataFrame:
    """Every feature month scored by the alpha-0.1 lasso fitted on training months; written in full."""
    d = index_design(spark, data_dir)
    pred = _linear.predict(d, _linear.fit_lasso(d, alpha)).drop("alpha")
    return sinks.write_parquet(pred, output_dir(spark, "lasso_full_predictions", out_dir, data_dir), ["entity_code"])


def lasso_cv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-validated lasso per market; the fitted coefficients are kept for later scoring."""
    d = index_design(spark, data_dir)
    models = materialize(_linear.fit_lasso_cv(d), "lasso-cv-models")
    _persist.save_models(d, models, output_dir(spark, "lasso_cv_model", out_dir, data_dir))
    return _linear.predict(d, models)


def lasso_select(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lasso feature ranking per market; the selected feature list is written per market."""
    d = index_design(spark, data_dir)
    ranked = _linear.rank_features(d, _linear.fit_lasso_select(d))
    written = sinks.write_parquet(ranked, output_dir(spark, "selected_features", out_dir, data_dir), ["entity_code"])
    return written


def model_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ridge models saved with their feature lists, reloaded from storage and used on the test months."""
    d = index_design(spark, data_dir)
    path = output_dir(spark, "ridge_models", out_dir, data_dir)
    _persist.save_models(d, _linear.fit_ridge(d, 1.0), path)
    saved = _persist.load_models(spark, path)
    test = d.rows.where(F.col("split") == "test")
    return _persist.score_saved(test, d.features, saved)


# --- support vector regression ----------------------------------------------------



def _fit_svr(d, C: float, eps: float) -> DataFrame:
    """One SVR per market on the training rows of a standardised design."""
    train = d.rows.where(F.col("split") == "train")
    settings = train.select("entity_code").distinct().select("entity_code", F.lit(C).alias("C"), F.lit(eps).alias("eps"))
    return _svr.fit_linear_svr(train, ["entity_code"], d.features, d.target, settings)


def linear_svr(spark: SparkSession, data_dir: str, C: float = 0.1, eps: float = 0.01) -> DataFrame:
    """Linear SVR per market on standardised features (target unscaled): objective and |w|."""
    return _fit_svr(_scaling.scaled_design(index_design(spark, data_dir)), C, eps).select(
        "entity_code", F.col("n").alias("n_train"), "objective",
        F.sqrt(F.aggregate("w", F.lit(0.0), lambda acc, x: acc + x * x)).alias("w_norm"),
    )


def svr_roundtrip(spark: SparkSession, data_dir: str, C: float = 0.1, eps: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """SVRs saved with their scalers and feature lists, reloaded and used on the test months, next to the fitted model's values."""
    d = index_design(spark, data_dir)
    scaled = _scaling.scaled_design(d)
    models = materialize(_fit_svr(scaled, C, eps), "svr-models")
    path = output_dir(spark, "svr_models", out_dir, data_dir)
    _persist.save_svr(d, models, os.path.join(path, "weights"))
    _persist.save_scaler(d, os.path.join(path, "scaler"))
    saved, scaler = _persist.load_models(spark, os.path.join(path, "weights")), _persist.load_scaler(spark, os.path.join(path, "scaler"))
    test = F.col("split") == "test"
    scored = _persist.score_saved(d.rows.where(test), d.features, saved, scaler)
    before = _svr.svr_predict(scaled.rows.where(test), models, ["entity_code"], d.features)
    before = before.select("entity_code", "period", F.col(d.target).alias("actual"), F.col("predicted").alias("before_saving"))
    return before.join(scored, ["entity_code", "period"]).select("entity_code", "period", "actual", "predicted", "before_saving")


# --- trees, stacking and searches ------------------------------------------------


def _tree_test_predictions(d, model) -> DataFrame:
    out = _trees.fit_predict_groups(
        d.rows.where(F.col("split") == "train"), d.rows.where(F.col("split") == "test"), ["entity_code"],
        d.features, d.target, model, keep=["entity_code", "period", d.target],
    )
    return out.select("entity_code", "period", F.col(d.target).alias("actual"), "predicted")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest per market (50 trees, depth 10, 4 rows per leaf, seed 42): test predictions."""
    return _tree_test_predictions(index_design(spark, data_dir), _trees.random_forest(50, 10, 4))


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient boosting per market (100 stages, depth 3, rate 0.1, squared loss): test predictions."""
    return _tree_test_predictions(index_design(spark, data_dir), _trees.gradient_boosting(100, 3, 0.1))


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack of lasso, ridge, forest and boosting over blocked folds: every feature row scored."""
    return _ensemble.stacked_ensemble(index_design(spark, data_dir))


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest settings chosen per market over expanding folds, refitted: test predictions."""
    return _tuning.grid_search_forest(spark, index_design(spark, data_dir))


def grid_search_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVR settings chosen per market over expanding folds, refitted: test predictions."""
    return _tuning.grid_search_svr(spark, _scaling.scaled_design(index_design(spark, data_dir)))


# --- end-to-end forecasts ----------------------------------------------------------


def walk_forward_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next month's equity index and exchange rate, refitted every month on earlier months only; written per market."""
    table = macro_features_inner(spark, data_dir, write=False)
    features_ = [c for c in table.columns if c not in ("entity_code", "period")]
    forecasts = _walk_forward(table, ["entity_code"], features_, [INDEX_TARGET, FX_TARGET])
    return sinks.write_parquet(forecasts, output_dir(spark, "walk_forward_forecast", out_dir, data_dir), ["entity_code"])


def forecast_lasso_and_stack(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scheduled equity-index forecast per market: metrics of the lasso and the stack (tables written)."""
    return _forecast.forecast(index_design(spark, data_dir), output_dir(spark, "index_forecast", out_dir, data_dir))


def forecast_fx_lasso_and_stack(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scheduled exchange-rate forecast per market over the outer panel with gap flags."""
    return _forecast.forecast(fx_design(spark, data_dir), output_dir(spark, "fx_forecast", out_dir, data_dir))


def generic_design(spark: SparkSession, data_dir: str, target: str = "CPI_INDEX", test_share: float = 0.2):
    """Cleaned landed-series features with a monthly target series from the observation store."""
    table = clean_feature_table(spark, data_dir)
    target_rows = resample_last(spark, data_dir).where(F.col("series_code") == target).select(
        "entity_code", "period", F.col("value").alias(target)
    )
    joined = table.drop("Month").join(target_rows, ["entity_code", "period"]).where(F.col(target).isNotNull())
    return _persisted(make_design(joined, target, test_share))


def compare_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generic model comparison per market on landed-series features with CPI as target."""
    return _forecast.compare_models(spark, generic_design(spark, data_dir), output_dir(spark, "model_comparison", out_dir, data_dir))


# --- data-quality side tables ------------------------------------------------------


def payload_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statistical payload: usable observations, verdict and the reason it cannot be used."""
    return sdmx.payload_verdicts(read_table(spark, data_dir, "sdmx_payloads"))


def rejected_quote_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose monthly close series is too short to use, with their month count."""
    _, rejected = quotes.ingest_quote_series(
        read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "instruments")
    )
    return rejected


def split_left_out(spark: SparkSession, data_dir: str, test_share: float = 0.2) -> DataFrame:
    """Markets without a train or a test side under the chronological split."""
    return splits.split_report(macro_features_inner(spark, data_dir, write=False), ["entity_code"], test_share)
