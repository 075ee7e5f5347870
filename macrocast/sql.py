"""Registry of DuckDB reference SQL, keyed by job name.

Each statement reads the raw tables registered as views under their own names
and states what the job of the same name in :mod:`macrocast.plans.jobs`
returns. They serve as independent checks of the Spark plans.
"""

from macrocast.operators import sql_windows as w
from macrocast.operators.resample import RESAMPLE_LAST_SQL
from macrocast.plans import sql_features as f
from macrocast.plans import sql_report as r
from macrocast.sources import landed, observations, quotes
from macrocast.sources.forecasts import READ_FORECAST_FILES_SQL
from macrocast.sources.point_in_time import POINT_IN_TIME_PANEL_SQL

ORACLES: dict[str, str] = {
    "current_observations": observations.CURRENT_OBSERVATIONS_SQL,
    "to_period": observations.TO_PERIOD_SQL,
    "series_coverage": observations.SERIES_COVERAGE_SQL,
    "resample_last": RESAMPLE_LAST_SQL,
    "point_in_time_panel": POINT_IN_TIME_PANEL_SQL,
    "forward_fill": w.FORWARD_FILL_SQL,
    "backward_fill": w.BACKWARD_FILL_SQL,
    "lag_features": w.LAG_FEATURES_SQL,
    "rolling_stats": w.ROLLING_STATS_SQL,
    "prior_rolling_stats": w.PRIOR_ROLLING_STATS_SQL,
    "lagged_diff": w.LAGGED_DIFF_SQL,
    "iqr_bounds": w.IQR_BOUNDS_SQL,
    "iqr_clip": w.IQR_CLIP_SQL,
    "calendar_features": w.CALENDAR_FEATURES_SQL,
    "merge_monthly_panel": w.MERGE_MONTHLY_PANEL_SQL,
    "align_outer": w.ALIGN_OUTER_SQL,
    "null_profile": w.NULL_PROFILE_SQL,
    "zero_fill_flags": w.ZERO_FILL_FLAGS_SQL,
    "macro_features_inner": f.MACRO_FEATURES_INNER_SQL,
    "macro_features_outer": f.MACRO_FEATURES_OUTER_SQL,
    "clean_feature_table": f.CLEAN_FEATURE_TABLE_SQL,
    "chronological_split": f.CHRONOLOGICAL_SPLIT_SQL,
    "blocked_folds": f.BLOCKED_FOLDS_SQL,
    "expanding_folds": f.EXPANDING_FOLDS_SQL,
    "dedupe_quotes": quotes.DEDUPE_QUOTES_SQL,
    "ingest_quote_series": quotes.INGEST_QUOTE_SERIES_SQL,
    "detect_monthly_series": landed.DETECT_MONTHLY_SERIES_SQL,
    "ingest_landed_series": landed.INGEST_LANDED_SERIES_SQL,
    "read_forecast_files": READ_FORECAST_FILES_SQL,
    "regression_metrics": r.REGRESSION_METRICS_SQL,
    "relative_mae": r.RELATIVE_MAE_SQL,
    "describe_series": r.DESCRIBE_SERIES_SQL,
    "forecast_residuals": r.FORECAST_RESIDUALS_SQL,
    "forecast_date_range": r.FORECAST_DATE_RANGE_SQL,
    "latest_snapshot": r.LATEST_SNAPSHOT_SQL,
    "period_change": r.PERIOD_CHANGE_SQL,
    "pair_predictions": r.PAIR_PREDICTIONS_SQL,
    "series_correlation": r.SERIES_CORRELATION_SQL,
    "report_bounds": r.REPORT_BOUNDS_SQL,
    "predictions_wide": r.PREDICTIONS_WIDE_SQL,
    "model_comparison": r.MODEL_COMPARISON_SQL,
    "persistence_baseline": r.PERSISTENCE_BASELINE_SQL,
    "export_model_comparison_json": r.EXPORT_MODEL_COMPARISON_JSON_SQL,
    "market_statistics": r.MARKET_STATISTICS_SQL,
    "audit_forecast_actuals": r.AUDIT_FORECAST_ACTUALS_SQL,
    "equity_currency_exposure": r.EQUITY_CURRENCY_EXPOSURE_SQL,
}
