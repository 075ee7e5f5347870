"""DuckDB reference SQL for the report tables over stored predictions."""

from macrocast.operators.resample import RESAMPLE_LAST_SQL
from macrocast.sources.forecasts import READ_FORECAST_FILES_SQL, TYPED_FORECASTS_SQL
from macrocast.sources.quotes import INGEST_QUOTE_SERIES_SQL

_P = f"WITH p AS ({READ_FORECAST_FILES_SQL})"
_MODELS = ["lasso_cv", "stacked", "mlr", "random_forest", "svr"]

REGRESSION_METRICS_SQL = f"""{_P}
SELECT run_id, model, n, mse, sqrt(mse) AS rmse, mae, CASE WHEN v > 0 THEN 1 - mse / v END AS r2
FROM (SELECT run_id, model, count(*) AS n, avg((actual - predicted) ^ 2) AS mse,
             avg(abs(actual - predicted)) AS mae, var_pop(actual) AS v
      FROM p WHERE split = 'test' AND actual IS NOT NULL AND predicted IS NOT NULL GROUP BY run_id, model)"""

RELATIVE_MAE_SQL = f"""{_P}
SELECT run_id, model, count(*) AS n,
       CASE WHEN avg(actual) <> 0 THEN 100 * avg(abs(actual - predicted)) / avg(actual) END AS relative_mae_pct
FROM p WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY run_id, model"""

DESCRIBE_SERIES_SQL = f"""{_P},
l AS (SELECT run_id, model, 'actual' AS "column", actual AS v FROM p
      UNION ALL SELECT run_id, model, 'predicted', predicted FROM p)
SELECT run_id, model, "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY run_id, model, "column\""""

FORECAST_RESIDUALS_SQL = f"""{_P}
SELECT run_id, model, period, actual - predicted AS residual, abs(actual - predicted) AS abs_residual FROM p"""

FORECAST_DATE_RANGE_SQL = f"""{_P} SELECT * FROM p"""

LATEST_SNAPSHOT_SQL = f"""{_P}
SELECT run_id, model, period, actual, predicted, abs(actual - predicted) AS abs_error FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY period DESC) AS rk FROM p) WHERE rk = 1"""

PERIOD_CHANGE_SQL = f"""{_P}
SELECT run_id, model, count(*) AS n_rows,
       CASE WHEN count(*) > 30 THEN
         CASE WHEN max(CASE WHEN rk = 30 THEN actual END) <> 0 THEN
           100 * (max(CASE WHEN rk = 1 THEN actual END) - max(CASE WHEN rk = 30 THEN actual END))
               / max(CASE WHEN rk = 30 THEN actual END) END
       ELSE 0.0 END AS change_pct
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY period DESC) AS rk FROM p)
GROUP BY run_id, model"""

PAIR_PREDICTIONS_SQL = f"""{_P}
SELECT a.entity_code, a.period, a.actual AS eq_actual, a.predicted AS eq_predicted,
       b.actual AS fx_actual, b.predicted AS fx_predicted
FROM p a JOIN p b ON a.entity_code = b.entity_code AND a.period = b.period
WHERE a.model = 'lasso_cv' AND b.model = 'lasso_cv' AND a.target = 'EQ_INDEX' AND b.target = 'FX_RATE'"""

SERIES_CORRELATION_SQL = f"""WITH q AS ({PAIR_PREDICTIONS_SQL})
SELECT entity_code, count(*) FILTER (WHERE eq_actual IS NOT NULL AND fx_actual IS NOT NULL) AS n,
       CASE WHEN stddev_samp(eq_actual) FILTER (WHERE fx_actual IS NOT NULL) > 0
             AND stddev_samp(fx_actual) FILTER (WHERE eq_actual IS NOT NULL) > 0
            THEN corr(eq_actual, fx_actual) END AS corr
FROM q GROUP BY entity_code"""

REPORT_BOUNDS_SQL = f"""{_P}
SELECT *, min(first_period) OVER (PARTITION BY entity_code) AS span_first,
          max(last_period) OVER (PARTITION BY entity_code) AS span_last
FROM (SELECT entity_code, target, min(period) AS first_period, max(period) AS last_period,
             min(actual) AS min_actual, max(actual) AS max_actual FROM p GROUP BY entity_code, target)"""

PREDICTIONS_WIDE_SQL = f"""{_P}
SELECT run_id, period, max(actual) AS actual,
       {", ".join(f"max(CASE WHEN model = '{m}' THEN predicted END) AS {m}" for m in _MODELS)}
FROM p WHERE split = 'test' GROUP BY run_id, period"""

MODEL_COMPARISON_SQL = f"""WITH r AS ({REGRESSION_METRICS_SQL}),
l AS ({" UNION ALL ".join(f"SELECT run_id, model, '{k}' AS metric, {k} AS value FROM r" for k in ["mse", "rmse", "mae", "r2"])})
SELECT run_id, metric, {", ".join(f"max(CASE WHEN model = '{m}' THEN value END) AS {m}" for m in _MODELS)}
FROM l GROUP BY run_id, metric"""

PERSISTENCE_BASELINE_SQL = f"""{_P},
mo AS (SELECT run_id, period, max(actual) AS actual, max(split) AS split FROM p GROUP BY run_id, period),
nv AS (SELECT *, lag(actual) OVER (PARTITION BY run_id ORDER BY period) AS predicted FROM mo)
SELECT run_id, count(*) AS n, avg((actual - predicted) ^ 2) AS mse, sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       avg(abs(actual - predicted)) AS mae,
       CASE WHEN var_pop(actual) > 0 THEN 1 - avg((actual - predicted) ^ 2) / var_pop(actual) END AS r2
FROM nv WHERE split = 'test' AND actual IS NOT NULL AND predicted IS NOT NULL GROUP BY run_id"""

EXPORT_MODEL_COMPARISON_JSON_SQL = REGRESSION_METRICS_SQL

MARKET_STATISTICS_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_FORECASTS_SQL}) WHERE period IS NOT NULL),
p AS (
  SELECT * FROM t WHERE run_id = (SELECT max(run_id) FROM t o WHERE o.entity_code = t.entity_code AND o.target = t.target)
  QUALIFY row_number() OVER (PARTITION BY entity_code, target, model, period ORDER BY forecast_id DESC) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY entity_code, target, model ORDER BY period DESC) AS rk,
             count(*) OVER (PARTITION BY entity_code, target, model) AS n FROM p),
last AS (SELECT * FROM r WHERE rk = 1),
c AS (
  SELECT a.entity_code, a.model,
         CASE WHEN stddev_samp(a.actual) > 0 AND stddev_samp(b.actual) > 0 THEN corr(a.actual, b.actual) END AS corr
  FROM p a JOIN p b ON a.entity_code = b.entity_code AND a.model = b.model AND a.period = b.period
  WHERE a.target = 'EQ_INDEX' AND b.target = 'FX_RATE' AND a.actual IS NOT NULL AND b.actual IS NOT NULL GROUP BY ALL),
d AS (
  SELECT entity_code, target, model, count(actual) AS count, avg(actual) AS mean, stddev_samp(actual) AS std, min(actual) AS min,
         quantile_cont(actual, 0.25) AS q25, quantile_cont(actual, 0.5) AS q50, quantile_cont(actual, 0.75) AS q75, max(actual) AS max,
         100 * avg(abs(actual - predicted)) / avg(actual) FILTER (WHERE predicted IS NOT NULL) AS relative_mae_pct
  FROM p GROUP BY ALL),
m AS (
  SELECT entity_code, target, model, avg((actual - predicted) ^ 2) AS mse, avg(abs(actual - predicted)) AS mae,
         CASE WHEN var_pop(actual) > 0 THEN 1 - avg((actual - predicted) ^ 2) / var_pop(actual) END AS r2
  FROM p WHERE split = 'test' AND actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL)
SELECT l.entity_code, l.target, l.model, l.period AS last_period, l.actual AS last_actual, l.predicted AS last_predicted,
       abs(l.actual - l.predicted) AS abs_error,
       CASE WHEN l.n <= 30 THEN 0.0 WHEN b.actual <> 0 THEN 100 * (l.actual - b.actual) / b.actual END AS change_pct,
       d.* EXCLUDE (entity_code, target, model), mse, mae, r2, corr
FROM last l JOIN d USING (entity_code, target, model)
LEFT JOIN r b ON b.entity_code = l.entity_code AND b.target = l.target AND b.model = l.model AND b.rk = 30
LEFT JOIN m ON m.entity_code = l.entity_code AND m.target = l.target AND m.model = l.model
LEFT JOIN c ON c.entity_code = l.entity_code AND c.model = l.model"""

AUDIT_FORECAST_ACTUALS_SQL = f"""
WITH a AS (
  SELECT run_id, entity_code, target, date_trunc('month', period) AS month, arg_max(actual, forecast_id) FILTER (WHERE actual IS NOT NULL) AS actual
  FROM ({TYPED_FORECASTS_SQL}) WHERE period IS NOT NULL GROUP BY ALL),
s AS (
  SELECT run_id, a.entity_code, target, series_code, count(*) AS n, 100 * avg(abs(actual - value)) / nullif(avg(abs(actual)), 0) AS diff
  FROM a JOIN ({RESAMPLE_LAST_SQL}) v ON v.entity_code = a.entity_code AND v.period = a.month
  WHERE actual IS NOT NULL AND value IS NOT NULL GROUP BY ALL HAVING avg(abs(actual)) > 0),
best AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY run_id, entity_code, target ORDER BY diff, series_code) = 1)
SELECT r.run_id, r.entity_code, r.target, coalesce(own.n, 0) AS n_months, own.diff AS target_diff_pct,
       best.series_code AS closest_series, best.diff AS closest_diff_pct, best.series_code = r.target AS matches
FROM (SELECT DISTINCT run_id, entity_code, target FROM a) r
LEFT JOIN s own ON own.run_id = r.run_id AND own.entity_code = r.entity_code AND own.target = r.target AND own.series_code = r.target
LEFT JOIN best ON best.run_id = r.run_id AND best.entity_code = r.entity_code AND best.target = r.target"""

EQUITY_CURRENCY_EXPOSURE_SQL = f"""
WITH q AS ({INGEST_QUOTE_SERIES_SQL}),
c AS (
  SELECT ticker, entity_code, series, period,
         CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN close / lag(close) OVER w - 1 END AS change
  FROM q WHERE entity_code IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY period)),
d AS (SELECT * FROM c WHERE series IN ('EQ_INDEX', 'FX_RATE') QUALIFY ticker = min(ticker) OVER (PARTITION BY entity_code, series)),
j AS (
  SELECT s.ticker, s.entity_code, s.change AS y, x.change AS x, z.change AS z FROM c s
  LEFT JOIN d x ON x.entity_code = s.entity_code AND x.period = s.period AND x.series = 'EQ_INDEX'
  LEFT JOIN d z ON z.entity_code = s.entity_code AND z.period = s.period AND z.series = 'FX_RATE'
  WHERE s.series = s.ticker AND s.entity_code IN (SELECT entity_code FROM d GROUP BY 1 HAVING count(DISTINCT series) = 2)),
m AS (
  SELECT ticker, entity_code, count(*) FILTER (WHERE x + y + z IS NOT NULL) AS n,
         corr(x, y) FILTER (WHERE z IS NOT NULL) AS rxy, corr(z, y) FILTER (WHERE x IS NOT NULL) AS rzy,
         corr(x, z) FILTER (WHERE y IS NOT NULL) AS rxz,
         stddev_pop(x) FILTER (WHERE y + z IS NOT NULL) AS sx, stddev_pop(y) FILTER (WHERE x + z IS NOT NULL) AS sy,
         stddev_pop(z) FILTER (WHERE x + y IS NOT NULL) AS sz
  FROM j GROUP BY ALL)
SELECT ticker, entity_code, n,
       CASE WHEN n > 2 THEN (rxy - rzy * rxz) / (1 - rxz ^ 2) * sy / sx END AS beta_index,
       CASE WHEN n > 2 THEN (rzy - rxy * rxz) / (1 - rxz ^ 2) * sy / sz END AS beta_fx,
       CASE WHEN n > 2 THEN (rxy ^ 2 + rzy ^ 2 - 2 * rxy * rzy * rxz) / (1 - rxz ^ 2) END AS r2
FROM m"""
