"""DuckDB reference SQL for the monthly window, fill, fence and panel operators.

Each statement starts from the resampled monthly series (see
``RESAMPLE_LAST_SQL``) and states the operator's result directly.
"""

from macrocast.operators.resample import RESAMPLE_LAST_SQL

_M = f"WITH m AS ({RESAMPLE_LAST_SQL})"
_W = "OVER (PARTITION BY entity_code, series_code ORDER BY period"

FORWARD_FILL_SQL = f"""{_M}
SELECT entity_code, series_code, period, value,
       last_value(value IGNORE NULLS) {_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM m"""

BACKWARD_FILL_SQL = f"""{_M}
SELECT entity_code, series_code, period, value,
       coalesce(last_value(value IGNORE NULLS) {_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(value IGNORE NULLS) {_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS filled
FROM m"""

LAG_FEATURES_SQL = f"""{_M}
SELECT entity_code, series_code, period, value,
       lag(value, 1) {_W}) AS lag_1, lag(value, 3) {_W}) AS lag_3,
       lag(value, 6) {_W}) AS lag_6, lag(value, 12) {_W}) AS lag_12
FROM m"""


def _roll(n: int, lo: int, hi: int, mean: str, std: str) -> str:
    frame = f"{_W} ROWS BETWEEN {lo} PRECEDING AND {hi})"
    return (
        f"CASE WHEN count(value) {frame} = {n} THEN avg(value) {frame} END AS {mean}, "
        f"CASE WHEN count(value) {frame} = {n} THEN stddev_samp(value) {frame} END AS {std}"
    )


ROLLING_STATS_SQL = f"""{_M}
SELECT entity_code, series_code, period, value,
  {_roll(3, 2, 'CURRENT ROW', 'rolling_mean_3', 'rolling_std_3')},
  {_roll(6, 5, 'CURRENT ROW', 'rolling_mean_6', 'rolling_std_6')},
  {_roll(12, 11, 'CURRENT ROW', 'rolling_mean_12', 'rolling_std_12')}
FROM m"""

PRIOR_ROLLING_STATS_SQL = f"""{_M}
SELECT entity_code, series_code, period, value, {_roll(3, 3, '1 PRECEDING', 'roll_mean3', 'roll_std3')}
FROM m"""

LAGGED_DIFF_SQL = f"""{_M}
SELECT entity_code, series_code, period, value, lag(value, 1) {_W}) - lag(value, 2) {_W}) AS diff
FROM m"""

IQR_BOUNDS_SQL = f"""{_M}
SELECT entity_code, series_code, n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT entity_code, series_code, count(value) AS n,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM m WHERE value IS NOT NULL GROUP BY entity_code, series_code)"""

IQR_CLIP_SQL = f"""{_M},
b AS (SELECT entity_code, series_code, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
      FROM (SELECT entity_code, series_code, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
            FROM m WHERE value IS NOT NULL GROUP BY ALL))
SELECT m.entity_code, m.series_code, m.period, m.value,
       CASE WHEN m.value < b.lower THEN b.lower WHEN m.value > b.upper THEN b.upper ELSE m.value END AS clipped,
       CASE WHEN m.value IS NULL THEN NULL ELSE (m.value < b.lower OR m.value > b.upper) END AS was_clipped
FROM m LEFT JOIN b USING (entity_code, series_code)"""

CALENDAR_FEATURES_SQL = f"""{_M}
SELECT entity_code, period, CAST(year(period) AS INTEGER) AS "YEAR", CAST(month(period) AS INTEGER) AS "MONTH",
       CAST(quarter(period) AS INTEGER) AS "QUARTER",
       sin(2 * pi() * month(period) / 12) + 0.0 AS "MONTH_SIN", cos(2 * pi() * month(period) / 12) + 0.0 AS "MONTH_COS",
       strftime(period, '%Y-%m') AS label, strftime(last_day(period), '%Y-%m-%d') AS month_end
FROM (SELECT DISTINCT entity_code, period FROM m)"""

CORE = ["EQ_INDEX", "FX_RATE", "OIL", "GOLD", "CPI_INDEX", "POLICY_RATE", "M2", "FX_RESERVES"]
_PIVOT = ", ".join(f"max(CASE WHEN series_code = '{s}' THEN value END) AS \"{s}\"" for s in CORE)
_HAS = " AND ".join(f"count(CASE WHEN series_code = '{s}' THEN 1 END) > 0" for s in CORE)
_COLS = ", ".join(f'"{s}"' for s in CORE)

MERGE_MONTHLY_PANEL_SQL = f"""{_M}
SELECT entity_code, period, {_COLS}, CAST(year(period) AS INTEGER) AS "YEAR",
       CAST(month(period) AS INTEGER) AS "MONTH", CAST(quarter(period) AS INTEGER) AS "QUARTER"
FROM (SELECT entity_code, period, {_PIVOT} FROM m
      WHERE series_code IN ({", ".join(f"'{s}'" for s in CORE)})
      GROUP BY entity_code, period HAVING {_HAS})"""

ALIGN_OUTER_SQL = f"""{_M}
SELECT entity_code, period, {_PIVOT} FROM m
WHERE series_code IN ({", ".join(f"'{s}'" for s in CORE)})
GROUP BY entity_code, period"""

NULL_PROFILE_SQL = f"""WITH p AS ({ALIGN_OUTER_SQL})
{" UNION ALL ".join(f"SELECT entity_code, '{s}' AS series, count(*) AS n_months, count(*) - count(\"{s}\") AS n_missing FROM p GROUP BY entity_code" for s in CORE)}"""

ZERO_FILL_FLAGS_SQL = f"""WITH p AS ({ALIGN_OUTER_SQL})
{" UNION ALL ".join(f"SELECT entity_code, period, '{s}' AS series, coalesce(\"{s}\", 0.0) AS value, \"{s}\" IS NULL AS naflag FROM p" for s in CORE)}"""
