"""DuckDB reference SQL for the scheduled feature tables and splits."""

from macrocast.operators.sql_windows import ALIGN_OUTER_SQL, CORE, MERGE_MONTHLY_PANEL_SQL

_W = "OVER (PARTITION BY entity_code ORDER BY period"


def _features(source: str, extra: str = "") -> str:
    lags = ", ".join(
        f'lag("{c}", {k}) {_W}) AS "{c}_lag{k}"' for c in CORE for k in (1, 3, 12)
    )
    rolls = []
    for c in ["EQ_INDEX", "OIL", "GOLD"]:
        frame = f"{_W} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)"
        rolls.append(f'CASE WHEN count("{c}") {frame} = 3 THEN avg("{c}") {frame} END AS "{c}_roll_mean3"')
        rolls.append(f'CASE WHEN count("{c}") {frame} = 3 THEN stddev_samp("{c}") {frame} END AS "{c}_roll_std3"')
    cols = ", ".join(f'"{c}"' for c in CORE)
    return f"""
SELECT * FROM (
SELECT entity_code, period, {cols}, {extra} "YEAR", "MONTH", "QUARTER",
       sin(2 * pi() * "MONTH" / 12) + 0.0 AS "MONTH_SIN", cos(2 * pi() * "MONTH" / 12) + 0.0 AS "MONTH_COS",
       lag("FX_RATE", 1) {_W}) - lag("FX_RATE", 2) {_W}) AS "FX_RATE_diff",
       "POLICY_RATE" - "CPI_INDEX" AS "REAL_INTEREST", "OIL" * "FX_RATE" AS "OIL_IN_LOCAL",
       {lags}, {", ".join(rolls)}
FROM ({source})) t
WHERE {" AND ".join("t.\"" + c + "\" IS NOT NULL" for c in CORE)} AND t."FX_RATE_diff" IS NOT NULL
  AND {" AND ".join(f't."{c}_lag{k}" IS NOT NULL' for c in CORE for k in (1, 3, 12))}
  AND {" AND ".join(f't."{c}_roll_{s}3" IS NOT NULL' for c in ["EQ_INDEX", "OIL", "GOLD"] for s in ("mean", "std"))}
"""


MACRO_FEATURES_INNER_SQL = _features(MERGE_MONTHLY_PANEL_SQL)

_FILLED = f"""
SELECT entity_code, period, {", ".join(f'coalesce("{c}", 0.0) AS "{c}"' for c in CORE)},
       {", ".join(f'"{c}" IS NULL AS "{c}_naflag"' for c in CORE)},
       CAST(year(period) AS INTEGER) AS "YEAR", CAST(month(period) AS INTEGER) AS "MONTH",
       CAST(quarter(period) AS INTEGER) AS "QUARTER"
FROM ({ALIGN_OUTER_SQL}) WHERE period >= DATE '2005-01-01'
"""

MACRO_FEATURES_OUTER_SQL = _features(_FILLED, " ".join(f'"{c}_naflag",' for c in CORE))

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT entity_code, period, CAST(row_no AS INTEGER) AS row_no,
       CASE WHEN row_no <= floor(n * (1 - 0.2)) THEN 'train' ELSE 'test' END AS split
FROM (SELECT entity_code, period, row_number() OVER (PARTITION BY entity_code ORDER BY period) AS row_no,
             count(*) OVER (PARTITION BY entity_code) AS n
      FROM ({MACRO_FEATURES_INNER_SQL}))
WHERE floor(n * (1 - 0.2)) > 0 AND floor(n * (1 - 0.2)) < n
"""

_TRAIN = f"""
SELECT entity_code, period, row_number() OVER (PARTITION BY entity_code ORDER BY period) AS r,
       count(*) OVER (PARTITION BY entity_code) AS n
FROM ({CHRONOLOGICAL_SPLIT_SQL}) WHERE split = 'train'
"""

BLOCKED_FOLDS_SQL = f"""
SELECT entity_code, period, CAST(ntile(5) OVER (PARTITION BY entity_code ORDER BY period) - 1 AS INTEGER) AS fold
FROM ({_TRAIN})
"""

EXPANDING_FOLDS_SQL = f"""
SELECT entity_code, CAST(fold AS INTEGER) AS fold, period,
       CASE WHEN r <= n - (5 - fold) * t THEN 'train' ELSE 'test' END AS role
FROM (SELECT *, n // 6 AS t FROM ({_TRAIN})), range(0, 5) f(fold)
WHERE t > 0 AND r <= n - (5 - fold - 1) * t
"""


def _clean_feature_table_sql() -> str:
    from macrocast.sources.landed import INGEST_LANDED_SERIES_SQL

    series = ["POLICY_RATE", "M2", "FX_RESERVES"]
    pivot = ", ".join(f"max(CASE WHEN series = '{s}' THEN value END) AS \"{s}\"" for s in series)
    has = " AND ".join(f"count(CASE WHEN series = '{s}' THEN 1 END) > 0" for s in series)
    w = "OVER (PARTITION BY entity_code ORDER BY period"
    filled = ", ".join(
        f'coalesce(last_value("{s}" IGNORE NULLS) {w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '
        f'first_value("{s}" IGNORE NULLS) {w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS "{s}"'
        for s in series
    )
    quart = ", ".join(
        f'quantile_cont("{s}", 0.25) OVER (PARTITION BY entity_code) AS "q1_{s}", '
        f'quantile_cont("{s}", 0.75) OVER (PARTITION BY entity_code) AS "q3_{s}"'
        for s in series
    )
    clip = ", ".join(
        f'CASE WHEN "{s}" < "q1_{s}" - 1.5 * ("q3_{s}" - "q1_{s}") THEN "q1_{s}" - 1.5 * ("q3_{s}" - "q1_{s}") '
        f'WHEN "{s}" > "q3_{s}" + 1.5 * ("q3_{s}" - "q1_{s}") THEN "q3_{s}" + 1.5 * ("q3_{s}" - "q1_{s}") '
        f'ELSE "{s}" END AS "{s}"'
        for s in series
    )
    derived = []
    for s in series:
        derived.append(f'"{s}"')
        derived += [f'lag("{s}", {k}) {w}) AS "{s}_lag_{k}"' for k in (1, 3, 6, 12)]
        for n in (3, 6, 12):
            frame = f"{w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
            derived.append(f'CASE WHEN count("{s}") {frame} = {n} THEN avg("{s}") {frame} END AS "{s}_rolling_mean_{n}"')
            derived.append(f'CASE WHEN count("{s}") {frame} = {n} THEN stddev_samp("{s}") {frame} END AS "{s}_rolling_std_{n}"')
    cols = []
    for s in series:
        cols.append(s)
        cols += [f"{s}_lag_{k}" for k in (1, 3, 6, 12)]
        cols += [f"{s}_rolling_{st}_{n}" for n in (3, 6, 12) for st in ("mean", "std")]
    return f"""
WITH l AS ({INGEST_LANDED_SERIES_SQL}),
m AS (SELECT entity_code, series, CAST(date_trunc('month', date) AS DATE) AS period, arg_max(value, date) AS value
      FROM l GROUP BY ALL),
p AS (SELECT entity_code, period, {pivot} FROM m WHERE series IN ('POLICY_RATE', 'M2', 'FX_RESERVES')
      GROUP BY entity_code, period HAVING {has}),
f AS (SELECT entity_code, period, {filled} FROM p),
q AS (SELECT *, {quart} FROM f),
c AS (SELECT entity_code, period, {clip} FROM q),
d AS (SELECT entity_code, period, strftime(period, '%Y-%m') AS "Month", {", ".join(derived)} FROM c)
SELECT * FROM d WHERE {" AND ".join(f'"{c}" IS NOT NULL' for c in cols)}
"""


CLEAN_FEATURE_TABLE_SQL = _clean_feature_table_sql()
