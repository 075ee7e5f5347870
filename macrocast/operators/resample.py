"""Monthly last-value resampling with explicit empty months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.functions.dates import period_of


def fill_month_span(monthly: DataFrame, keys: list[str], value_cols: list[str], period: str = "period") -> DataFrame:
    """Every month of each key's span, with the aggregated values of months that have them.

    One grouped aggregation packs a key's monthly rows into a map keyed by
    month (at most one entry per calendar month, so the map is bounded by the
    span's length, not by the raw data) together with the span's ends; the
    span is then generated and looked up. The monthly table is consumed once,
    so nothing upstream of it is computed twice.
    """
    packed = monthly.groupBy(*keys).agg(
        F.min(period).alias("_lo"),
        F.max(period).alias("_hi"),
        F.map_from_entries(F.collect_list(F.struct(F.col(period), F.struct(*value_cols)))).alias("_m"),
    )
    months = packed.select(
        *keys, "_m", F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias(period)
    )
    hit = F.element_at(F.col("_m"), F.col(period))
    return months.select(*keys, period, *[hit[c].alias(c) for c in value_cols])


def resample_last(
    df: DataFrame,
    keys: list[str],
    ts: str = "stamp",
    value: str = "value",
    tie: list[str] | None = None,
    fill_span: bool = True,
) -> DataFrame:
    """Last non-null ``value`` per key and month, as ``(keys..., period, value, n_obs)``.

    The value is the one at the latest ``ts`` (then the largest ``tie``
    columns) among rows with a non-null value; ``n_obs`` counts every row of
    the month. With ``fill_span`` months without rows inside a key's span
    appear with a null value and ``n_obs`` 0.
    """
    order = F.struct(F.col(ts), *[F.col(c) for c in (tie or [])])
    monthly = (
        df.withColumn("period", period_of(ts))
        .groupBy(*keys, "period")
        .agg(
            F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order)).alias("value"),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )
    if not fill_span:
        return monthly
    return fill_month_span(monthly, keys, ["value", "n_obs"]).select(
        *keys, "period", "value", F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs")
    )


# DuckDB reference SQL: the observation store resampled to months (value at the
# latest stamp with a non-null value; empty months inside the span are nulls).
RESAMPLE_LAST_SQL = """
WITH cur AS (
  SELECT entity_code, series_code, stamp, value, obs_id FROM (
    SELECT entity_code, series_code, CAST(stamp AS TIMESTAMP) AS stamp, obs_id,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (PARTITION BY entity_code, series_code, stamp
                              ORDER BY revision DESC, published_at DESC, obs_id DESC) AS rk
    FROM observations) WHERE rk = 1),
m AS (
  SELECT entity_code, series_code, CAST(date_trunc('month', stamp) AS DATE) AS period,
         arg_max(value, CASE WHEN value IS NOT NULL THEN stamp END) AS value, count(*) AS n_obs
  FROM cur GROUP BY ALL),
span AS (
  SELECT entity_code, series_code, CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
  FROM m GROUP BY entity_code, series_code)
SELECT s.entity_code, s.series_code, s.period, m.value, coalesce(m.n_obs, 0) AS n_obs
FROM span s LEFT JOIN m USING (entity_code, series_code, period)
"""
