"""Profiles of panels and feeds: missing counts, approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.functions.dates import period_of


def null_profile(panel: DataFrame, keys: list[str], series: list[str]) -> DataFrame:
    """Per key and series: panel rows and rows where the series is null (one pass)."""
    aggs = [F.count(F.lit(1)).alias("n_months")] + [
        F.count_if(F.col(s).isNull()).alias(f"_miss_{s}") for s in series
    ]
    stacked = ", ".join(f"'{s}', `_miss_{s}`" for s in series)
    return (
        panel.groupBy(*keys)
        .agg(*aggs)
        .select(*keys, "n_months", F.expr(f"stack({len(series)}, {stacked}) as (series, n_missing)"))
        .withColumn("n_missing", F.col("n_missing").cast("bigint"))
    )


def approx_distinct_per_month(df: DataFrame, ts: str, key: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``key`` per month of ``ts`` (mergeable, map-side)."""
    return df.groupBy(period_of(ts).alias("period")).agg(
        F.approx_count_distinct(key, rsd).cast("bigint").alias("n_tickers")
    )
