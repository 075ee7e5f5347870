"""Alignment of long monthly series into a wide panel (one column per series).

The join of many series on time is expressed as one grouped
aggregation on ``(entity_code, period)``: a conditional aggregate per series
plus a presence count. That is a single shuffle whatever the number of series,
and it needs no join ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.functions.dates import calendar_columns


def _series_aggs(series: list[str], series_col: str, value: str):
    aggs = []
    for s in series:
        hit = F.col(series_col) == F.lit(s)
        aggs.append(F.max(F.when(hit, F.col(value))).alias(s))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"_has_{s}"))
    return aggs


def align_panel(
    long: DataFrame,
    series: list[str],
    keys: list[str] = ("entity_code",),
    how: str = "outer",
    series_col: str = "series_code",
    value: str = "value",
) -> DataFrame:
    """Wide panel ``(keys..., period, <series>...)`` from long monthly rows.

    ``how='inner'`` keeps months for which every series has a row (a null
    value counts as a row); ``how='outer'`` keeps months for which any of the
    series has a row. Input must hold at most one row per key, series and
    period (the output of ``resample_last``).
    """
    keys = list(keys)
    wide = (
        long.where(F.col(series_col).isin(series))
        .groupBy(*keys, "period")
        .agg(*_series_aggs(series, series_col, value))
    )
    if how == "inner":
        for s in series:
            wide = wide.where(F.col(f"_has_{s}") > 0)
    elif how != "outer":
        raise ValueError(f"unknown alignment {how!r}")
    return wide.select(*keys, "period", *series)


def with_calendar(panel: DataFrame, period: str = "period") -> DataFrame:
    return panel.select("*", *calendar_columns(period))
