"""Row-offset window features: lags, trailing and prior rolling statistics, lagged differences.

Offsets count rows, not calendar months; on a gap-free monthly panel the two
agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: list[str], order: str = "period"):
    return Window.partitionBy(*keys).orderBy(order)


def lag_columns(col: str, offsets, keys: list[str], name=None) -> list[Column]:
    w = series_window(keys)
    name = name or (lambda c, k: f"{c}_lag_{k}")
    return [F.lag(col, k).over(w).alias(name(col, k)) for k in offsets]


def guarded_stats(col: str, keys: list[str], start: int, end: int, n: int, names) -> list[Column]:
    """Mean and sample std over a row frame; null unless the frame holds ``n`` non-null values."""
    w = series_window(keys).rowsBetween(start, end)
    full = F.count(col).over(w) == n
    mean_name, std_name = names
    return [
        F.when(full, F.avg(col).over(w)).alias(mean_name),
        F.when(full, F.stddev_samp(col).over(w)).alias(std_name),
    ]


def rolling_columns(col: str, sizes, keys: list[str], name=None) -> list[Column]:
    """Trailing mean / sample std over ``n`` rows ending at the current one."""
    name = name or (lambda c, stat, n: f"{c}_rolling_{stat}_{n}")
    out: list[Column] = []
    for n in sizes:
        out += guarded_stats(col, keys, 1 - n, 0, n, (name(col, "mean", n), name(col, "std", n)))
    return out


def prior_rolling_columns(col: str, keys: list[str], n: int = 3, name=None) -> list[Column]:
    """Mean / sample std of the ``n`` rows before the current one."""
    name = name or (lambda c, stat, n: f"{c}_roll_{stat}{n}")
    return guarded_stats(col, keys, -n, -1, n, (name(col, "mean", n), name(col, "std", n)))


def lagged_diff_column(col: str, keys: list[str], alias: str) -> Column:
    """Value one row back minus value two rows back."""
    w = series_window(keys)
    return (F.lag(col, 1).over(w) - F.lag(col, 2).over(w)).alias(alias)


def lag_features(df: DataFrame, keys: list[str], offsets=(1, 3, 6, 12), value: str = "value") -> DataFrame:
    return df.select(*keys, "period", value, *lag_columns(value, offsets, keys, lambda c, k: f"lag_{k}"))


def rolling_stats(df: DataFrame, keys: list[str], sizes=(3, 6, 12), value: str = "value") -> DataFrame:
    return df.select(
        *keys, "period", value, *rolling_columns(value, sizes, keys, lambda c, stat, n: f"rolling_{stat}_{n}")
    )


def prior_rolling_stats(df: DataFrame, keys: list[str], n: int = 3, value: str = "value") -> DataFrame:
    return df.select(
        *keys, "period", value, *prior_rolling_columns(value, keys, n, lambda c, stat, k: f"roll_{stat}{k}")
    )


def lagged_diff(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    return df.select(*keys, "period", value, lagged_diff_column(value, keys, "diff"))
