"""Gap filling: forward fill, leading-gap backward fill, zero fill with flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill_column(col: str, keys: list[str], order: str = "period") -> Column:
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(col, ignorenulls=True).over(w)


def first_value_column(col: str, keys: list[str]) -> Column:
    """First non-null value of the whole partition (computed once per partition)."""
    w = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.first(col, ignorenulls=True).over(w)


def forward_backward_fill_column(col: str, keys: list[str]) -> Column:
    """Forward fill, then fill the leading gap from the first known value.

    After a forward fill only rows before the first non-null value are still
    null, so the backward fill reduces to the partition's first non-null
    value: no descending sort and no quadratic unbounded-following frame.
    """
    return F.coalesce(forward_fill_column(col, keys), first_value_column(col, keys))


def forward_fill(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    return df.select(*keys, "period", value, forward_fill_column(value, keys).alias("filled"))


def backward_fill(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    return df.select(*keys, "period", value, forward_backward_fill_column(value, keys).alias("filled"))


def zero_fill_long(panel: DataFrame, keys: list[str], series: list[str], flag_zeros: bool = False) -> DataFrame:
    """Wide panel to long ``(keys..., period, series, value, naflag)`` with gaps set to 0."""
    long = panel.unpivot([*keys, "period"], series, "series", "raw")
    flag = F.col("raw").isNull()
    if flag_zeros:
        flag = flag | (F.col("raw") == 0)
    return long.select(
        *keys, "period", "series", F.coalesce("raw", F.lit(0.0)).alias("value"), flag.alias("naflag")
    )


def zero_fill_columns(series: list[str], flag_zeros: bool = False) -> tuple[list[Column], list[Column]]:
    """Filled value columns and ``<c>_naflag`` columns for a wide panel."""
    values, flags = [], []
    for c in series:
        flag = F.col(c).isNull()
        if flag_zeros:
            flag = flag | (F.col(c) == 0)
        values.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        flags.append(flag.alias(f"{c}_naflag"))
    return values, flags
