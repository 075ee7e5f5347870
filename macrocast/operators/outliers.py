"""Interquartile fences and clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.functions.dates import period_of


def iqr_bounds(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Exact interpolated quartiles and 1.5 IQR fences per key over non-null values.

    ``percentile`` is exact and interpolates at ``(n-1)p``; it is meant for
    monthly values, whose count per key is bounded by the calendar. Raw
    histories use :func:`approx_iqr_bounds`.
    """
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.75)))
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(value).alias("n"), q.alias("_q"))
        .select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower", F.col("q1") - F.lit(1.5) * F.col("iqr"))
        .withColumn("upper", F.col("q3") + F.lit(1.5) * F.col("iqr"))
    )


def clip_column(value: str, lower: str = "lower", upper: str = "upper"):
    v = F.col(value)
    return F.when(v < F.col(lower), F.col(lower)).when(v > F.col(upper), F.col(upper)).otherwise(v)


def iqr_clip(df: DataFrame, keys: list[str], value: str = "value", bounds: DataFrame | None = None) -> DataFrame:
    """Clamp each value to its key's fences; rows are kept and nulls stay null."""
    bounds = bounds if bounds is not None else iqr_bounds(df, keys, value)
    clipped = clip_column(value)
    return (
        df.join(bounds.select(*keys, "lower", "upper"), keys, "left")
        .withColumn("clipped", clipped)
        .select(
            *[c for c in df.columns],
            "clipped",
            F.when(F.col(value).isNotNull(), F.col("clipped") != F.col(value)).alias("was_clipped"),
        )
    )


# Values that the summary of a group reports, at even steps of rank, and its largest rank error.
GRID, RANK_ERROR = 400, 1 / 4000


def _interpolated(grid: F.Column, n: F.Column, p: float) -> F.Column:
    """Quantile ``p`` of ``n`` values from the ones that the summary reports.

    The grid has a value for each rank of up to ``GRID`` values, so small groups are interpolated exactly; in larger ones
    neighbouring ranks share a value, half a step away at most.
    """
    position = (n - 1) * F.lit(p)
    below = F.floor(position)

    def at(rank: F.Column) -> F.Column:
        return F.get(grid, F.floor((rank + 0.5) * GRID / n).cast("int"))

    return at(below) + (position - below) * (at(F.least(below + 1, n - 1)) - at(below))


def approx_iqr_bounds(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Quartile fences over histories of any length: (keys, n, q1, q3, lower, upper), within 0.5% of rank.

    Every task summarises what it holds of a group and the summaries are merged, so no group's values meet in one place.
    """
    ranks = F.array(*[F.lit((i + 0.5) / GRID) for i in range(GRID)])
    summary = F.percentile_approx(value, ranks, int(1 / RANK_ERROR)).alias("_grid")
    found = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), summary)
    q1, q3 = (_interpolated(F.col("_grid"), F.col("n"), p) for p in (0.25, 0.75))
    return (
        found.select(*keys, F.col("n").cast("bigint").alias("n"), q1.alias("q1"), q3.alias("q3"))
        .withColumn("lower", F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")))
        .withColumn("upper", F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")))
    )


def monthly_outliers(df: DataFrame, bounds: DataFrame, keys: list[str], ts: str, value: str) -> DataFrame:
    """Months with values beyond their group's fences: counts, and the smallest and largest outlying value.

    ``bounds`` has one row for each group. It is joined as it is: small ones are sent to all tasks, larger ones by shuffle.
    """
    v = F.col(value)
    beyond = F.when((v < F.col("lower")) | (v > F.col("upper")), v)
    months = df.where(v.isNotNull()).join(bounds.select(*keys, "lower", "upper"), keys).groupBy(*keys, period_of(ts).alias("period"))
    found = months.agg(
        F.count(F.lit(1)).alias("n_closes"),
        F.count_if(v < F.col("lower")).alias("n_low"),
        F.count_if(v > F.col("upper")).alias("n_high"),
        F.min(beyond).alias("min_outlier"),
        F.max(beyond).alias("max_outlier"),
        F.first("lower").alias("lower"),
        F.first("upper").alias("upper"),
    )
    return found.where("min_outlier is not null")
