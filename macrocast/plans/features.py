"""Monthly panels and forecasting feature tables.

``monthly_series`` reduces the observation store to one value per market,
series and month; the panel and feature builders then work on at most one row
per market and month, partitioned by market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrocast.config import CORE_SERIES
from macrocast.functions.dates import calendar_columns, cyclical_month, month_label
from macrocast.operators.align import align_panel
from macrocast.operators.fill import forward_backward_fill_column, zero_fill_columns
from macrocast.operators.outliers import clip_column
from macrocast.operators.resample import resample_last
from macrocast.operators.windows import lag_columns, lagged_diff_column, prior_rolling_columns, rolling_columns
from macrocast.sources.observations import current_observations

KEYS = ["entity_code"]
SERIES_KEYS = ["entity_code", "series_code"]
PANEL_LAGS = (1, 3, 12)
ROLLING_SERIES = ["EQ_INDEX", "OIL", "GOLD"]


def monthly_series(observations: DataFrame) -> DataFrame:
    """Current observations resampled to the month's last non-null value, empty months kept as nulls."""
    return resample_last(current_observations(observations), SERIES_KEYS, ts="stamp", tie=["obs_id"])


def monthly_panel(monthly: DataFrame, how: str = "inner", series: list[str] = CORE_SERIES) -> DataFrame:
    """Wide panel of the core series; ``inner`` adds the calendar parts."""
    panel = align_panel(monthly, series, KEYS, how=how)
    if how == "inner":
        panel = panel.select("*", *calendar_columns("period"))
    return panel


def feature_columns(series: list[str] = CORE_SERIES) -> list[str]:
    """Derived column names of the scheduled feature set, in table order."""
    cols = ["MONTH_SIN", "MONTH_COS", "FX_RATE_diff", "REAL_INTEREST", "OIL_IN_LOCAL"]
    cols += [f"{c}_lag{k}" for c in series for k in PANEL_LAGS]
    for c in ROLLING_SERIES:
        cols += [f"{c}_roll_mean3", f"{c}_roll_std3"]
    return cols


def add_macro_features(panel: DataFrame, series: list[str] = CORE_SERIES) -> DataFrame:
    """Calendar encoding, spread, converted price, lags and prior rolling stats, all in one projection."""
    def lag_name(c, k):
        return f"{c}_lag{k}"

    derived = [
        *cyclical_month("MONTH"),
        lagged_diff_column("FX_RATE", KEYS, "FX_RATE_diff"),
        (F.col("POLICY_RATE") - F.col("CPI_INDEX")).alias("REAL_INTEREST"),
        (F.col("OIL") * F.col("FX_RATE")).alias("OIL_IN_LOCAL"),
    ]
    for c in series:
        derived += lag_columns(c, PANEL_LAGS, KEYS, lag_name)
    for c in ROLLING_SERIES:
        derived += prior_rolling_columns(c, KEYS, 3)
    return panel.select("*", *derived).na.drop("any")


def macro_features_inner(observations: DataFrame) -> DataFrame:
    """Index forecasting features over the months every core series holds."""
    return add_macro_features(monthly_panel(monthly_series(observations), "inner"))


def macro_features_outer(observations: DataFrame, start: str = "2005-01-01", flag_zeros: bool = False) -> DataFrame:
    """FX forecasting features over all months any core series holds, from ``start``.

    The year floor is applied before any fill or lag (a filter above a window
    would change the window's input). Gaps become 0 with a ``<c>_naflag``
    column per series, always present.
    """
    outer = monthly_panel(monthly_series(observations), "outer").where(F.col("period") >= F.lit(start).cast("date"))
    values, flags = zero_fill_columns(CORE_SERIES, flag_zeros)
    filled = outer.select(*KEYS, "period", *values, *flags, *calendar_columns("period"))
    return add_macro_features(filled)


LANDED_SERIES = ["POLICY_RATE", "M2", "FX_RESERVES"]
GENERIC_LAGS = (1, 3, 6, 12)
GENERIC_WINDOWS = (3, 6, 12)


def generic_feature_columns(series: list[str] = LANDED_SERIES) -> list[str]:
    cols = []
    for c in series:
        cols.append(c)
        cols += [f"{c}_lag_{k}" for k in GENERIC_LAGS]
        for n in GENERIC_WINDOWS:
            cols += [f"{c}_rolling_mean_{n}", f"{c}_rolling_std_{n}"]
    return cols


def clean_feature_table(landed: DataFrame, series: list[str] = LANDED_SERIES) -> DataFrame:
    """Generic cleaning of landed series per market.

    Months are aligned (inner, over ``series``), each series is forward then
    backward filled, clamped to interquartile fences fitted on the market's
    filled values, and extended with lags 1/3/6/12 and trailing rolling
    mean / sample std over 3/6/12 rows. Rows with any null are dropped.
    """
    monthly = (
        landed.withColumn("period", F.trunc("date", "month"))
        .groupBy("entity_code", "series", "period")
        .agg(F.max_by("value", F.col("date")).alias("value"))
    )
    panel = align_panel(monthly, series, KEYS, how="inner", series_col="series")
    filled = panel.select(*KEYS, "period", *[forward_backward_fill_column(c, KEYS).alias(c) for c in series])
    market = Window.partitionBy(*KEYS)
    fences = []
    for c in series:
        q = F.percentile(F.col(c), F.array(F.lit(0.25), F.lit(0.75))).over(market)
        fences.append(q.alias(f"_q_{c}"))
    with_q = filled.select("*", *fences)
    clamped = []
    for c in series:
        q1, q3 = F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1]
        lo, hi = q1 - F.lit(1.5) * (q3 - q1), q3 + F.lit(1.5) * (q3 - q1)
        v = F.col(c)
        clamped.append(F.when(v < lo, lo).when(v > hi, hi).otherwise(v).alias(c))
    clipped = with_q.select(*KEYS, "period", *clamped)
    derived = []
    for c in series:
        derived.append(F.col(c))
        derived += lag_columns(c, GENERIC_LAGS, KEYS)
        derived += rolling_columns(c, GENERIC_WINDOWS, KEYS)
    return clipped.select(*KEYS, "period", month_label("period").alias("Month"), *derived).na.drop("any")


WORLD_SERIES = ["OIL", "GOLD"]


def refreshed_features(collection: DataFrame, world: list[str] = WORLD_SERIES) -> DataFrame:
    """Cleaned values, lags and rolling statistics of every series of every market, one row per market, series and month.

    ``collection`` holds monthly values as (entity_code, series_code, period, value). Series without a market count only if
    they are in ``world``; those join every market. A market's months run without gaps from the first to the last of its own
    series. Gaps take the last earlier value, leading ones the first later value, and values are clamped to the fences of
    the market's series. Series without any value in these months are left out, and so are each market's first 12 months.
    """
    own = collection.where("entity_code is not null")
    shared = collection.where(F.col("entity_code").isNull() & F.col("series_code").isin(world))
    markets = own.groupBy(*KEYS).agg(
        F.min("period").alias("first"), F.max("period").alias("last"), F.collect_set("series_code").alias("codes")
    )
    codes = F.explode(F.array_union("codes", F.array(*map(F.lit, world)))).alias("series_code")
    grid = markets.select(*KEYS, "first", "last", codes)
    grid = grid.select(*SERIES_KEYS, "first", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("period"))
    grid = grid.join(own.select(*SERIES_KEYS, "period", "value"), [*SERIES_KEYS, "period"], "left")
    grid = grid.join(shared.select("series_code", "period", F.col("value").alias("shared")), ["series_code", "period"], "left")

    filled = forward_backward_fill_column("value", SERIES_KEYS)
    values = grid.withColumn("value", F.coalesce("value", "shared")).select(*SERIES_KEYS, "first", "period", filled.alias("value"))
    quartiles = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).over(Window.partitionBy(*SERIES_KEYS))
    low, high = F.col("_q")[0], F.col("_q")[1]
    fences = values.where("value is not null").withColumn("_q", quartiles).select(
        "*", (low - 1.5 * (high - low)).alias("lower"), (high + 1.5 * (high - low)).alias("upper")
    )
    clamped = fences.select(*SERIES_KEYS, "first", "period", clip_column("value").alias("value"))
    derived = [
        *lag_columns("value", GENERIC_LAGS, SERIES_KEYS, lambda _, k: f"lag_{k}"),
        *rolling_columns("value", GENERIC_WINDOWS, SERIES_KEYS, lambda _, stat, n: f"rolling_{stat}_{n}"),
    ]
    warm = F.col("period") >= F.add_months("first", 12)
    return clamped.select("*", *derived).where(warm).drop("first")
