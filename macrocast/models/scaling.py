"""Standardisation fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.models.design import KEYS, Design


def scaler_params(design: Design) -> DataFrame:
    """Per market and feature: training mean and population std (1 when the std is 0)."""
    long = design.rows.where(F.col("split") == "train").unpivot(
        [*KEYS], design.features, "feature", "value"
    )
    return long.groupBy(*KEYS, "feature").agg(
        F.avg("value").alias("mean"),
        F.when(F.stddev_pop("value") > 0, F.stddev_pop("value")).otherwise(F.lit(1.0)).alias("scale"),
    )


def standard_scale_long(design: Design) -> DataFrame:
    """One row per feature row and feature: value and ``(value - mean) / scale``."""
    long = design.rows.unpivot([*KEYS, "period", "split"], design.features, "feature", "value")
    return long.join(scaler_params(design), [*KEYS, "feature"]).select(
        *KEYS, "period", "split", "feature", "value", ((F.col("value") - F.col("mean")) / F.col("scale")).alias("scaled")
    )


def scaled_design(design: Design) -> Design:
    """The same design with every feature standardised on its market's training rows (wide form).

    One grouped aggregation computes every feature's mean and population std;
    it is joined back on the market key (one row per market).
    """
    aggs = []
    for i, c in enumerate(design.features):
        aggs += [F.avg(c).alias(f"_m{i}"), F.stddev_pop(c).alias(f"_s{i}")]
    params = design.rows.where(F.col("split") == "train").groupBy(*KEYS).agg(*aggs)
    scaled = []
    for i, c in enumerate(design.features):
        scale = F.when(F.col(f"_s{i}") > 0, F.col(f"_s{i}")).otherwise(F.lit(1.0))
        scaled.append(((F.col(c) - F.col(f"_m{i}")) / scale).alias(c))
    rows = design.rows.join(params, KEYS).select(
        *[c for c in design.rows.columns if c not in design.features], *scaled
    )
    return Design(rows.select(*design.rows.columns), design.features, design.target)
