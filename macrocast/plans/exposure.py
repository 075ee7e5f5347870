"""How stocks move with their market's index and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Share of the two variances' product below which what is left of the determinant is rounding error.
SINGULAR = 1e-12


def monthly_changes(series: DataFrame) -> DataFrame:
    """Relative change from the month before, where both closes are known and above 0; ``series`` has no missing month."""
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("period"))
    change = F.when((before > 0) & (F.col("close") > 0), F.col("close") / before - 1)
    return series.select("ticker", "entity_code", "series", "period", change.alias("change"))


def currency_exposure(series: DataFrame) -> DataFrame:
    """Slopes of each stock's monthly change on its market's index and currency: (ticker, entity_code, n, beta_index, beta_fx, r2).

    ``series`` is the month-end close table of :func:`macrocast.sources.quotes.ingest_quote_series`. The least-squares fit
    with two explanatory series has a closed form in variances and covariances, so one grouped pass fits every stock. The
    slopes are null if they aren't unique. Stocks of markets without an index or a currency series are left out.
    """
    changes = monthly_changes(series.where("entity_code is not null"))
    stocks = changes.where("series = ticker").select("ticker", "entity_code", "period", F.col("change").alias("y"))

    drivers = changes.where(F.col("series").isin("EQ_INDEX", "FX_RATE"))
    first = F.min("ticker").over(Window.partitionBy("entity_code", "series"))
    drivers = drivers.withColumn("first", first).where("ticker = first")
    sides = [F.max(F.when(F.col("series") == s, F.col("change"))).alias(side) for s, side in (("EQ_INDEX", "x"), ("FX_RATE", "z"))]
    months = drivers.groupBy("entity_code", "period").agg(*sides)
    markets = drivers.groupBy("entity_code").agg(F.count_distinct("series").alias("n")).where("n = 2").select("entity_code")

    joined = stocks.join(markets, "entity_code").join(months, ["entity_code", "period"], "left")
    known = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    x, y, z = (F.when(known, F.col(c)) for c in "xyz")
    sums = joined.groupBy("ticker", "entity_code").agg(
        F.count_if(known).alias("n"), F.var_pop(x).alias("xx"), F.var_pop(z).alias("zz"), F.var_pop(y).alias("yy"),
        F.covar_pop(x, z).alias("xz"), F.covar_pop(x, y).alias("xy"), F.covar_pop(z, y).alias("zy"),
    )
    determinant = F.expr("xx * zz - xz * xz")
    unique = (F.col("n") > 2) & (determinant > SINGULAR * F.col("xx") * F.col("zz"))
    slopes = sums.select(
        "*", F.when(unique, F.expr("xy * zz - zy * xz") / determinant).alias("beta_index"),
        F.when(unique, F.expr("zy * xx - xy * xz") / determinant).alias("beta_fx"),
    )
    explained = F.col("beta_index") * F.col("xy") + F.col("beta_fx") * F.col("zy")
    return slopes.select("ticker", "entity_code", "n", "beta_index", "beta_fx", F.when(F.col("yy") > 0, explained / F.col("yy")).alias("r2"))
