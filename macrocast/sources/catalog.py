"""Catalog-driven ingestion: every catalogued source normalised into one monthly collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.sources.landed import ingest_landed_series
from macrocast.sources.quotes import ingest_quote_series
from macrocast.sources.sdmx import ingest_sdmx_series

COLLECTION_KEY = ["entity_code", "series_code", "period"]


def ingest_catalog(
    catalog: DataFrame,
    instruments: DataFrame,
    quotes: DataFrame,
    payloads: DataFrame,
    landed_files: DataFrame,
) -> DataFrame:
    """Union of quote, SDMX and landed series restricted to catalog codes of the matching kind.

    Catalog rows with ``alias_of`` are revisions of another code, not series of
    their own. Each row is reduced to its month; when one (entity_code,
    series_code, period) arises more than once the row with the latest date
    wins. All three sources are planned into one job.
    """
    codes = catalog.where(F.col("alias_of").isNull()).select("series_code", "source_kind")
    quote_rows, _ = ingest_quote_series(quotes, instruments)
    parts = [
        quote_rows.select(
            "entity_code", F.col("series").alias("series_code"), F.col("month_end").alias("date"),
            F.col("close").alias("value"), F.lit("quote").alias("_kind"),
        ),
        ingest_sdmx_series(payloads, catalog).select(
            "entity_code", F.col("series").alias("series_code"), F.col("period").alias("date"), "value",
            F.lit("sdmx").alias("_kind"),
        ),
        ingest_landed_series(landed_files).select(
            "entity_code", F.col("series").alias("series_code"), "date", "value", F.lit("file").alias("_kind"),
        ),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    rows = rows.join(codes, (rows.series_code == codes.series_code) & (rows._kind == codes.source_kind), "left_semi")
    return (
        rows.withColumn("period", F.trunc("date", "month"))
        .groupBy(*COLLECTION_KEY)
        .agg(F.max_by(F.struct("value", "_kind"), F.col("date")).alias("r"))
        .select(*COLLECTION_KEY, "r.value", F.col("r._kind").alias("source_kind"))
    )
