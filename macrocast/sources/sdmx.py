"""Statistical SDMX-JSON payloads flattened into dated observations.

A payload body nests ``CompactData.DataSet.Series`` (one object or an array of
objects), each with an ``Obs`` array of ``@TIME_PERIOD`` / ``@OBS_VALUE``
pairs. Parsing is done with ``get_json_object`` and ``from_json`` on the JVM;
the root-array schema also accepts a single object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.functions.dates import sdmx_period
from macrocast.sources.quotes import verdict

SERIES_SCHEMA = "array<struct<Obs: array<struct<`@TIME_PERIOD`: string, `@OBS_VALUE`: string>>>>"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``_series`` (parsed Series array, null when the body is invalid or has none) and ``n_obs``."""
    # Readers of JSON text stop after the first object; as an array of one, a body with more text after it is invalid.
    alone = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    series_text = F.when(alone, F.get_json_object("body", "$.CompactData.DataSet.Series"))
    parsed = F.from_json(series_text, SERIES_SCHEMA)
    n_obs = F.aggregate(
        parsed,
        F.lit(0).cast("bigint"),
        lambda acc, s: acc
        + F.coalesce(F.size(F.filter(s["Obs"], lambda o: o["@OBS_VALUE"].isNotNull())), F.lit(0)).cast("bigint"),
    )
    return payloads.select("*", parsed.alias("_series")).withColumn("n_obs", F.when(F.col("_series").isNotNull(), n_obs))


def payload_verdicts(payloads: DataFrame, min_rows: int = 12) -> DataFrame:
    """Per payload: usable observation count (null when unparsable or without Series) and a verdict."""
    p = parse_payloads(payloads)
    return p.select(
        "payload_id",
        "entity_code",
        "indicator_id",
        F.col("n_obs").alias("n_rows"),
        verdict(F.col("n_obs"), min_rows).alias("verdict"),
        F.when(F.col("_series").isNull(), "body is not valid JSON or has no CompactData.DataSet.Series")
        .when(F.col("n_obs") == 0, "no observation carries a value")
        .when(F.col("n_obs") < min_rows, F.concat(F.lit("only "), F.col("n_obs").cast("string"), F.lit(" observations")))
        .alias("reason"),
    )


def sdmx_history_verdicts(payloads: DataFrame, min_rows: int = 12) -> DataFrame:
    v = payload_verdicts(payloads, min_rows)
    return v.select(
        F.lit("sdmx").alias("source"), F.col("payload_id").cast("string").alias("source_key"), "n_rows", "verdict"
    )


def ingest_sdmx_series(payloads: DataFrame, catalog: DataFrame, min_rows: int = 12) -> DataFrame:
    """Observations of the latest usable payload per (entity_code, indicator_id).

    A period repeated inside a payload keeps its last occurrence in document
    order; the series name is the catalog code whose ``source_ref`` is the
    indicator, else the indicator id.
    """
    p = parse_payloads(payloads).where(F.col("n_obs") >= min_rows)
    latest = p.groupBy("entity_code", "indicator_id").agg(
        F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id")
    )
    chosen = p.join(latest, ["entity_code", "indicator_id", "payload_id"], "left_semi")
    obs = (
        chosen.select("payload_id", "entity_code", "indicator_id", "frequency", F.posexplode("_series").alias("s_pos", "s"))
        .select("*", F.posexplode_outer("s.Obs").alias("o_pos", "o"))
        .where(F.col("o").isNotNull() & F.col("o")["@OBS_VALUE"].isNotNull())
        .select(
            "payload_id",
            "entity_code",
            "indicator_id",
            "frequency",
            "s_pos",
            "o_pos",
            sdmx_period(F.col("o")["@TIME_PERIOD"]).alias("period"),
            F.col("o")["@OBS_VALUE"].try_cast("double").alias("value"),
        )
    )
    last = obs.groupBy("payload_id", "entity_code", "indicator_id", "frequency", "period").agg(
        F.max_by("value", F.struct("s_pos", "o_pos")).alias("value")
    )
    names = catalog.where(F.col("source_ref").isNotNull()).select(
        F.col("source_ref").alias("indicator_id"), F.col("series_code").alias("_series")
    )
    return last.join(names, "indicator_id", "left").select(
        "entity_code",
        "indicator_id",
        F.coalesce("_series", "indicator_id").alias("series"),
        "frequency",
        "period",
        "value",
        "payload_id",
    )
