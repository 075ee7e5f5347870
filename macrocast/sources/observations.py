"""The revised observation store: one current value per market, series and stamp.

Observations are restated (revisions) and re-delivered (new ``obs_id``, same
content). The current row of a key is the one with the highest revision, then
the latest ``published_at``, then the largest ``obs_id``. That rule is a
maximum, so merging is associative, commutative and idempotent: batches may be
applied in any order or repeated without changing the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OBS_KEY = ["entity_code", "series_code", "stamp"]
CURRENT_SCHEMA = (
    "entity_code string, series_code string, stamp timestamp_ntz, value double, revision int, "
    "published_at timestamp, obs_id bigint"
)


def nan_to_null(c: str):
    return F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c))


def current_observations(observations: DataFrame) -> DataFrame:
    """Reduce observation rows to the current row per (entity_code, series_code, stamp).

    One hash aggregation with map-side partial aggregation: a key with many
    revisions or copies never needs its rows in one place.
    """
    rank = F.struct("revision", "published_at", "obs_id")
    best = F.max_by(F.struct(nan_to_null("value").alias("value"), "revision", "published_at", "obs_id"), rank)
    return (
        observations.select(*OBS_KEY, "value", "revision", "published_at", "obs_id")
        .withColumn("stamp", F.col("stamp").cast("timestamp_ntz"))
        .groupBy(*OBS_KEY)
        .agg(best.alias("cur"))
        .select(*OBS_KEY, "cur.value", "cur.revision", "cur.published_at", "cur.obs_id")
    )


def upsert_current(spark: SparkSession, batch: DataFrame, table_root: str) -> DataFrame:
    """Merge a batch of observations into the current-value table at ``table_root`` and return the table.

    The batch is reduced to its newest row per key and appended; readers take the newest row of all batches. So a batch
    costs what it holds, however large the table is, and applying it again changes nothing.
    """
    current_observations(batch).write.mode("append").partitionBy("series_code").parquet(table_root)
    return read_current(spark, table_root)


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest row per key over all batches appended to ``table_root``."""
    return current_observations(spark.read.schema(CURRENT_SCHEMA).parquet(table_root))


def compact_current(spark: SparkSession, table_root: str, target: str) -> DataFrame:
    """Write the table as one batch to a new folder, which later batches can go on with; ``table_root`` stays as it is."""
    return upsert_current(spark, read_current(spark, table_root), target)


def series_coverage(current: DataFrame) -> DataFrame:
    """Row count, non-null count and stamp span per (entity_code, series_code)."""
    return current.groupBy("entity_code", "series_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("value").alias("n_values"),
        F.min("stamp").alias("first_stamp"),
        F.max("stamp").alias("last_stamp"),
    )


def to_period(observations: DataFrame) -> DataFrame:
    """Month of each observation stamp: first day, last day and ``yyyy-MM`` label."""
    from macrocast.functions.dates import month_end, month_label, period_of

    p = period_of("stamp")
    return observations.select("obs_id", p.alias("period"), month_end(p).alias("month_end"), month_label(p).alias("label"))


# DuckDB reference SQL over the raw tables (registered as views by name).
CURRENT_OBSERVATIONS_SQL = """
SELECT entity_code, series_code, stamp, value, revision, published_at, obs_id FROM (
  SELECT entity_code, series_code, CAST(stamp AS TIMESTAMP) AS stamp,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, revision, published_at, obs_id,
         row_number() OVER (PARTITION BY entity_code, series_code, stamp
                            ORDER BY revision DESC, published_at DESC, obs_id DESC) AS rk
  FROM observations) WHERE rk = 1
"""

SERIES_COVERAGE_SQL = f"""
SELECT entity_code, series_code, count(*) AS n_rows, count(value) AS n_values,
       min(stamp) AS first_stamp, max(stamp) AS last_stamp
FROM ({CURRENT_OBSERVATIONS_SQL}) GROUP BY entity_code, series_code
"""

TO_PERIOD_SQL = """
SELECT obs_id, CAST(date_trunc('month', stamp) AS DATE) AS period,
       CAST(last_day(stamp) AS DATE) AS month_end, strftime(stamp, '%Y-%m') AS label
FROM observations
"""
