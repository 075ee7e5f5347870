"""What was known when: the observation store as it stood at each month end.

An observation has two times, its stamp and its publication. Every published row counts for its stamp from its month of
publication until a better revision comes. A month end shows the latest stamp whose counting row has a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrocast.config import CORE_SERIES
from macrocast.functions.dates import period_of
from macrocast.sources.observations import OBS_KEY, nan_to_null


def utc_month(at: str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int")), "month")


def known_spans(observations: DataFrame) -> DataFrame:
    """Months during which each row counted for its stamp: (key, revision, value, from, until); ``until`` may be open.

    Rows published in the same month are first reduced to the best one, so repeated deliveries cost nothing later.
    """
    row = F.struct("revision", "published_at", "obs_id", nan_to_null("value").alias("value"))
    best = observations.withColumn("stamp", F.col("stamp").cast("timestamp_ntz")).groupBy(*OBS_KEY, utc_month("published_at").alias("from"))
    best = best.agg(F.max(row).alias("row"))
    by_publication = Window.partitionBy(*OBS_KEY).orderBy("from")
    counting = best.withColumn("row", F.max("row").over(by_publication)).withColumn("until", F.lead("from").over(by_publication))
    return counting.select(*OBS_KEY, "row.revision", "row.value", "from", "until")


def point_in_time_panel(observations: DataFrame, series: list[str] = CORE_SERIES) -> DataFrame:
    """Latest known value of every series at every month end: (entity_code, as_of, series_code, value, stamp, revision, age_months).

    A market's months run from its earliest to its latest stamp. A span ends early once a later stamp has a value for good,
    so each month end meets only the few stamps that could be its latest.
    """
    months = observations.groupBy("entity_code").agg(F.min(period_of("stamp")).alias("first"), F.max(period_of("stamp")).alias("last"))
    spans = known_spans(observations.where(F.col("series_code").isin(series))).where("value is not null")
    later = Window.partitionBy("entity_code", "series_code").orderBy(F.desc("stamp")).rowsBetween(Window.unboundedPreceding, -1)
    outdated = F.min(F.when(F.col("until").isNull(), F.col("from"))).over(later)
    spans = spans.withColumn("until", F.least("until", outdated)).join(months, "entity_code")
    first = F.greatest("from", "first")
    last = F.least(F.coalesce(F.add_months("until", -1), "last"), "last")
    shown = spans.withColumn("first", first).withColumn("last", last).where("first <= last")
    shown = shown.withColumn("as_of", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
    latest = F.max_by(F.struct("value", "stamp", "revision"), F.col("stamp")).alias("r")
    return shown.groupBy("entity_code", "as_of", "series_code").agg(latest).select(
        "entity_code", "as_of", "series_code", "r.value", "r.stamp", "r.revision",
        F.months_between("as_of", period_of("r.stamp")).cast("int").alias("age_months"),
    )


# DuckDB reference SQL: every month end looks at all rows published by then.
POINT_IN_TIME_PANEL_SQL = """
WITH months AS (
  SELECT entity_code, CAST(unnest(generate_series(date_trunc('month', min(stamp)), date_trunc('month', max(stamp)), INTERVAL 1 MONTH)) AS DATE) AS as_of
  FROM observations GROUP BY entity_code),
known AS (
  SELECT o.entity_code, as_of, series_code, CAST(stamp AS TIMESTAMP) AS stamp, revision, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM months m JOIN observations o
    ON o.entity_code = m.entity_code AND epoch(published_at) < epoch(CAST(as_of + INTERVAL 1 MONTH AS TIMESTAMP))
  QUALIFY row_number() OVER (PARTITION BY o.entity_code, as_of, series_code, stamp
                             ORDER BY revision DESC, published_at DESC, obs_id DESC) = 1)
SELECT entity_code, as_of, series_code, value, stamp, revision,
       CAST(datediff('month', CAST(stamp AS DATE), as_of) AS INT) AS age_months
FROM known WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity_code, as_of, series_code ORDER BY stamp DESC) = 1
"""
