"""Landed CSV files, stored one text line per row, turned into dated series.

``landing/<entity>/<STEM>.csv`` files hold a ``DATE,<NAME>`` header and data
lines in one of several date layouts. A ``<STEM>_new`` file is a revised copy
meant to replace its base file, and ``transformed_data*`` files are derived
multi-column outputs that series readers skip. Non-monthly series are
resampled to the last non-null value of each month, dated at month end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrocast.config import materialize
from macrocast.functions.dates import parse_date
from macrocast.operators.resample import fill_month_span

PATH_PATTERN = r"^landing/([^/]+)/([^/]+)\.csv$"


def landed_lines(files: DataFrame) -> DataFrame:
    """Data lines with entity, series, parsed date and value; the ``_new`` revision wins per series.

    Columns: ``entity_code, series, stem, line_no, date, value``.
    """
    clean = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    lines = (
        files.dropDuplicates(["file_path", "line_no"])
        .select(
            "file_path",
            "line_no",
            F.regexp_extract("file_path", PATH_PATTERN, 1).alias("entity_code"),
            F.regexp_extract("file_path", PATH_PATTERN, 2).alias("stem"),
            clean.alias("text"),
        )
        .where((F.col("stem") != "") & ~F.col("stem").startswith("transformed_data") & (F.col("text") != ""))
    )
    header = lines.groupBy("file_path").agg(F.min("line_no").alias("_header_no"))
    data = lines.join(header, "file_path").where(F.col("line_no") > F.col("_header_no"))
    is_new = F.col("stem").endswith("_new")
    data = data.withColumn("series", F.when(is_new, F.expr("left(stem, length(stem) - 4)")).otherwise(F.col("stem")))
    data = data.withColumn("_is_new", is_new.cast("int"))
    prefer = data.groupBy("entity_code", "series").agg(F.max("_is_new").alias("_is_new"))
    data = data.join(prefer, ["entity_code", "series", "_is_new"], "left_semi")
    date_text = F.trim(F.substring_index("text", ",", 1))
    value_text = F.trim(F.regexp_extract("text", r"^[^,]*,(.*)$", 1))
    return data.select(
        "entity_code",
        "series",
        "stem",
        "line_no",
        parse_date(date_text).alias("date"),
        F.when(value_text.isin("", "."), F.lit(None).cast("double"))
        .otherwise(value_text.try_cast("double"))
        .alias("value"),
    )


def detect_monthly(lines: DataFrame) -> DataFrame:
    """Per (entity_code, series): data lines, first date, first gap in days and the monthly verdict.

    The two earliest dates come from two small aggregations joined on the
    series key, never from sorting a whole file in one task.
    """
    keys = ["entity_code", "series"]
    dated = lines.where(F.col("date").isNotNull())
    first = dated.groupBy(*keys).agg(F.min("date").alias("first_date"))
    second = (
        dated.join(first, keys)
        .groupBy(*keys)
        .agg(
            F.count_if(F.col("date") == F.col("first_date")).alias("_n_first"),
            F.min(F.when(F.col("date") > F.col("first_date"), F.col("date"))).alias("_second"),
        )
    )
    n_rows = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    gap = (
        F.when(F.col("_n_first") >= 2, F.lit(0))
        .when(F.col("_second").isNotNull(), F.datediff("_second", "first_date"))
        .cast("int")
    )
    return (
        n_rows.join(first, keys, "left")
        .join(second, keys, "left")
        .select(*keys, F.col("n_rows").cast("bigint"), "first_date", gap.alias("first_gap_days"))
        .withColumn("is_monthly", F.coalesce(F.col("first_gap_days").between(28, 31), F.lit(False)))
    )


def ingest_landed_series(files: DataFrame) -> DataFrame:
    """Dated series per market: monthly series pass through, others become month-end last values."""
    keys = ["entity_code", "series"]
    # The parsed lines feed four aggregations and two joins; write them once instead of re-parsing each time.
    lines = materialize(landed_lines(files), "landed-lines")
    verdicts = detect_monthly(lines).select(*keys, "is_monthly")
    tagged = lines.join(verdicts, keys)
    monthly = tagged.where(F.col("is_monthly")).select(*keys, "date", "value", F.lit(False).alias("resampled"))
    other = tagged.where(~F.col("is_monthly") & F.col("date").isNotNull()).withColumn("period", F.trunc("date", "month"))
    last = other.groupBy(*keys, "period").agg(
        F.max_by("value", F.when(F.col("value").isNotNull(), F.struct("date", "line_no"))).alias("value")
    )
    resampled = fill_month_span(last, keys, ["value"]).select(
        *keys, F.last_day("period").alias("date"), "value", F.lit(True).alias("resampled")
    )
    return monthly.unionByName(resampled)


# DuckDB reference SQL for landed files.
LANDED_LINES_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no,
         regexp_extract(file_path, '^landing/([^/]+)/([^/]+)\.csv$', 1) AS entity_code,
         regexp_extract(file_path, '^landing/([^/]+)/([^/]+)\.csv$', 2) AS stem,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS text
  FROM landed_files),
d AS (
  SELECT *, CASE WHEN stem LIKE '%\_new' ESCAPE '\' THEN left(stem, length(stem) - 4) ELSE stem END AS series,
         CAST(stem LIKE '%\_new' ESCAPE '\' AS INTEGER) AS is_new
  FROM l WHERE stem <> '' AND NOT starts_with(stem, 'transformed_data') AND text <> ''),
h AS (SELECT file_path, min(line_no) AS h FROM d GROUP BY file_path),
p AS (SELECT entity_code, series, max(is_new) AS is_new FROM d GROUP BY ALL)
SELECT d.entity_code, d.series, d.stem, d.line_no,
       coalesce(CAST(try_strptime(trim(split_part(text, ',', 1)), '%Y-%m-%d') AS DATE),
                CAST(try_strptime(trim(split_part(text, ',', 1)), '%m/%d/%Y') AS DATE),
                CAST(try_strptime(trim(split_part(text, ',', 1)), '%Y-%m') AS DATE)) AS date,
       CASE WHEN trim(regexp_extract(text, '^[^,]*,(.*)$', 1)) IN ('', '.') THEN NULL
            ELSE TRY_CAST(trim(regexp_extract(text, '^[^,]*,(.*)$', 1)) AS DOUBLE) END AS value
FROM d JOIN h USING (file_path) JOIN p USING (entity_code, series, is_new)
WHERE d.line_no > h.h
"""

DETECT_MONTHLY_SERIES_SQL = f"""
WITH x AS ({LANDED_LINES_SQL}),
r AS (SELECT entity_code, series, date, row_number() OVER (PARTITION BY entity_code, series ORDER BY date) AS rn
      FROM x WHERE date IS NOT NULL)
SELECT entity_code, series, count(*) AS n_rows, min(date) AS first_date,
       CAST(datediff('day', max(CASE WHEN rn = 1 THEN date END), max(CASE WHEN rn = 2 THEN date END)) AS INTEGER) AS first_gap_days,
       coalesce(datediff('day', max(CASE WHEN rn = 1 THEN date END), max(CASE WHEN rn = 2 THEN date END)) BETWEEN 28 AND 31, false) AS is_monthly
FROM x LEFT JOIN r USING (entity_code, series, date)
GROUP BY entity_code, series
"""

INGEST_LANDED_SERIES_SQL = f"""
WITH x AS ({LANDED_LINES_SQL}),
o AS (SELECT entity_code, series, date, row_number() OVER (PARTITION BY entity_code, series ORDER BY date) AS rn
      FROM x WHERE date IS NOT NULL),
v AS (SELECT entity_code, series,
             coalesce(datediff('day', max(CASE WHEN rn = 1 THEN date END), max(CASE WHEN rn = 2 THEN date END)) BETWEEN 28 AND 31, false) AS is_monthly
      FROM o GROUP BY ALL),
mo AS (SELECT entity_code, series, CAST(date_trunc('month', date) AS DATE) AS period,
              arg_max(value, CASE WHEN value IS NOT NULL THEN date + line_no * INTERVAL 1 MICROSECOND END) AS value
       FROM x JOIN v USING (entity_code, series) WHERE NOT is_monthly AND date IS NOT NULL GROUP BY ALL),
sp AS (SELECT entity_code, series, CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
       FROM mo GROUP BY entity_code, series)
SELECT entity_code, series, date, value, false AS resampled FROM x JOIN v USING (entity_code, series) WHERE is_monthly
UNION ALL
SELECT sp.entity_code, sp.series, CAST(last_day(sp.period) AS DATE) AS date, mo.value, true AS resampled
FROM sp LEFT JOIN mo USING (entity_code, series, period)
"""


def read_landed_dir(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/landing/<entity>/<STEM>.csv`` files into ``(file_path, line_no, line)`` rows.

    Several tasks can share one large file: each numbers the lines of its own part, and the counts of the parts before it
    in the file are added. The path is made relative to ``root`` to match the landed-lines layout. The result feeds
    :func:`landed_lines` and :func:`ingest_landed_series`.
    """
    text = spark.read.text(os.path.join(root, "landing", "*", "*.csv"), lineSep="\n")
    part = ["file_path", "_start"]
    lines = text.select(
        F.regexp_extract("_metadata.file_path", r"(landing/[^/]+/[^/]+\.csv)$", 1).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    lines = materialize(lines, "landed-files")
    parts = lines.groupBy(*part).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select(*part, (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return lines.join(offsets, part).select("file_path", (F.col("_at") + F.col("_offset")).cast("int").alias("line_no"), "line")
