"""Market quote feed: de-duplication, monthly closes, history checks.

The feed repeats deliveries (same ``quote_id``) and corrects quotes (same
ticker and ``ts``, larger ``quote_id``). One ticker may carry a large share of
all rows, so every step is a grouped aggregation with partial aggregation; no
window ever sorts a ticker's raw history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrocast.functions.dates import month_end, period_of
from macrocast.operators.resample import fill_month_span

QUOTE_COLUMNS = ["quote_id", "ticker", "ts", "close", "volume", "venue", "received_at"]


def dedupe_quotes(quotes: DataFrame, start: str | None = None) -> DataFrame:
    """One row per (ticker, ts): the delivery with the largest ``quote_id``, all columns as delivered."""
    q = quotes.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    if start is not None:
        q = q.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    payload = F.struct(*[F.col(c) for c in QUOTE_COLUMNS])
    return (
        q.groupBy("ticker", "ts")
        .agg(F.max_by(payload, F.col("quote_id")).alias("q"))
        .select(*[F.col(f"q.{c}").alias(c) for c in QUOTE_COLUMNS])
    )


def current_closes(quotes: DataFrame, start: str | None = None) -> DataFrame:
    """``(ticker, ts, close)`` of the delivery with the largest ``quote_id`` per (ticker, ts).

    Same rule as :func:`dedupe_quotes` but carrying only the close, so the
    aggregation keeps fixed-width buffers (hash aggregation) and the scan
    reads four columns.
    """
    q = quotes.select("ticker", F.col("ts").cast("timestamp_ntz").alias("ts"), "close", "quote_id")
    if start is not None:
        q = q.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    return q.groupBy("ticker", "ts").agg(F.max_by("close", F.col("quote_id")).alias("close"))


def monthly_closes(closes: DataFrame) -> DataFrame:
    """Per ticker and month: close of the latest-``ts`` quote with a non-null close; every month of the span."""
    monthly = (
        closes.withColumn("period", period_of("ts"))
        .groupBy("ticker", "period")
        .agg(F.max_by("close", F.when(F.col("close").isNotNull(), F.col("ts"))).alias("close"))
    )
    return fill_month_span(monthly, ["ticker"], ["close"])


def month_counts(quotes: DataFrame) -> DataFrame:
    """Months from each ticker's first to its last quoted month (empty months included)."""
    return (
        quotes.groupBy("ticker")
        .agg(F.min(period_of("ts")).alias("_lo"), F.max(period_of("ts")).alias("_hi"))
        .select("ticker", (F.months_between("_hi", "_lo").cast("bigint") + 1).alias("n_months"))
    )


def ingest_quote_series(quotes: DataFrame, instruments: DataFrame, start: str | None = None,
                        min_months: int = 12) -> tuple[DataFrame, DataFrame]:
    """Month-end close series per ticker, named by the instrument's series code.

    Returns ``(series, rejected)``: ``series`` has ``ticker, entity_code,
    series, period, month_end, close``; ``rejected`` lists tickers with fewer
    than ``min_months`` monthly rows and their count. Unmapped tickers keep
    their own name and a null market. The instrument join is left to AQE, which
    broadcasts the dimension table only when its measured size allows.
    """
    monthly = monthly_closes(current_closes(quotes, start)).withColumn(
        "n_months", F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    )
    inst = instruments.select("ticker", "entity_code", F.col("series_code").alias("_series"))
    kept = (
        monthly.where(F.col("n_months") >= min_months)
        .join(inst, "ticker", "left")
        .select(
            "ticker",
            "entity_code",
            F.coalesce("_series", "ticker").alias("series"),
            "period",
            month_end("period").alias("month_end"),
            "close",
        )
    )
    rejected = monthly.where(F.col("n_months") < min_months).select("ticker", F.col("n_months").cast("bigint")).distinct()
    return kept, rejected


def quote_history_verdicts(quotes: DataFrame, min_rows: int = 12) -> DataFrame:
    """History check per quoted ticker: months in its span and a verdict."""
    return month_counts(quotes).select(
        F.lit("quote").alias("source"),
        F.col("ticker").alias("source_key"),
        F.col("n_months").alias("n_rows"),
        verdict(F.col("n_months"), min_rows).alias("verdict"),
    )


def verdict(n_rows, min_rows: int = 12):
    return (
        F.when(n_rows.isNull(), "invalid")
        .when(n_rows == 0, "empty")
        .when(n_rows < min_rows, "short")
        .otherwise("ok")
    )


def quote_status(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Validation status of each distinct quote: null_close, bad_close, unknown_ticker or ok."""
    known = instruments.select("ticker").distinct().withColumn("_known", F.lit(True))
    return (
        quotes.join(known, "ticker", "left")
        .select(
            "quote_id",
            "ticker",
            F.col("ts").cast("timestamp_ntz").alias("ts"),
            "close",
            F.when(F.col("close").isNull(), "null_close")
            .when(F.col("close") <= 0, "bad_close")
            .when(F.col("_known").isNull(), "unknown_ticker")
            .otherwise("ok")
            .alias("status"),
        )
    )


# DuckDB reference SQL for the quote feed.
DEDUPE_QUOTES_SQL = """
SELECT quote_id, ticker, CAST(ts AS TIMESTAMP) AS ts, close, volume, venue, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY quote_id DESC) AS rk FROM quotes) WHERE rk = 1
"""

INGEST_QUOTE_SERIES_SQL = f"""
WITH d AS ({DEDUPE_QUOTES_SQL}),
m AS (SELECT ticker, CAST(date_trunc('month', ts) AS DATE) AS period,
             arg_max(close, CASE WHEN close IS NOT NULL THEN ts END) AS close FROM d GROUP BY ALL),
s AS (SELECT ticker, CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
      FROM m GROUP BY ticker),
f AS (SELECT s.ticker, s.period, m.close, count(*) OVER (PARTITION BY s.ticker) AS n
      FROM s LEFT JOIN m USING (ticker, period))
SELECT f.ticker, i.entity_code, coalesce(i.series_code, f.ticker) AS series, f.period,
       CAST(last_day(f.period) AS DATE) AS month_end, f.close
FROM f LEFT JOIN instruments i USING (ticker) WHERE f.n >= 12
"""

QUOTE_HISTORY_SQL = """
SELECT 'quote' AS source, ticker AS source_key, n_rows,
       CASE WHEN n_rows = 0 THEN 'empty' WHEN n_rows < 12 THEN 'short' ELSE 'ok' END AS verdict
FROM (SELECT ticker, CAST(datediff('month', min(date_trunc('month', ts)), max(date_trunc('month', ts))) + 1 AS BIGINT) AS n_rows
      FROM quotes GROUP BY ticker)
"""
