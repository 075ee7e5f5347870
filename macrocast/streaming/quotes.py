"""Streaming jobs over the quote feed: validation with quarantine, and month-end closes.

The feed repeats some deliveries; copies of a quote share their ``quote_id`` and arrival time. Every micro-batch
drops the quotes that earlier batches stored for the same span of arrival, so no quote is lost however late or out
of order files land. A batch writes to folders of its own number: after a stop it is written again, not twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrocast.config import materialize

QUOTE_SCHEMA = (
    "quote_id bigint, ticker string, ts timestamp_ntz, close double, volume bigint, venue string, "
    "received_at timestamp"
)
STORED_SCHEMA = (
    "quote_id bigint, ticker string, ts timestamp_ntz, close double, received_at timestamp, status string, batch bigint"
)
PARTIAL_SCHEMA = (
    "ticker string, period date, best struct<ts:timestamp_ntz,quote_id:bigint,close:double>, n_quotes bigint, "
    "n_late bigint, batch bigint"
)
CLOSE_SCHEMA = "ticker string, period date, close double, n_quotes bigint, batch bigint"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table with one folder for each batch; created empty when missing."""
    columns = spark.createDataFrame([], schema).drop("batch")
    columns.write.mode("ignore").parquet(f"{path}/batch=-1")
    return spark.read.schema(schema).parquet(path)


def _write(rows: DataFrame, path: str, batch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def _fresh(quotes: DataFrame, batch: int, *stored: DataFrame) -> DataFrame:
    """Distinct quotes of a batch that no other batch has stored."""
    first, last = quotes.agg(F.min("received_at"), F.max("received_at")).first()
    fresh = quotes.dropDuplicates(["quote_id"])
    for table in stored:
        before = table.where((F.col("batch") != batch) & F.col("received_at").between(F.lit(first), F.lit(last)))
        fresh = fresh.join(before.select("quote_id"), "quote_id", "left_anti")
    return materialize(fresh, "fresh-quotes")


def _run(spark: SparkSession, source_dir: str, checkpoint_dir: str, files: int | None, step: Callable) -> None:
    reader = spark.readStream.schema(QUOTE_SCHEMA)
    if files:
        reader = reader.option("maxFilesPerTrigger", files)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(step).trigger(availableNow=True)
    writer.option("checkpointLocation", checkpoint_dir).start().awaitTermination()


def stream_quote_quarantine(
    spark: SparkSession,
    source_dir: str,
    instruments: DataFrame,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Route each distinct quote to the clean table (status ok) or the quarantine table.

    Status is the first that applies of ``null_close``, ``bad_close`` (close <=
    0), ``unknown_ticker`` (exact ticker absent from ``instruments``), else
    ``ok``. Returns the union of both tables.
    """
    known = instruments.select("ticker").distinct().withColumn("_known", F.lit(True))
    status = (
        F.when(F.col("close").isNull(), "null_close")
        .when(F.col("close") <= 0, "bad_close")
        .when(F.col("_known").isNull(), "unknown_ticker")
        .otherwise("ok")
    )

    def tables() -> list[DataFrame]:
        return [_table(spark, path, STORED_SCHEMA) for path in (clean_dir, quarantine_dir)]

    def step(quotes: DataFrame, batch: int) -> None:
        columns = ["quote_id", "ticker", "ts", "close", "received_at"]
        fresh = _fresh(quotes.select(*columns), batch, *tables()).join(known, "ticker", "left")
        fresh = fresh.select(*columns, status.alias("status"))
        _write(fresh.where("status = 'ok'"), clean_dir, batch)
        _write(fresh.where("status != 'ok'"), quarantine_dir, batch)

    _run(spark, source_dir, checkpoint_dir, max_files_per_trigger, step)
    clean, quarantined = tables()
    return clean.unionByName(quarantined).select("quote_id", "ticker", "ts", "close", "status")


def _month_cutoff(period: F.Column) -> F.Column:
    """00:00 UTC on the 8th day of the month after ``period``: quotes received later are late."""
    days = F.datediff(F.date_add(F.add_months(period, 1), 7), F.lit("1970-01-01").cast("date"))
    return F.timestamp_seconds(days.cast("bigint") * 86400)


def _months(partials: DataFrame) -> DataFrame:
    """Close and counts of each ticker and month over all batches."""
    return partials.groupBy("ticker", "period").agg(
        F.max("best").alias("best"), F.sum("n_quotes").alias("n_quotes"), F.sum("n_late").alias("n_late")
    ).select("ticker", "period", F.col("best.close").alias("close"), "n_quotes", "n_late")


def stream_monthly_close(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    closes_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Month-end closes per ticker from the quote stream.

    A quote belongs to the month of its ``ts`` and is on time when received
    before 00:00 UTC on the 8th of the following month. ``work_dir`` keeps the
    ids of quotes seen and, for each batch, the best quote and the counts of
    every month it touches. A month goes to ``closes_dir`` once quotes from
    after its cutoff have arrived; late quotes go to ``late_dir``. Returns all
    months with any quote, open ones with what has arrived so far.
    """
    seen_dir, partial_dir = f"{work_dir}/seen", f"{work_dir}/partials"
    late_schema = STORED_SCHEMA.replace("status string", "period date")

    def step(quotes: DataFrame, batch: int) -> None:
        columns = ["quote_id", "ticker", "ts", "close", "received_at"]
        fresh = _fresh(quotes.select(*columns), batch, _table(spark, seen_dir, "quote_id bigint, received_at timestamp, batch bigint"))
        tagged = fresh.withColumn("period", F.trunc(F.col("ts").cast("date"), "month"))
        on_time = F.col("received_at") < _month_cutoff(F.col("period"))
        best = F.when(on_time & F.col("close").isNotNull(), F.struct("ts", "quote_id", "close"))
        partials = tagged.groupBy("ticker", "period").agg(
            F.max(best).alias("best"), F.count_if(on_time).alias("n_quotes"), F.count_if(~on_time).alias("n_late")
        )
        _table(spark, partial_dir, PARTIAL_SCHEMA)
        _write(partials, partial_dir, batch)
        _table(spark, late_dir, late_schema)
        _write(tagged.where(~on_time).select(*columns, "period"), late_dir, batch)
        newest = quotes.agg(F.max("received_at")).first()[0]
        emitted = _table(spark, closes_dir, CLOSE_SCHEMA).where(F.col("batch") != batch).select("ticker", "period")
        closed = _months(_table(spark, partial_dir, PARTIAL_SCHEMA)).where(_month_cutoff(F.col("period")) <= F.lit(newest))
        _write(closed.drop("n_late").join(emitted, ["ticker", "period"], "left_anti"), closes_dir, batch)
        _write(fresh.select("quote_id", "received_at"), seen_dir, batch)

    _run(spark, source_dir, checkpoint_dir, max_files_per_trigger, step)
    return _months(_table(spark, partial_dir, PARTIAL_SCHEMA))
