"""Streaming upsert of the observation store into the current-value table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrocast.sources.observations import read_current, upsert_current

OBSERVATION_SCHEMA = (
    "obs_id bigint, entity_code string, series_code string, stamp timestamp_ntz, value double, "
    "revision int, published_at timestamp, source string"
)


def stream_current_observations(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge every new batch of landed observation files into the current-value table.

    The merge keeps, per (entity_code, series_code, stamp), the row with the
    highest revision, then the latest ``published_at``, then the largest
    ``obs_id``. That rule is idempotent and order-free, so a batch replayed
    after a failure (``foreachBatch`` is at-least-once) changes nothing, and a
    late arrival of an older revision never replaces a newer one. Runs until
    the available files are processed, then returns the table.
    """
    # The table exists from the start, also if no file has landed yet.
    upsert_current(spark, spark.createDataFrame([], OBSERVATION_SCHEMA), table_root)
    reader = spark.readStream.schema(OBSERVATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_current(batch.sparkSession, batch, table_root)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(spark, table_root)
