"""Writers of derived tables: Parquet for intermediates, CSV and JSON lines for export.

Every writer replaces earlier output at its target (whole folder, or only the
partitions present in the new data when ``partition_by`` is given) and returns
the rows just written with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrocast.config import materialize


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the folder, or with ``partition_by`` only the keys that ``df`` holds; return the rows written."""
    if not partition_by:
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    rows = materialize(df, "partitioned")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    return rows


def write_csv(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """CSV with a header; dates as ISO text, nulls as empty fields, doubles in round-trip form."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", date_format)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
    return read_csv(df.sparkSession, path, df.schema, date_format)


def read_csv(spark: SparkSession, path: str, schema, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read header CSV files with an explicit schema; malformed lines fail the job."""
    return (
        spark.read.option("header", True)
        .option("dateFormat", date_format)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """One JSON object per line; null fields are written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
