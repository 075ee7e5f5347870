"""Access to the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))
