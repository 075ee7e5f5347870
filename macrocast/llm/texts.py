"""Helpers that the text operators share: bounded Arrow batches, vocabulary files and sized joins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrocast.config import materialize, ship_package

# A batch of texts that goes to a Python worker holds at most this much, however long the texts are.
BATCH_BYTES = "4m"

# A table is sent whole to every executor only when it has been counted and holds no more rows than this.
BROADCAST_ROWS = 200_000


def prepare(spark: SparkSession) -> SparkSession:
    """Ship the package to the Python workers and bound the batches they get."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def vocabulary(spark: SparkSession, path: str | None, name: str):
    """Broadcast the text of a tokenizer file (a few MB, fixed) so that workers need no local copy.

    ``path`` is the file itself or the folder that holds ``name``; without it the folder is TOKENIZER_DIR.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    file = os.path.join(path, name) if os.path.isdir(path) else path
    with open(file, encoding="utf-8") as source:
        return spark.sparkContext.broadcast(source.read())


def sized(df: DataFrame, name: str) -> DataFrame:
    """Store a table that is expected to be small and mark it for broadcast if its row count allows.

    A larger table joins by shuffle instead; the result is the same.
    """
    stored = materialize(df, name)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored
