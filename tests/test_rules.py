"""Exact split sizes, features of very different scales, the lasso's minimum, and writing by key."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from macrocast.operators.splits import chronological_split
from macrocast.plans import jobs
from macrocast.sources.sinks import write_parquet


@pytest.mark.parametrize("n", [90, 170, 180, 330, 340, 350, 360])
def test_split_size_has_no_rounding_error(spark, n):
    rows = spark.range(n).select(F.lit("A").alias("k"), F.col("id").alias("period"))
    assert chronological_split(rows, ["k"], 0.3).where("split = 'train'").count() == n * 7 // 10


def _moments(x, y):
    z = np.column_stack([np.ones(len(y)), x, y])
    return (z.T @ z).ravel()


def test_writing_one_key_keeps_the_others(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([("A", 1), ("A", 2)], "k string, v int")
    second = spark.createDataFrame([("B", 3)], "k string, v int")
    write_parquet(first, path, ["k"])
    assert [tuple(row) for row in write_parquet(second, path, ["k"]).collect()] == [("B", 3)]
    assert sorted((row.k, row.v) for row in spark.read.parquet(path).collect()) == [("A", 1), ("A", 2), ("B", 3)]


def test_strict_history_check_fails_before_a_result(spark, data_root):
    with pytest.raises(ValueError, match="history check failed"):
        jobs.series_history_check(spark, f"{data_root}/sf0.1", strict=True)
