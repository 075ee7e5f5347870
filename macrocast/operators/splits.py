"""Chronological train / test splits and time-ordered cross-validation folds.

Rows are numbered per entity in period order; nothing is random. Fold and
block numbers are computed arithmetically from the row number and the
entity's row count, so no further sort is needed once rows are numbered.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, keys: list[str], order: str = "period") -> DataFrame:
    """Add ``row_no`` (from 1, in ``order``) and ``n`` (rows of the key)."""
    w = Window.partitionBy(*keys).orderBy(order)
    wall = Window.partitionBy(*keys)
    return df.withColumn("row_no", F.row_number().over(w).cast("int")).withColumn(
        "n", F.count(F.lit(1)).over(wall).cast("int")
    )


def train_rows(n: str, test_share: float) -> Column:
    """``floor((1 - test_share) n)`` in decimals, so that 90 rows at share 0.3 give 63."""
    return F.floor(F.col(n) * F.lit(1 - Decimal(str(test_share)))).cast("int")


def chronological_split(df: DataFrame, keys: list[str], test_share: float = 0.2) -> DataFrame:
    """Label rows ``train`` (the first ``floor((1 - test_share) n)``) or ``test``.

    Keys for which either side would be empty are removed; see
    :func:`split_report` for the list.
    """
    numbered = number_rows(df, keys)
    return (
        numbered.withColumn("n_train", train_rows("n", test_share))
        .where((F.col("n_train") > 0) & (F.col("n_train") < F.col("n")))
        .withColumn("split", F.when(F.col("row_no") <= F.col("n_train"), "train").otherwise("test"))
        .drop("n_train")
    )


def split_report(df: DataFrame, keys: list[str], test_share: float = 0.2) -> DataFrame:
    """Keys whose train or test side would be empty, with their row counts."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
        .withColumn("n_train", train_rows("n", test_share))
        .withColumn("n_test", F.col("n") - F.col("n_train"))
        .where((F.col("n_train") == 0) | (F.col("n_test") == 0))
    )


def blocked_fold_column(row_no: str = "row_no", n: str = "n", k: int = 5):
    """Contiguous block (0 .. k-1) of a row; the first ``n mod k`` blocks are one row longer."""
    r, nn = F.col(row_no) - 1, F.col(n)
    q = F.floor(nn / k)
    rem = nn - q * k
    long_rows = rem * (q + 1)
    return (
        F.when(r < long_rows, F.floor(r / (q + 1)))
        .otherwise(rem + F.floor((r - long_rows) / F.greatest(q, F.lit(1))))
        .cast("int")
    )


def blocked_folds(train: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """Block number per train row; ``train`` must be numbered (see :func:`number_rows`)."""
    return train.select(*keys, "period", blocked_fold_column("row_no", "n", k).alias("fold"))


def expanding_folds(train: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """Expanding-window folds: fold ``i`` tests rows ``n-(k-i)t+1 .. n-(k-i-1)t`` and trains on all earlier rows.

    ``t = floor(n / (k + 1))``; keys with ``t = 0`` give no rows.
    """
    t = F.floor(F.col("n") / (k + 1))
    test_lo = F.col("n") - (F.lit(k) - F.col("fold")) * t + 1
    test_hi = F.col("n") - (F.lit(k) - F.col("fold") - 1) * t
    role = F.when(F.col("row_no") < test_lo, "train").when(F.col("row_no") <= test_hi, "test")
    return (
        train.where(F.floor(F.col("n") / (k + 1)) > 0)
        .select(*keys, "period", "row_no", "n", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
        .withColumn("role", role)
        .where(F.col("role").isNotNull())
        .select(*keys, F.col("fold").cast("int").alias("fold"), "period", "role")
    )


def expanding_block_column(row_no: str = "row_no", n: str = "n", k: int = 5):
    """Block id for expanding folds: 0 for the initial train segment, ``i + 1`` for the test block of fold ``i``.

    Fold ``i`` trains on blocks ``0 .. i`` and tests on block ``i + 1``.
    """
    t = F.floor(F.col(n) / (k + 1))
    first = F.col(n) - F.lit(k) * t
    return F.when(F.col(row_no) <= first, F.lit(0)).otherwise(
        F.floor((F.col(row_no) - first - 1) / t) + 1
    ).cast("int")
