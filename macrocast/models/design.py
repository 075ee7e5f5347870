"""Design tables: feature rows with a chronological role, a target and a feature list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.operators.splits import chronological_split, train_rows

KEYS = ["entity_code"]


@dataclass(frozen=True)
class Design:
    """Rows ``(entity_code, period, split, row_no, n, n_train, <features>, <target>)`` and the names involved."""

    rows: DataFrame
    features: list[str]
    target: str


def feature_names(table: DataFrame, target: str, exclude: tuple[str, ...] = ()) -> list[str]:
    """All non-key columns except the target (and any excluded), in table order."""
    skip = {"entity_code", "period", target, *exclude}
    return [c for c in table.columns if c not in skip]


def make_design(table: DataFrame, target: str, test_share: float = 0.2, exclude: tuple[str, ...] = ()) -> Design:
    """Label a feature table chronologically and cast every feature and the target to double."""
    feats = feature_names(table, target, exclude)
    labelled = chronological_split(table, KEYS, test_share)
    rows = labelled.select(
        *KEYS, "period", "split", "row_no", "n", train_rows("n", test_share).alias("n_train"),
        *[F.col(c).cast("double").alias(c) for c in feats],
        F.col(target).cast("double").alias(target),
    )
    return Design(rows, feats, target)
