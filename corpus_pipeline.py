"""Preparing a corpus for training: weak texts, boilerplate, copies and benchmark leaks go, then it is tokenised.

Every stage takes the documents that the one before kept and returns them in the same columns; the last adds token
ids. Stages are written to the shared checkpoint folder, so a lost executor costs no finished stage. Missing and empty
texts are too short to keep; other columns may be null. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrocast.config import finish, materialize
from macrocast.llm import bpe, decontamination, line_templates, near_duplicates, quality
from macrocast.llm.texts import sized
from macrocast.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike prose."""
    return quality.judged(docs, into="_quality").filter("_quality.kept").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur across documents from all but the first; ``n_chars`` follows the text."""
    found = line_templates.drop_boilerplate(docs, into="_dropped")
    length = F.when(F.col("_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint")
    return found.withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(docs).filter("doc_id != component_id")
    return docs.join(sized(groups.select("doc_id"), "duplicates"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaked = decontamination.matches(docs, read_table(spark, data_dir, "benchmark"))
    leaked = sized(leaked.select(F.col("key").alias("doc_id")).distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text and whether decoding them gives the text back, as ``ids`` and ``round_trip``.

    Columns that already have these names are replaced. The ids are stored before they are decoded, so that a task runs
    one Python worker at a time: each keeps a vocabulary and a table of pieces in memory.
    """
    encoded = materialize(docs.withColumn("ids", bpe.encode_texts(docs)), "token-ids")
    same = bpe.decode_ids(encoded) == F.coalesce("text", F.lit(""))
    return encoded.withColumn("round_trip", same)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = finish(spark, partial(stage, spark, docs, data_dir), name.replace(" ", "-"))
    return docs
