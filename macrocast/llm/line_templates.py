"""Boilerplate lines that recur across documents, also where fields in them vary.

Lines go down a tree of fixed depth: by their number of words, then by their leading words. A leaf can hold several
families of lines, so the most frequent line of the leaf and of each further word in its place are templates. Lines that
largely agree with one share it, whatever their variable fields hold; numbers always count as variable. This is repeated
on the remaining lines until no new template recurs. A template that recurs in several different texts is boilerplate: it
stays in the first document that has it and is dropped from the others. Everything is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrocast.config import materialize
from macrocast.llm.texts import sized

# Leading words that choose the leaf, besides the number of words.
LEADING = 3
# Share of words in which a line must agree with a template to share it.
AGREEMENT = 0.7
# Share of words that hold letters and no digits, below which a line is data, such as a table row, and never boilerplate.
FIXED = 0.5
# A template is boilerplate from so many different texts on.
MIN_TEXTS = 3
# Two documents that share so much of their joint text, boilerplate of others aside, are copies. A copy keeps what it
# shares, so that near-duplicate removal can still tell it from a text of its own.
COPY_SHARE = 0.8
# Orders in which equally frequent lines are picked, so that one odd line can't hide a family from all of them.
ORDERS = 4


def _masked(line: Column) -> Column:
    return F.regexp_replace(line, "[0-9]+", "0")


def _placed(lines: DataFrame, words: DataFrame) -> DataFrame:
    """The lines that share a recurring template, each with the one that most texts have: (line, template).

    ``words`` holds the hashed words of each line. Everything else carries the lines' hashes only.
    """
    kinds = lines.groupBy("line").agg(F.count("*").alias("count"))
    places = words.join(kinds, "line").select("leaf", "line", "count", F.posexplode("words").alias("place", "word"))
    # The leading words are the same in the whole leaf, so the first stands for all of them.
    places = places.filter((F.col("place") == 0) | (F.col("place") >= LEADING))
    pick = F.struct("count", F.xxhash64(F.col("place") % ORDERS, "line"))
    places = places.select("line", "count", F.xxhash64("leaf", "place", "word").alias("branch"), pick.alias("pick"))
    common = places.groupBy("branch").agg(F.max_by("line", "pick").alias("common"), F.sum("count").alias("n"))
    common = common.filter(F.col("n") >= MIN_TEXTS).drop("n")
    near = places.join(common, "branch").select("line", "common").distinct()
    own, other = words.select("line", "words"), words.select(F.col("line").alias("common"), F.col("words").alias("others"))
    agree = F.size(F.filter(F.zip_with("words", "others", lambda a, b: a == b), lambda same: same))
    near = near.join(own, "line").join(other, "common").filter(agree >= AGREEMENT * F.size("words"))
    exact = kinds.filter(F.col("count") >= MIN_TEXTS).select("line", F.col("line").alias("template"))
    near = materialize(near.select("line", F.col("common").alias("template")).unionAll(exact).distinct(), "line-near")

    texts = lines.join(near, "line").select("template", "text").distinct().groupBy("template").count()
    recurring = sized(texts.filter(F.col("count") >= MIN_TEXTS), "line-counts")
    best = F.max_by("template", F.struct("count", "template")).alias("template")
    return near.join(recurring, "template").groupBy("line").agg(best)


def boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Numbers (from 0) of the lines to drop from each document: (key, numbers)."""
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text"), F.posexplode(F.split(text, "\n")))
    lines = texts.select("key", "text", F.col("pos").alias("number"), _masked(F.col("col")).alias("line"), (F.length("col") + 1).alias("size"))
    leaf = F.xxhash64(F.size(F.split("line", " ")), F.substring_index("line", " ", LEADING))
    lines = lines.withColumn("leaf", leaf)

    # Most leaves hold one text's line; only lines of leaves that several texts reach are looked at word by word.
    shared = lines.groupBy("leaf", "text").agg(F.lit(1).alias("one")).groupBy("leaf").count()
    shared = sized(shared.filter(F.col("count") >= MIN_TEXTS).select("leaf"), "line-leaves")
    words = F.split("line", " ")
    fixed = F.size(F.filter(words, lambda word: word.rlike(r"^[^0-9]*\p{L}[^0-9]*$")))
    lines = lines.join(shared, "leaf").filter(fixed >= FIXED * F.size(words))
    hashed = F.transform(words, lambda word: F.hash(word)).alias("words")
    lines = materialize(lines.select("key", "text", "number", "size", "leaf", F.xxhash64("line").alias("line"), hashed), "line-shared")
    words = materialize(lines.groupBy("line").agg(F.first("leaf").alias("leaf"), F.first("words").alias("words")), "line-words")
    lines = lines.drop("words", "leaf")

    found, rest = [], lines
    while True:
        placed = materialize(_placed(rest, words), "line-places")
        if placed.isEmpty():
            break
        found.append(placed)
        rest = materialize(rest.join(sized(placed.select("line"), "line-done"), "line", "left_anti"), "line-rest")
    if not found:
        return lines.select("key", F.array("number").alias("numbers")).limit(0)
    lines = materialize(lines.join(sized(reduce(DataFrame.unionAll, found), "line-templates"), "line"), "line-recurring")
    first = sized(lines.groupBy("template").agg(F.min("key").alias("first")), "line-first")
    again = lines.join(first, "template").filter(~F.col("key").eqNullSafe(F.col("first")))
    again = materialize(again.select("key", "first", "number", "size").distinct(), "line-again")
    copies = sized(_copies(again, docs.select(F.col(key).alias("key"), F.col(text).alias("text"))), "line-copies")
    return again.join(copies, ["key", "first"], "left_anti").groupBy("key").agg(F.collect_set("number").alias("numbers"))


def _copies(again: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents that are copies of the first document of their recurring lines: (key, first)."""
    gone = again.groupBy("key").agg(F.sum("size").alias("gone"))
    sizes = docs.groupBy("key").agg(F.max(F.length("text") + 1).alias("size")).join(gone, "key", "left")
    left = materialize(sizes.select("key", (F.col("size") - F.coalesce("gone", F.lit(0))).alias("left")), "line-left")
    shared = again.groupBy("key", "first").agg(F.sum("size").alias("shared"))
    both = shared.join(left, "key").join(left.toDF("first", "left_of_first"), "first")
    return both.filter(F.col("shared") >= COPY_SHARE * (F.col("left") + F.col("left_of_first"))).select("key", "first")


def drop_boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "dropped") -> DataFrame:
    """``docs`` without boilerplate lines, and the number of lines dropped in the column ``into``.

    Null and empty texts stay as they are. Rows that repeat a key are one document.
    """
    found = sized(boilerplate(docs, key, text), "line-boilerplate")
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(found, F.col("doc")[key].eqNullSafe(F.col("key")), "left")
    lines = F.split(F.col("doc")[text], "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("numbers", i)), "\n")
    dropping = F.col("numbers").isNotNull()
    whole = {c: F.col("doc")[c] for c in docs.columns}
    whole[text] = F.when(dropping, kept).otherwise(whole[text])
    columns = [column.alias(c) for c, column in whole.items()]
    return joined.select(*columns, F.when(dropping, F.size("numbers")).otherwise(0).cast("bigint").alias(into))
