"""Passages of test items in training documents, found with a positional inverted index.

The rarest word of every window of an item is looked up in an index of postings (term, document, position). Only
these rare terms are indexed, and each posting carries the words on both sides of it, so the offset-adjusted
postings of a window's other terms are intersected in place. Everything is DataFrame operations: texts never leave
their rows, and what is shuffled grows with the occurrences of rare test terms.

Words are runs of letters and digits in lower case (A to Z only); other ASCII signs separate them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrocast.config import materialize

# Words in a row that count as a leaked passage; a shorter item counts as a whole.
WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Terms looked up in one pass over the documents: so many are sent to every executor.
TERMS_PER_PASS = 1_000_000


def words(text: str | Column) -> Column:
    """Words of a text; an empty string stands at either end where the text begins or ends with a separator."""
    return F.split(F.translate(text, UPPER, LOWER), SEPARATORS)


def count_words(found: Column) -> Column:
    """Number of words in an array from :func:`words`; 0 for null."""
    edges = F.when(found[0] == "", 1).otherwise(0)
    edges += F.when((F.size(found) > 1) & (F.element_at(found, -1) == ""), 1).otherwise(0)
    return F.coalesce(F.size(found) - edges, F.lit(0)).cast("bigint")


def _located(docs: DataFrame, terms: DataFrame, *columns: Column) -> DataFrame:
    """Occurrences of ``terms`` in ``docs`` (key, words): the term and the given columns of each."""
    passes = -(-terms.count() // TERMS_PER_PASS)
    found = None
    for i in range(max(passes, 1)):
        part = terms if passes <= 1 else terms.filter(F.pmod(F.xxhash64("term"), F.lit(passes)) == i)
        rows = docs.select("key", "words", F.posexplode("words").alias("at", "term"))
        rows = rows.join(F.broadcast(part), "term", "left_semi").select("term", *columns)
        found = rows if found is None else found.unionAll(rows)
    return found


def _run(left: Column, right: Column) -> Column:
    """How many leading elements of two arrays agree."""
    differs = F.array_position(F.zip_with(left, right, lambda a, b: ~a.eqNullSafe(b)), True)
    return F.when(differs > 0, differs - 1).otherwise(F.size(left)).cast("int")


def anchors(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The rarest word of each window of each item: item, position, term, item words on both sides, item length."""
    placed = items.select("item", "words", F.posexplode("words").alias("at", "term"))
    terms = materialize(placed.select("term").distinct(), "test-terms")
    # Counted over all documents; a term that none has can't lead to a match, but is the best anchor to rule one out.
    counted = _located(docs, terms).groupBy("term").count()
    rated = placed.join(terms.join(counted, "term", "left"), "term").select(
        "item", "words", F.struct(F.coalesce("count", F.lit(0)).alias("n"), "at", "term").alias("word")
    )
    rated = rated.groupBy("item", "words").agg(F.sort_array(F.collect_list(F.struct("word.at", "word"))).alias("list"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("list") - window + 1, F.lit(1)))
    rarest = F.transform(starts, lambda i: F.array_min(F.transform(F.slice("list", i, window), lambda x: x.word)))
    rows = rated.select("item", "words", F.explode(F.array_distinct(rarest)).alias("word")).filter("word.n > 0")
    return rows.select("item", "word.term", "word.at", *_sides(F.col("word.at"), window), F.size("words").alias("size"))


def _sides(at: Column, window: int) -> list[Column]:
    """The words before a position, nearest first, and those after it, up to a window's reach."""
    reach = F.least(at, F.lit(window - 1))
    return [
        F.reverse(F.slice("words", at - reach + 1, reach)).alias("before"),
        F.slice("words", at + 2, F.lit(window - 1)).alias("after"),
    ]


def matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, near: int | None = None,
    key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Every place where a document holds ``window`` consecutive words of an item: key, item, first, last, phrase.

    ``first`` and ``last`` are word positions in the document; overlapping rows belong to one passage. An item of
    fewer words must occur whole. With ``near``, places also count (``phrase`` false) where at least so many
    different words of the item's window stand around its rarest word, in any order. Null texts have no words;
    rows with the same key count as one document.
    """
    items = benchmark.select(F.col(item_key).alias("item"), F.filter(words(item_text), lambda w: w != "").alias("words"))
    items = items.filter(F.size("words") > 0).distinct()
    docs = docs.select(F.col(key).alias("key"), words(text).alias("words"))
    rare = materialize(anchors(docs, items, window), "test-anchors")
    postings = _located(docs, rare.select("term").distinct(), F.col("key"), F.col("at"), *_sides(F.col("at"), window))
    rare = rare.select(*(F.col(name).alias(f"item_{name}") for name in rare.columns))
    met = postings.join(rare, F.col("term") == F.col("item_term"))
    met = met.withColumn("left", _run(F.col("item_before"), F.col("before")))
    met = met.withColumn("right", _run(F.col("item_after"), F.col("after")))
    met = met.withColumn("phrase", F.col("left") + F.col("right") + 1 >= F.least(F.lit(window), "item_size"))
    keep = F.col("phrase")
    if near:
        around = F.concat("before", F.array("term"), "after")
        wanted = F.concat("item_before", F.array("item_term"), "item_after")
        keep |= F.size(F.array_intersect(around, wanted)) >= near
    first, last = (F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right")).alias("last")
    return met.filter(keep).select("key", F.col("item_item").alias("item"), first, last, "phrase")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, key: str = "doc_id") -> DataFrame:
    """For each row of ``docs``: its key, n_words, n_hit (words inside leaked passages) and the leaked items."""
    found = matches(docs, benchmark, window, key=key)
    # Positions of one document only: no more than it has words for each item.
    inside = F.flatten(F.collect_set(F.sequence("first", "last")))
    found = found.groupBy("key").agg(F.size(F.array_distinct(inside)).alias("n_hit"), F.collect_set("item").alias("items"))
    counted = docs.select(F.col(key).alias("_key"), count_words(words("text")).alias("n_words"))
    joined = counted.join(found, F.col("_key").eqNullSafe(F.col("key")), "left")
    hit = F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit")
    return joined.select(F.col("_key").alias(key), "n_words", hit, F.coalesce("items", F.array()).alias("items"))
