"""How far the sources of a language differ in the words they use, and which words set a source apart.

Every kept term has a smoothed share in each source. Two sources differ by a chi-square-like sum over all kept terms,
also those that only one of them or neither uses. The terms with their counts by source form a frequent-pattern tree:
each term is a path of its sources, and terms with equal counts share the path. Every node is compared once with each
node above it, for all terms below it together. Terms that a source lacks need no comparison, as they all share one value.

All arithmetic is in whole numbers, so results don't depend on how the rows are dealt.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrocast.config import materialize
from macrocast.llm.texts import prepare, sized

# Shares are whole numbers of this fraction.
UNIT = 1_000_000_000
# A term counts if so many documents of its language have it.
MIN_DOCUMENTS = 3
# Words of a source that are listed as its own.
TOP_TERMS = 200
# A task sends its counts on when it holds so many.
HELD = 500_000

# What each byte of a text is in a term: letters in lower case, bytes of other scripts as they are, else a gap.
_TERM_BYTES = bytes(b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; a row without a term stands for the source."""

    def sent() -> pa.RecordBatch:
        rows = [(*at, None, 0, 0) for at in counts]
        rows += [(*at, term.decode(), n, docs[at][term]) for at, terms in counts.items() for term, n in terms.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _COUNTS)], schema=_COUNTS)

    counts: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.translate(_TERM_BYTES).split()
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > HELD:
            yield sent()
            counts.clear()
            docs.clear()
    if counts:
        yield sent()


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Kept terms of each language with their counts by source: (lang, term, total, sources).

    The row without a term lists every source of the language, also those without any term.
    """
    prepare(docs.sparkSession)
    read = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in (lang, source)), F.coalesce(text, F.lit("")).cast("binary"))
    parts = read.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    counts = parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    return terms.filter((F.col("docs") >= MIN_DOCUMENTS) | F.col("term").isNull()).drop("docs")


def _share(count: str, size: str) -> Column:
    """Smoothed share of a term with ``count`` occurrences; ``size`` is all occurrences plus the number of terms."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10)) * ({count} + 1)) div {size}")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div ({q})")


def _tree_pairs(order: dict[str, list[str]], sizes: dict[str, list[int]]):
    """Maps term rows to what shared terms add to the difference of each two sources: (lang, source, item, value)."""

    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def summed(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kinds, place = np.unique(codes, return_inverse=True)
        sums = np.zeros(len(kinds), np.int64)
        np.add.at(sums, place, values)
        return kinds, sums

    def corrections(lang: str, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        names, size = order[lang], sizes[lang]
        source, count = lists.flatten().flatten()
        row = pc.list_parent_indices(lists).to_numpy()
        source = pc.index_in(source, value_set=pa.array(names)).to_numpy()
        sort = np.lexsort((source, row))
        source, (kinds, kind) = source[sort].astype(np.int64), np.unique(count.to_numpy()[sort], return_inverse=True)
        starts = np.searchsorted(row[sort], np.arange(len(lists) + 1))
        lengths = np.diff(starts)
        absent = np.array([1 + UNIT // s for s in size], np.int64)

        # Nodes of one level after the other. A node is its parent, a source and a count; ``at`` is each term's node.
        at, levels, codes, values = np.zeros(len(lists), np.int64), [], [], []
        for depth in range(lengths.max(initial=0)):
            deep = np.flatnonzero(lengths > depth)
            entry = starts[deep] + depth
            key = np.stack([at[deep], source[entry], kind[entry]])
            (parent, own, amount), node, terms = np.unique(key, axis=1, return_inverse=True, return_counts=True)
            at[deep] = node.ravel()
            used, place = np.unique(amount * len(names) + own, return_inverse=True)
            shares = [1 + UNIT * (int(kinds[u // len(names)]) + 1) // size[u % len(names)] for u in used]
            share = np.array(shares, np.int64)[place]
            above = parent
            for higher_parent, other, other_share in reversed(levels):
                a, b, p, q = own, other[above], share, other_share[above]
                for a, b, p, q in ((a, b, p, q), (b, a, q, p)):
                    p0, q0 = absent[a], absent[b]
                    codes.append(a * len(names) + b)
                    values.append(terms * (gap(p, q) - gap(p, q0) - gap(p0, q) + gap(p0, q0)))
                above = higher_parent[above]
            levels.append((parent, own, share))
            if codes:
                found = summed(np.concatenate(codes), np.concatenate(values))
                codes, values = [found[0]], [found[1]]
        return (codes[0], values[0]) if codes else (np.zeros(0, np.int64),) * 2

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                lists = batch.column(1).filter(pc.equal(batch.column(0), lang))
                codes, values = corrections(lang, lists)
                names = pa.array(order[lang])
                columns = [pa.array([lang] * len(codes), pa.string()), names.take(pa.array(codes // len(names)))]
                columns += [names.take(pa.array(codes % len(names))), pa.array(values)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    return compared


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Other sources of the language by how much a source differs from them, and the terms that set it apart.

    Returns (lang, source, part, item, value, rank). In part ``pair`` the items are all other sources of the language, in
    part ``term`` the up to 200 terms that the source uses most beyond their share in the language. Missing texts,
    languages and sources count as empty ones. A source without any kept term is compared like the others; a language
    without kept terms gives differences of 0. An empty table gives no rows.
    """
    spark = docs.sparkSession
    terms = materialize(term_counts(docs, text, lang, source), "source-terms")
    by_source = terms.select("lang", "term", "total", F.explode("sources").alias("s")).select("lang", "term", "total", "s.*")
    counts = by_source.groupBy("lang", "source", "n").agg(F.count("term").alias("terms"))
    counts = materialize(counts, "source-counts")

    # One row for each source. They are few: the result has a row for each two of them.
    langs = terms.groupBy("lang").agg(F.count("term").alias("v"), (F.sum("total") + F.count("term")).alias("all_size"))
    groups = counts.groupBy("lang", "source").agg(F.sum(F.col("n") * F.col("terms")).alias("size"), F.sum("terms").alias("kinds"))
    groups = groups.join(langs, "lang").withColumn("size", F.col("size") + F.col("v"))
    groups = sized(groups.withColumn("absent", F.when(F.col("v") > 0, _share("0", "size"))), "source-groups")
    order, sizes = defaultdict(list), defaultdict(list)
    for row in groups.filter("v > 0").orderBy("lang", F.desc("kinds"), "source").collect():
        order[row.lang].append(row.source)
        sizes[row.lang].append(row["size"])

    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("q"), "v")
    pairs = groups.drop("v").join(others, "lang").filter("source != item")
    neither = pairs.select("lang", "source", "item", F.coalesce(F.col("v") * _gap("absent", "q"), F.lit(0)).alias("value"))
    one = counts.filter("terms > 0").join(pairs.select("lang", "source", "item", "size", "absent", "q"), ["lang", "source"])
    one = one.withColumn("p", _share("n", "size"))
    here = one.select("lang", "source", "item", (F.col("terms") * (_gap("p", "q") - _gap("absent", "q"))).alias("value"))
    there = one.select("lang", "item", "source", (F.col("terms") * (_gap("q", "p") - _gap("q", "absent"))).alias("value"))
    both = terms.filter("term is not null").select("lang", "sources").mapInArrow(
        _tree_pairs(dict(order), dict(sizes)), "lang string, source string, item string, value long"
    )
    sums = neither.unionAll(here).unionAll(there).unionAll(both).groupBy("lang", "source", "item")
    pair = sums.agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value"))

    own = by_source.filter("term is not null").join(groups, ["lang", "source"])
    own = own.withColumn("p", _share("n", "size")).withColumn("q", _share("total", "all_size")).filter("p > q")
    term = own.select("lang", "source", F.col("term").alias("item"), _gap("p", "q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = [F.lit("pair").alias("part"), "item", "value", rank]
    listed = pair.select("lang", "source", *columns)
    columns[0] = F.lit("term").alias("part")
    return listed.unionAll(term.select("lang", "source", *columns).filter(F.col("rank") <= TOP_TERMS))
