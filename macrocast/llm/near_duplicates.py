"""Near-duplicate documents by a chosen-path similarity join.

A document is its set of word shingles. In each of many independent trees it goes down a path chosen by minwise
shingles, which similar documents choose alike. Nodes branch by further shingles until they are small. Small nodes are
compared exhaustively by bit sketches, and the pairs found are confirmed on full sets.

A node that is one family of similar documents doesn't get small by branching, or gives more pairs than documents. Its
members first meet only one of them. What this leaves in different components is then compared on full sets, family by
family in tiles, and only links between components leave a tile. So the rows grow with the documents, not with their
pairs. Connected documents form a component. Documents with equal sets are one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.config import materialize
from macrocast.llm.texts import prepare, sized
from macrocast.llm.words import distinct, mix, words

# Minwise shingles of each document. Those of the trees choose the nodes, all make up the sketch.
MINWISE = 128
# A node is chosen by the first number of shingles; where it is large, its documents branch by the next number.
# A pair of similarity 0.8 shares a node of a tree with probability 0.64 at the top and 0.41 at the bottom.
TREES, DEPTHS = 20, (2, 3, 4)
# Nodes of more documents are large.
NODE_SIZE = 48
# A tile compares up to so many documents, of so many shingles together, with as many others.
TILE, TILE_SHINGLES = 1024, 1 << 21
# Shingles that a tile compares at once.
COLUMNS = 4096
# Pairs whose sketches suggest a similarity this far below the threshold aren't confirmed (over 4 deviations).
SLACK = 0.25

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 32, MINWISE, np.uint64).astype("u4") | np.uint32(1)

SETS = "key long, n_shingles long, print1 long, print2 long, minwise binary"
NODES = "doc long, sketch1 long, sketch2 long, path array<long>"
PAIRS, PAIR = "a long, b long, alike double, crowded long", ["a", "b", "alike", "crowded"]


def _minwise(text: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Minwise shingle of each text for each hash function; ``text`` is sorted."""
    out = np.zeros((n, MINWISE), "u4")
    owners, starts = np.unique(text, return_index=True)
    low = (value >> np.uint64(32)).astype("u4")
    for k in range(MINWISE) if len(owners) else ():
        scattered = low * _FACTORS[k]
        scattered ^= scattered >> np.uint32(15)
        scattered *= np.uint32(0x2C1B3C6D)
        out[owners, k] = np.minimum.reduceat(scattered, starts)
    return out


def shingle_sets(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Size, fingerprint and minwise shingles of the shingle set of each whole text."""
    prepare(docs.sparkSession)
    names = [field.split()[0] for field in SETS.split(", ")]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in words(batch.column(1), lower=True):
                owner, value = distinct(*group.shingles(size))
                counts = np.bincount(owner, minlength=group.n)
                prints = np.zeros((2, group.n), np.uint64)
                np.add.at(prints[0], owner, value)
                np.add.at(prints[1], owner, mix(value + np.uint64(1)))
                minwise = _minwise(owner, value, group.n)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(group.first, group.n),
                        pa.array(counts, pa.int64()),
                        *(pa.array(p.view("i8")) for p in prints),
                        pa.array([row.tobytes() for row in minwise], pa.binary()),
                    ],
                    names,
                )

    return docs.select(F.col(key).cast("long"), text).mapInArrow(measured, SETS)


def _path(minwise: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Node reached from ``start`` by the given minwise shingles, one column after the other."""
    for column in minwise.T:
        start = mix(start * np.uint64(31) + column.astype(np.uint64))
    return start


def _paths(sets: DataFrame) -> DataFrame:
    """The nodes that each document can reach in every tree, from the top down, with the document's sketch."""

    def branched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            doc = batch.column(0).to_numpy()
            minwise = np.frombuffer(b"".join(batch.column(1).to_pylist()), "u4").reshape(-1, MINWISE)
            bits = np.packbits((mix(minwise.astype(np.uint64)) & np.uint64(1)).astype(bool), axis=1).view("i8")
            paths = []
            for tree in range(TREES):
                node, used = np.full(len(doc), tree + 1, np.uint64), tree * DEPTHS[-1]
                for above, depth in zip((0, *DEPTHS), DEPTHS):
                    node = _path(minwise[:, used + above : used + depth], node)
                    paths.append(node)
            paths = np.stack(paths, axis=1).ravel().view("i8")
            ends = np.arange(len(doc) * TREES + 1, dtype="i4") * len(DEPTHS)
            columns = [*(pa.array(np.repeat(c, TREES)) for c in (doc, *bits.T)), pa.ListArray.from_arrays(ends, paths)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "sketch1", "sketch2", "path"])

    return sets.select("doc", "minwise").mapInArrow(branched, NODES)


def _alike(sketches: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of the documents at the places ``a`` and ``b``."""
    return 1 - 2 * sum(np.bitwise_count((s[a] ^ s[b]).view("u8")).astype(int) for s in sketches) / MINWISE


def _pairs_of(nodes: DataFrame, least: float) -> DataFrame:
    """Pairs of each small node's documents whose sketches suggest a similarity of ``least`` or more.

    A node with more such pairs than documents is crowded: it gives only those with its most similar document, and a row
    that names the node.
    """
    members = nodes.groupBy("node").agg(F.collect_list(F.struct("doc", "sketch1", "sketch2")).alias("members"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, lists = batch.column(0).to_numpy(), batch.column(1)
            ends = lists.offsets.to_numpy()
            doc, *sketches = (column.to_numpy() for column in lists.values.flatten())
            found = []
            for size in np.unique(np.diff(ends)):
                chosen = np.flatnonzero(np.diff(ends) == size)
                i, j = np.triu_indices(size, 1)
                a, b = ends[chosen, None] + i, ends[chosen, None] + j
                alike = _alike(sketches, a, b)
                kept = alike >= least
                crowded = kept.sum(axis=1) > size
                if crowded.any():
                    of = (np.arange(size) == i[:, None]) | (np.arange(size) == j[:, None])
                    centre = (np.where(kept, alike, 0)[crowded] @ of).argmax(axis=1)
                    kept[crowded] &= of.T[centre]
                    names = node[chosen[crowded]]
                    found.append((names, names, np.zeros(len(names)), np.ones(len(names), bool)))
                x, y = doc[a[kept]], doc[b[kept]]
                found.append((np.maximum(x, y), np.minimum(x, y), alike[kept], np.zeros(len(x), bool)))
            if found:
                a, b, alike, named = map(np.concatenate, zip(*found))
                columns = [pa.array(a, mask=named), pa.array(b, mask=named), pa.array(alike), pa.array(a, mask=~named)]
                yield pa.RecordBatch.from_arrays(columns, PAIR)

    return members.where("size(members) > 1").select("node", "members").mapInArrow(compared, PAIRS)


def _with_one(members: DataFrame, least: float) -> DataFrame:
    """Pairs of each large node's documents with one of them, which is another in every tree."""
    one = members.groupBy("node").agg(F.min_by(F.struct("doc", "sketch1", "sketch2"), F.xxhash64("node", "doc")).alias("one"))
    differ = F.expr("bit_count(sketch1 ^ one.sketch1) + bit_count(sketch2 ^ one.sketch2)")
    pairs = members.join(sized(one, "near-one"), "node").filter("doc != one.doc")
    pairs = pairs.select(F.greatest("doc", "one.doc").alias("a"), F.least("doc", "one.doc").alias("b"), (1 - 2 * differ / MINWISE).alias("alike"))
    return pairs.filter(F.col("alike") >= least)


def _distinct(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.max("alike").alias("alike"))


def _full_sets(docs: DataFrame, involved: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """All shingles of the documents ``involved``: (doc, shingles)."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in words(batch.column(1), lower=True):
                owner, value = distinct(*group.shingles(size))
                ends = np.searchsorted(owner, np.arange(group.n + 1)).astype("i4")
                sets = pa.ListArray.from_arrays(ends, value.view("i8"))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(group.first, group.n), sets], ["doc", "shingles"])

    rows = docs.select(F.col(key).cast("long").alias("doc"), text).join(sized(involved, "near-involved"), "doc")
    return materialize(rows.mapInArrow(listed, "doc long, shingles array<long>").dropDuplicates(["doc"]), "near-sets")


def confirmed(pairs: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have ``percent`` or more of their union in common."""
    involved = pairs.select(F.col("a").alias("doc")).distinct().union(pairs.select("b").distinct()).distinct()
    sets = _full_sets(docs, involved, key, text, size)
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return both.filter(100 * common >= percent * union).select("a", "b")


def _common(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Number of shingles that each set of ``left`` shares with each of ``right``."""
    values = [side.flatten().to_numpy() for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), np.diff(side.offsets.to_numpy())) for side in (left, right)]
    shared = np.intersect1d(*values)
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(shared), COLUMNS):
        part = shared[first : first + COLUMNS]
        grids = []
        for value, owner, side in zip(values, owners, (left, right)):
            place = np.minimum(np.searchsorted(part, value), len(part) - 1)
            held = part[place] == value
            grids.append(np.zeros((len(side), len(part)), np.float32))
            grids[-1][owner[held], place[held]] = 1
        common += grids[0] @ grids[1].T
    return common.astype(int)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links between ``a`` and ``b`` that connect all that the links connect, without circles."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while above.get(x, x) != x:
            above[x] = x = above.get(above[x], above[x])
        return x

    kept = []
    for x, y in np.unique(np.stack([a, b], axis=1), axis=0).tolist():
        one, other = top(x), top(y)
        if one != other:
            above[max(one, other)] = min(one, other)
            kept.append((max(x, y), min(x, y)))
    return kept


def _across(members: DataFrame, known: DataFrame, sizes: DataFrame, full_sets, least: float, percent: int) -> DataFrame:
    """Links between components among the documents of crowded nodes, confirmed on full sets: (a, b) of components.

    Nodes with the same main component are one family, in whichever trees they are. Documents of the main component need
    no comparison with each other. The others are dealt into blocks that meet each other and the blocks of the main
    component, each pair of blocks in a tile of its own.
    """
    members = members.join(known.toDF("doc", "component"), "doc", "left")
    members = members.withColumn("component", F.coalesce("component", "doc"))
    parts = members.groupBy("node", "component").count().groupBy("node")
    parts = parts.agg(F.max_by("component", F.struct("count", "component")).alias("family"), F.count("*").alias("n"))
    mixed = sized(parts.filter("n > 1").select("node", "family"), "near-mixed")
    members = members.join(mixed, "node").select("family", "doc", "component", "sketch1", "sketch2").distinct()
    members = materialize(members.join(sizes, "doc"), "near-family")
    if members.isEmpty():
        return members.select(F.col("doc").alias("a"), F.col("doc").alias("b"))

    is_main = F.col("component") == F.col("family")

    def blocks(side) -> F.Column:
        n, shingles = F.count_if(side) / TILE, F.sum(F.when(side, F.col("n_shingles")).otherwise(0)) / TILE_SHINGLES
        return F.ceil(F.greatest(n, shingles))

    dealt = members.join(sized(members.groupBy("family").agg(blocks(is_main).alias("main"), blocks(~is_main).alias("others")), "near-families"), "family")
    own = F.xxhash64("doc")
    block = F.when(is_main, F.col("others") + F.pmod(own, F.greatest("main", F.lit(1)))).otherwise(F.pmod(own, F.greatest("others", F.lit(1))))
    last = F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("main")) - 1
    dealt = dealt.filter("others > 0").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    tiles = dealt.join(full_sets(members.select("doc").distinct()), "doc")
    tiles = tiles.groupBy("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("block", "component", "doc", "sketch1", "sketch2", "shingles")).alias("members")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, tile in zip(*(column.to_numpy() for column in batch.columns[:2]), batch.column(2)):
                *columns, shingles = tile.values.flatten()
                block, component, doc, *sketches = (column.to_numpy() for column in columns)
                left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
                maybe = (_alike(sketches, left[:, None], right) >= least) & (component[left][:, None] != component[right])
                if low == high:
                    maybe &= left[:, None] < right
                rows, columns = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
                left, right, maybe = left[rows], right[columns], maybe[np.ix_(rows, columns)]
                sets = [shingles.take(pa.array(side)) for side in (left, right)]
                common = _common(*sets)
                n_left, n_right = (np.diff(side.offsets.to_numpy()) for side in sets)
                i, j = np.nonzero(maybe & (100 * common >= percent * (n_left[:, None] + n_right - common)))
                links = _forest(component[left[i]], component[right[j]])
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], ["a", "b"])

    return tiles.select("low", "high", "members").mapInArrow(compared, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable document for every linked one: (doc, component).

    Every round points each document at the smallest label around it and then at that label's own label, so chains
    shorten by half. Rounds are written to shared storage.
    """
    links = materialize(links.unionAll(links.select("b", "a")).distinct().toDF("doc", "other"), "near-links")
    labels = materialize(links.groupBy("doc").agg(F.least("doc", F.min("other")).alias("component")), "near-labels")
    while True:
        around = links.join(labels.toDF("other", "component"), "other").groupBy("doc").agg(F.min("component").alias("near"))
        nearest = labels.join(around, "doc").select("doc", "component", F.least("component", "near").alias("near"))
        onward = labels.toDF("near", "onward")
        moved = nearest.join(onward, "near").select("doc", F.least("near", "onward").alias("to"), "component")
        moved = materialize(moved, "near-labels")
        labels = moved.select("doc", F.col("to").alias("component"))
        if moved.filter(F.col("to") != F.col("component")).isEmpty():
            return labels


def _between(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs with the components of both documents; a document without links is its own."""
    found = pairs.join(known.toDF("a", "at"), "a", "left").join(known.toDF("b", "bt"), "b", "left")
    return found.select("a", "b", F.coalesce("at", "a").alias("at"), F.coalesce("bt", "b").alias("bt"))


def _joined(known: DataFrame, links: DataFrame) -> DataFrame:
    """The components after ``links`` between components; each two of them need one link, however many documents agree."""
    links = materialize(links.distinct(), "near-links")
    if links.isEmpty():
        return known
    larger = components(links)
    moved = known.join(larger.toDF("component", "top"), "component", "left").select("doc", F.coalesce("top", "component").alias("component"))
    return materialize(moved.unionByName(larger.join(known, "doc", "left_anti")), "near-components")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Component of every document: (key, n_shingles, component_id).

    Documents are linked if their sets of ``size``-word shingles share ``percent`` of their union. A text of fewer
    words is one shingle; null and blank texts have none and stay alone. ``key`` must be a whole number; rows that
    repeat a key count as one document.
    """
    sets = materialize(shingle_sets(docs, key, text, size), "near-prints")
    same = ["n_shingles", "print1", "print2"]
    alike = sets.filter("n_shingles > 0").groupBy(same).agg(
        F.min("key").alias("doc"), F.any_value("minwise").alias("minwise")
    )
    alike = materialize(alike, "near-distinct")
    least = percent / 100 - SLACK
    nodes = materialize(_paths(alike), "near-paths")
    pairs, small, open_nodes = [], [], nodes
    for depth in range(len(DEPTHS)):
        at = open_nodes.withColumn("node", F.col("path")[depth])
        large = sized(at.groupBy("node").count().filter(F.col("count") > NODE_SIZE).select("node"), "near-large")
        small.append(at.join(large, "node", "left_anti").drop("path"))
        pairs.append(_pairs_of(small[-1], least))
        open_nodes = at.join(large, "node", "left_semi").select("doc", "sketch1", "sketch2", "path")
    members = materialize(open_nodes.withColumn("node", F.col("path")[len(DEPTHS) - 1]).drop("path"), "near-members")
    pairs = materialize(reduce(DataFrame.unionAll, pairs), "near-pairs")
    candidates = pairs.filter("a is not null").select("a", "b", "alike").unionAll(_with_one(members, least))
    candidates = materialize(_distinct(candidates), "near-candidates")

    best = candidates.groupBy("a").agg(F.max_by("b", F.struct("alike", -F.col("b"))).alias("b"))
    known = components(materialize(confirmed(best, docs, key, text, size, percent), "near-best"))
    rest = _between(candidates.join(best, ["a", "b"], "left_anti"), known).filter("at != bt").select("a", "b")
    found = confirmed(materialize(rest, "near-open"), docs, key, text, size, percent)
    known = _joined(known, _between(found, known).select(F.col("at").alias("a"), F.col("bt").alias("b")))

    crowded = sized(pairs.filter("a is null").select(F.col("crowded").alias("node")), "near-crowded")
    for nodes in small:
        members = members.unionByName(nodes.join(crowded, "node", "left_semi"))
    n_shingles = alike.select("doc", "n_shingles")
    known = _joined(known, _across(members, known, n_shingles, lambda some: _full_sets(docs, some, key, text, size), least, percent))
    place = alike.select(*same, "doc").join(known, "doc", "left")
    place = place.select(*same, F.coalesce("component", "doc").alias("component_id"))
    placed = sets.select("key", *same).join(place, same, "left")
    component = F.coalesce("component_id", "key").alias("component_id")
    return placed.select(F.col("key").alias(key), "n_shingles", component)
