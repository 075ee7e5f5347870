"""Prefix trie of conversations that are rebuilt from the head of another one and their own later turns.

A fingerprint of turns is a sum of hashes times powers of one base, so the fingerprints of two parts give that of both
in a row. Every conversation's prefixes are fingerprinted once; those of a rebuilt conversation follow from its base's
head and its own later turns, and no rebuilt text is ever made. Equal prefixes are one node. That equal hashes stand for
equal turns is verified on the stored turns.

Conversations are scanned in ranges of rows that may begin and end inside one, so a very long one needs no task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrocast.config import materialize
from macrocast.llm.texts import prepare, sized

# Fingerprints are whole numbers below this prime, kept as 16 bytes.
PRIME = (1 << 127) - 1
BASE = 0x5DEECE66D1B54A32D192ED03A7F4C9B1
NOTHING = bytes(16)

TURN = "place long, print binary, hash binary, words long, total long"
NAMES = [field.split()[0] for field in TURN.split(", ")]


def _number(data: bytes) -> int:
    return int.from_bytes(data, "big")


def _bytes(number: int) -> bytes:
    return (number % PRIME).to_bytes(16, "big")


@F.pandas_udf(T.BinaryType())
def _rebuilt(head: pd.Series, own: pd.Series, skipped: pd.Series, moved: pd.Series) -> pd.Series:
    """Fingerprint of a head and own turns; ``skipped`` is that of the own turns left out, ``moved`` the change of place."""
    rows = zip(head, own, skipped, moved)
    return pd.Series([_bytes(_number(h) + (_number(o) - _number(s)) * pow(BASE, int(m), PRIME)) for h, o, s, m in rows])


@F.pandas_udf(T.BinaryType())
def _without_last(whole: pd.Series, last: pd.Series, depth: pd.Series) -> pd.Series:
    rows = zip(whole, last, depth)
    return pd.Series([_bytes(_number(w) - _number(x) * pow(BASE, int(d) - 1, PRIME)) for w, x, d in rows])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation and add up fingerprints and words, within one range of rows."""
    last, place, power, total, words = None, 0, 1, 0, 0
    for batch in batches:
        rows = []
        for conv, high, low, n in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
            if conv != last:
                last, place, power, total, words = conv, 0, 1, 0, 0
            turn = ((high << 64) + low) % PRIME
            total = (total + turn * power) % PRIME
            place, power, words = place + 1, power * BASE % PRIME, words + n
            rows.append((place, _bytes(total), _bytes(turn), n, words))
        types = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["conv_id", "part", *NAMES])


def _carried(turns: DataFrame) -> dict[int, tuple[int, int, int, int]]:
    """For each range that begins inside a conversation: its id and the count, fingerprint and words so far.

    There is at most one such conversation for each range, so this is small however long the table is.
    """
    end = F.max_by(F.struct("conv_id", "place", "print", "total"), F.struct("conv_id", "place")).alias("end")
    carried, so_far = {}, None
    for row in turns.groupBy("part").agg(F.min("conv_id").alias("first"), end).orderBy("part").collect():
        at = (row.end.conv_id, row.end.place, _number(row.end.print), row.end.total)
        if so_far and so_far[0] == row.first:
            carried[row.part] = so_far
            if row.first == row.end.conv_id:
                conv, place, total, words = so_far
                at = (conv, place + at[1], (total + at[2] * pow(BASE, place, PRIME)) % PRIME, words + at[3])
        so_far = at
    return carried


def _turns(ordered: DataFrame) -> DataFrame:
    """Place, fingerprint and words of every turn, with those of all turns up to it."""
    schema = f"conv_id long, part int, {TURN}"
    turns = materialize(ordered.mapInArrow(_scanned, schema), "trie-turns")
    carried = _carried(turns)
    if not carried:
        return turns

    def continued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, part, place, total, turn, n, words in zip(*(c.to_pylist() for c in batch.columns)):
                if part in carried and carried[part][0] == conv:
                    _, places, before, more = carried[part]
                    total = _bytes(before + _number(total) * pow(BASE, places, PRIME))
                    place, words = place + places, words + more
                rows.append((conv, part, place, total, turn, n, words))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), batch.schema.types)], batch.schema.names)

    return turns.mapInArrow(continued, schema)


def _prefixes(turns: DataFrame, base: Callable, head: Callable, longest: int) -> tuple[DataFrame, DataFrame]:
    """All prefixes of all rebuilt conversations, and the conversations that have no turn left."""
    first = F.sort_array(F.collect_list(F.when(F.col("place") <= longest, F.struct(*NAMES))))
    convs = turns.groupBy("conv_id").agg(F.max("place").alias("n"), F.collect_set("part").alias("parts"), first.alias("first"))
    convs = materialize(convs, "trie-conversations")
    bases = convs.select(F.col("conv_id").alias("base"), F.col("first").alias("head"))
    convs = convs.withColumn("kept", head(F.col("conv_id")).cast("int")).withColumn("base", base(F.col("conv_id")))
    convs = convs.join(bases, "base", "left").withColumn("head", F.coalesce(F.slice("head", F.lit(1), F.col("kept")), F.array()))
    convs = materialize(convs.withColumn("own", F.col("n") > F.col("kept")), "trie-heads")

    heads = convs.select("conv_id", "own", F.size("head").alias("size"), F.explode("head").alias("t"))
    heads = heads.select(
        "conv_id", F.col("t.place").alias("depth"), "t.print", "t.hash", "t.words", "t.total",
        (~F.col("own") & (F.col("t.place") == F.col("size"))).alias("ends"),
    )
    last, skipped = F.try_element_at("head", F.lit(-1)), F.get("first", F.col("kept") - 1)
    joints = convs.filter("own").select(
        "conv_id", F.explode("parts").alias("part"), "n", "kept", (F.size("head") - F.col("kept")).alias("moved"),
        F.coalesce(last["print"], F.lit(NOTHING)).alias("head_print"), F.coalesce(skipped["print"], F.lit(NOTHING)).alias("skipped"),
        (F.coalesce(last["total"], F.lit(0)) - F.coalesce(skipped["total"], F.lit(0))).alias("more"),
    )
    own = turns.join(joints, ["conv_id", "part"]).filter(F.col("place") > F.col("kept"))
    own = own.select(
        "conv_id", (F.col("place") + F.col("moved")).alias("depth"),
        _rebuilt("head_print", "print", "skipped", "moved").alias("print"), "hash", "words",
        (F.col("total") + F.col("more")).alias("total"), (F.col("place") == F.col("n")).alias("ends"),
    )
    return heads.unionAll(own), convs.filter(~F.col("own") & (F.size("head") == 0)).select("conv_id")


def _ends(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end in each node; ids stream through, none are held."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for depth, whole, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if (depth, whole) != node:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (depth, whole), hashlib.sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
            yield from sent(done)
        yield from sent([(*node, digest.hexdigest())] if node else [])

    def sent(rows: list) -> Iterator[pa.RecordBatch]:
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["depth", "print", "ends_sha256"])

    ordered = ended.select("depth", "print", "conv_id").repartition("depth", "print").sortWithinPartitions("depth", "print", "conv_id")
    return ordered.mapInArrow(hashed, "depth long, print binary, ends_sha256 string")


def _clashing(turns: DataFrame, nodes: DataFrame) -> bool:
    """Whether any two turns with equal hashes, or any two prefixes with equal fingerprints, differ."""
    hashes = ["high", "low"]
    repeated = sized(turns.groupBy(*hashes).count().filter("count > 1").select(*hashes), "trie-repeated")
    texts = turns.join(repeated, hashes).groupBy(*hashes).agg(F.min("said").alias("least"), F.max("said").alias("most"))
    return not (texts.filter("least != most").isEmpty() and nodes.filter("differ").isEmpty())


def prefix_trie(conversations: DataFrame, base: Callable[[Column], Column], head: Callable[[Column], Column], longest: int,
                seed: int = 0) -> DataFrame:
    """Nodes of the prefix trie of all rebuilt conversations.

    ``conversations`` has conv_id (a whole number), turn, role and text. ``base`` and ``head`` map a conversation's id to
    the conversation that gives its first turns and to their number, ``longest`` at most. Its own turns follow after as
    many of them are left out. Turns are ordered by turn, missing ones first, then by role and text. Missing roles and
    texts count as empty. Rows without conv_id are left out. An empty table gives no nodes.

    Returns conv_id (the smallest id below the node), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    (words that needn't be read again when each shared turn is read once) and ends_sha256, of the ids that end there.
    The ids that end in one node go through one task, since their hash can't be divided; the task holds only its state.
    """
    prepare(conversations.sparkSession)
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    spoken = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", said.alias("said"))
    hashes = [F.xxhash64(F.lit(seed), F.lit(k), "said.role", "said.text").alias(name) for k, name in enumerate(("high", "low"))]
    ordered = spoken.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "said")
    words = F.regexp_count("said.text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    turns = _turns(ordered.select("conv_id", F.spark_partition_id().alias("part"), *hashes, words))

    prefixes, turnless = _prefixes(turns, base, head, longest)
    prefixes = materialize(prefixes, "trie-prefixes")
    node = ["depth", "print"]
    found = prefixes.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("hash").alias("hash"), F.first("words").alias("words"),
        F.first("total").alias("total"), (F.min("hash") != F.max("hash")).alias("differ"),
    )
    found = found.withColumn("parent", _without_last("print", "hash", "depth")).drop("hash")
    at_root = [F.lit(0).cast("long").alias("depth"), F.lit(NOTHING).alias("print")]
    ended = prefixes.filter("ends").select("conv_id", *node).unionAll(turnless.select("conv_id", *at_root))
    root = ended.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        *at_root, "conv_id", "n_convs", F.lit(0).alias("words"), F.lit(0).alias("total"), F.lit(False).alias("differ"),
        F.lit(None).cast("binary").alias("parent"),
    )
    nodes = materialize(found.unionByName(root), "trie-nodes")
    if _clashing(spoken.select("said", *hashes), nodes):
        return prefix_trie(conversations, base, head, longest, seed + 1)

    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("print"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), node, "left").fillna(0, ["n_children"])
    nodes = materialize(nodes, "trie-families")

    # From its first own node on, no smaller conversation shares a conversation's path. ``shared`` is the words before it.
    own = nodes.filter("depth > 0").groupBy("conv_id").agg(
        F.min("depth").alias("from"), F.min(F.col("total") - F.col("words")).alias("shared"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf")
    )
    whole = prefixes.filter("ends").select("conv_id", "total", F.col("depth").alias("length"))
    paths = whole.join(own, "conv_id", "left").select(
        "conv_id", F.coalesce("from", F.col("length") + 1).alias("from"), F.coalesce("shared", "total").alias("shared"),
        F.coalesce("leaf", F.lit(0)).alias("leaf"),
    )
    passed = prefixes.select("conv_id", *node).unionAll(whole.select("conv_id", *at_root)).join(sized(paths, "trie-paths"), "conv_id")
    below = passed.groupBy(*node).agg(
        F.sum("leaf").alias("leaves"), F.sum(F.when(F.col("depth") < F.col("from"), F.col("shared"))).alias("shared")
    )
    parents = nodes.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("print").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    nodes = nodes.join(below, node, "left").join(_ends(ended), node, "left").join(sized(parents, "trie-parents"), ["depth", "parent"], "left")
    before = (F.col("n_convs") - 1) * (F.col("total") - F.col("words"))
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("leaves")).cast("long").alias("n_leaves"),
        (F.coalesce("shared", F.lit(0)) - before).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
