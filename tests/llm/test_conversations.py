"""The trie of rebuilt conversations against plain Python, on invented turns."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from macrocast.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, depth int, print string"


def trie(spark, rows, ranges=5):
    # Few, small ranges make conversations cross their borders.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        table = spark.createDataFrame([(*row, 1, "clash") for row in rows], SCHEMA).repartition(3)
        found = conversations.prefix_trie(
            table, lambda c: c - c % 20, lambda c: F.crc32(c.cast("string").cast("binary")) % 4, longest=3
        )
        return sorted(map(tuple, found.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [turn[2:] for turn in sorted(found)] for conv, found in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        h = zlib.crc32(str(conv).encode()) % 4
        path = tuple(turns.get(conv - conv % 20, [])[:h] + turns[conv][h:])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    found = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(o) == len(other) + 1 and o[:-1] == other for o in below)]
        saved = sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        found.append((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return sorted(found, key=str)


def invented():
    rng = random.Random(1)
    said = ["hello there", "yes no  maybe", "", None, "a\tb\nc", "one more turn of a few words"]
    rows = []
    for conv in [*range(70), *range(100, 130), 205]:
        length = rng.choice([1, 1, 2, 3, 5, 9])
        rows += [(conv, turn, ["user", "assistant", None][turn % 2], rng.choice(said[: 2 + conv % 5])) for turn in range(length)]
    copied = [(turn, "user", f"copied {turn % 3}") for turn in range(6)]
    rows += [(conv, *turn) for conv in range(300, 340) for turn in copied]
    rows += [(400, None, "user", "no number"), (400, None, "user", "a second one"), (400, 0, None, None), (None, 1, "user", "lost")]
    return rows + rows[:20]


def test_equals_plain_python(spark):
    assert trie(spark, invented()) == expected(invented())


def test_one_very_long_conversation(spark):
    rows = [(conv, turn, "user", f"turn {turn}") for conv in (7, 8) for turn in range(150)] + [(9, 0, "user", "turn 0")]
    assert trie(spark, rows, 9) == expected(rows)


def test_conversations_without_turns_left_and_an_empty_table(spark):
    alone = next(c for c in range(21, 40) if zlib.crc32(str(c).encode()) % 4 == 3)
    assert trie(spark, [(alone, 0, "user", "dropped")]) == expected([(alone, 0, "user", "dropped")])
    assert trie(spark, []) == []


def test_equal_hashes_of_different_turns_are_found(spark):
    turns = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (2, 1, "a")], "high long, low long, said string")
    fine = spark.createDataFrame([(False,)], "differ boolean")
    assert conversations._clashing(turns, fine)
    assert not conversations._clashing(turns.filter("said = 'a'"), fine)
