"""Sharding by sampled splitters, on invented texts."""

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from macrocast.llm import sharding

SCHEMA = "doc_id long, text string, shard string, size int, range string"


def table(spark, texts):
    return spark.createDataFrame([(i, text, "clash", 1, "clash") for i, text in enumerate(texts)], SCHEMA).repartition(6)


def placed(spark, texts, shards):
    """Rows by document, after checking sizes, checksums and slots."""
    rows = {row.doc_id: row for row in sharding.place(table(spark, texts), shards).collect()}
    assert sorted(rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for i, text in enumerate(texts):
        body = (text or "").encode()
        assert (rows[i]["size"], rows[i].text_crc32) == (len(body) + 8, zlib.crc32(body))
        slots[rows[i].shard].append(rows[i].slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert set(slots) <= set(range(shards))
    return rows


def sizes_of(rows, shards):
    sizes = [0] * shards
    for row in rows.values():
        sizes[row.shard] += row["size"]
    return sizes


def test_sizes_are_near_equal_and_copies_stay_together(spark):
    rng = random.Random(7)
    texts = ["x" * rng.choice([0, 10, 300, 2000]) + str(i) for i in range(6000)]
    texts += [f"copied text {i % 60}" for i in range(600)] + [None, "", None]
    rows = placed(spark, texts, 6)
    sizes = sizes_of(rows, 6)
    assert max(sizes) < 1.1 * min(sizes)
    shards = defaultdict(set)
    for i, text in enumerate(texts):
        shards[text or ""].add(rows[i].shard)
    assert max(map(len, shards.values())) == 1


def test_a_group_of_copies_larger_than_a_shard_is_cut(spark):
    texts = ["the same text in a third of all rows and more"] * 4000 + [f"own text number {i} of its own" for i in range(4000)]
    sizes = sizes_of(placed(spark, texts, 8), 8)
    assert max(sizes) < 1.1 * min(sizes)


def test_a_document_larger_than_a_shard(spark):
    rows = placed(spark, ["long " * 100_000, *map(str, range(500))], 4)
    assert sum(rows[i].shard == rows[0].shard for i in range(501)) < 501


def test_few_or_no_rows(spark):
    placed(spark, ["a"], 5)
    placed(spark, [None, None], 3)
    assert sharding.place(table(spark, ["a"]).limit(0), 3).collect() == []


def test_rows_that_repeat_a_key(spark):
    docs = table(spark, ["a", "b", "c"] * 5).withColumn("doc_id", F.lit(1).cast("long"))
    rows = sharding.place(docs, 2).collect()
    assert len(rows) == len({(row.shard, row.slot) for row in rows}) == 15


def test_written_shards_hold_all_rows_in_order(spark, tmp_path):
    texts = [f"text {i % 70}" for i in range(300)] + [None]
    docs = table(spark, texts)
    sharding.write_shards(docs, str(tmp_path / "shards"), 3)
    back = spark.read.parquet(str(tmp_path / "shards"))
    want = {(row.doc_id, row.shard, row.slot) for row in sharding.place(docs, 3).collect()}
    assert {(row.doc.doc_id, row.shard, row.slot) for row in back.collect()} == want
    assert sorted(map(tuple, back.select("doc.*").collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
