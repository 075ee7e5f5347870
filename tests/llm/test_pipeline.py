"""The corpus pipeline, stage by stage and whole, on invented documents; and the digests that the jobs add."""

import hashlib
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from macrocast.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string"
STAGES = dict(corpus_pipeline.STAGES)


def prose(rng, n):
    common = "the of and to in is that it was for with as on be at by this had not are but from or have an they which one".split()
    return " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("aeioubdlmnrst", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 9 are fine; the others each fail one stage or lose a line in it."""
    rng = random.Random(12)
    item = prose(rng, 30)
    texts = {i: prose(rng, 120) for i in range(10)}
    texts[20], texts[21], texts[22] = "too short", None, ""
    texts |= {30 + i: f"{prose(rng, 60)}\nAll rights are reserved by the owner\n{prose(rng, 60)}" for i in range(4)}
    texts[40] = texts[3] + " end"
    texts[50] = f"{prose(rng, 50)} {item} {prose(rng, 50)}"
    rows = [(i, text, "en", "x", len(text or ""), "clash") for i, text in texts.items()]
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def apply(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = STAGES[stage](spark, docs, folder)
    assert set(docs.columns) <= set(found.columns)
    return {row.doc_id: row for row in docs.collect()}, {row.doc_id: row for row in found.collect()}


def test_quality_drops_weak_texts(spark, folder):
    docs, kept = apply(spark, folder, "quality rules")
    assert set(docs) - set(kept) == {20, 21, 22}
    assert all(docs[i] == row for i, row in kept.items())


def test_recurring_lines_stay_once(spark, folder):
    docs, kept = apply(spark, folder, "line dedup")
    assert set(kept) == set(docs)
    assert {i for i in docs if kept[i].text != docs[i].text} == {31, 32, 33}
    assert all(kept[i].n_chars == len(kept[i].text or "") for i in kept)


def test_one_copy_stays(spark, folder):
    docs, kept = apply(spark, folder, "near duplicates")
    assert set(docs) - set(kept) == {40}


def test_leaked_documents_go(spark, folder):
    docs, kept = apply(spark, folder, "decontamination")
    assert set(docs) - set(kept) == {50}


def test_tokens_take_one_python_worker_for_each_task(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plan = STAGES["tokens"](spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_all_stages(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    rows = {row[0]: row for row in found.select("doc_id", "text", "round_trip").collect()}
    assert set(rows) == {*range(10), *range(30, 34)}
    assert all(row.round_trip for row in rows.values())


def test_digests_of_tokens(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        library = Tokenizer.from_str(file.read())
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    encoded = {row.doc_id: row for row in jobs.encode_decode(spark, folder).collect()}
    counted = {row.doc_id: row for row in jobs.token_counts(spark, folder).collect()}
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert tuple(encoded[i]) == (i, len(ids), digest, hashlib.sha256(text.encode()).hexdigest())
        assert tuple(counted[i]) == (i, len(text.encode()), len(ids), len(ids) > 512)


def test_digests_of_leaks_and_shards(spark, folder):
    leaks = {row.doc_id: row for row in jobs.benchmark_leaks(spark, folder).collect()}
    assert {i for i, row in leaks.items() if row.contaminated} == {50}
    assert (leaks[50].n_items, leaks[50].items_sha256, leaks[50].n_hit) == (1, hashlib.sha256(b"1").hexdigest(), 30)
    places = jobs.shard_places(spark, folder)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for row in places.join(texts, "doc_id").collect():
        assert (row.text_crc32, row["size"], row.law, row.grown_shard) == (zlib.crc32(row.text.encode()), len(row.text.encode()) + 8, "bytes", None)
