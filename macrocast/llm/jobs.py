"""Jobs that apply the text operators to whole tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrocast.config import scratch_path
from macrocast.llm import (
    bpe, conversations, decontamination, divergence, language, line_templates, near_duplicates, pii, quality, sharding, token_store,
    warc,
)
from macrocast.sources.tables import read_table

# Documents of more tokens than this don't fit one training sequence.
SEQUENCE_TOKENS = 512
# Shards that the training jobs read.
SHARDS = 24


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than one training sequence."""
    docs = read_table(spark, data_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        bpe.count_tokens(docs).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def encode_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them, to verify a round trip."""
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode_texts(docs).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode_ids(encoded).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, repetition and prose-likeness of every document, and whether it is worth training on."""
    docs = quality.judged(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "quality.*")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts by kind and the spans as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", pii.personal_data(docs).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(kind: str):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(of, pii.ALWAYS),
        F.sha2(listed(F.filter("found", lambda s: s.kind.isin(pii.ALWAYS))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = language.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, storing equal payloads once, and list the captures read back from them."""
    pages = read_table(spark, data_dir, "pages")
    path = scratch_path(spark, "archives")
    warc.write_archives(pages, path)
    index = warc.read_index(pages, path)
    key = pages.schema["page_id"].dataType
    return index.select(
        F.col("page_id").cast(key).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(key).alias("refers_to"),
        "url_key",
        "captured_at",
    )


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the token ids of all documents in order, compressed, and list each document's place and checksum."""
    stored = token_store.store(read_table(spark, data_dir, "documents"))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are passages of benchmark items, and of which items."""
    found = decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    names = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one of its group to keep."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), size=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents, and how many were dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_boilerplate(docs, into="n_dropped").select("doc_id", "n_dropped", "text")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that set each source apart."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, so that all shards hold nearly the same number of bytes."""
    places = sharding.place(read_table(spark, data_dir, "documents"), SHARDS)
    return places.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix trie of conversations that start with turns of the first one of their block of 20."""
    return conversations.prefix_trie(
        read_table(spark, data_dir, "conversations"),
        base=lambda conv: conv - conv % 20,
        head=lambda conv: F.crc32(conv.cast("string").cast("binary")) % 4,
        longest=3,
    )
