"""Token ids of a corpus in document order, compressed by a grammar for each block.

Re-Pair compression: the most frequent pairs of neighbouring symbols become new symbols, again and again, until no
pair occurs twice. A block keeps its rules, the number of ids that each rule expands to, and the remaining symbols.
Pairs never cross documents, so one document can be decoded without the others. Blocks are rows of Parquet files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macrocast.config import scratch_path
from macrocast.llm.texts import prepare, sized, vocabulary

END = 1
BLOCK_TOKENS = 1 << 18
KEPT_WORDS = 200_000
BLOCKS = (
    "shard int, block int, doc_ids array<bigint>, n_tokens array<int>, ends array<int>, "
    "rules binary, lengths binary, symbols binary"
)


class WordEncoder:
    """Encodes texts with a tokenizer whose words never cross white space, each new word once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        # The tokenizer lower-cases too, so this only makes fewer words differ. Combining marks (from byte CC on)
        # are put together before that and could then come out otherwise.
        split = [(text if b"\xcc" in text else text.lower()).split() for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = set().union(*split)
        # A single comma or full stop after a letter is a word of its own.
        marked = {word for word in new if word[-1:] in (b",", b".") and word[-2:-1].isalpha()}
        plain = list((new - marked | {word[:-1] for word in marked} | {b",", b"."}).difference(self.known))
        found = self.tokenizer.encode_batch_fast([word.decode() for word in plain], add_special_tokens=False)
        self.known.update((word, np.array(x.ids, "<u4").tobytes()) for word, x in zip(plain, found))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1:]]) for word in marked)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (pairs of symbols) and remaining symbols of a block, and where each document ends in them.

    Symbol ``first + i`` stands for rule i, where ``first`` is one more than the largest id; the first rule row
    holds ``first``. In one round a symbol is replaced only as the left or only as the right one of pairs, whichever
    its most frequent pair asks for, so occurrences overlap only in runs of one symbol.
    """
    symbols = ids.astype("i8")
    last = np.zeros(len(symbols), bool)
    last[ends[ends > 0] - 1] = True
    first = int(symbols.max(initial=0)) + 1
    rules, free = [np.array([[first, 0]])], first
    # Places whose pair may occur twice. One that occurs once stays so until a symbol of it is replaced.
    open_ = np.ones(len(symbols), bool)
    while len(inner := np.flatnonzero(open_[:-1] & ~last[:-1])):
        pairs = symbols[inner] << 32 | symbols[inner + 1]
        order = np.argsort(pairs)
        pairs = pairs[order]
        edge = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        count = np.diff(np.append(edge, len(pairs)))
        often = np.flatnonzero(count > 1)
        if not len(often):
            break
        a, b = pairs[edge[often]] >> 32, pairs[edge[often]] & 0xFFFFFFFF
        rank = np.empty(len(often), int)
        rank[np.argsort(count[often], kind="stable")] = np.arange(1, len(often) + 1)
        left, right = np.zeros((2, free), int)
        np.maximum.at(left, a, rank)
        np.maximum.at(right, b, rank)
        chosen = np.where(a == b, (left[a] == rank) & (right[a] == rank), (left[a] > right[a]) & (right[b] > left[b]))
        rules.append(np.stack([a[chosen], b[chosen]], axis=1))
        names = np.zeros(len(edge), int)
        names[often[chosen]] = free + np.arange(len(rules[-1]))
        free += len(rules[-1])
        inner = inner[order]
        open_[inner] = np.repeat(count > 1, count)
        found = np.repeat(names, count)
        at, found = inner[found > 0], found[found > 0]
        order = np.argsort(at)
        at, found = at[order], found[order]
        # Every other place of a run.
        place = np.arange(len(at))
        start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
        even = (place - start) % 2 == 0
        at = at[even]
        symbols[at] = found[even]
        last[at] = last[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, last, open_ = symbols[kept], last[kept], open_[kept]
        at -= np.arange(len(at))
        open_[at] = open_[np.maximum(at - 1, 0)] = True
    return np.concatenate(rules).astype("<u4"), symbols.astype("<u4"), np.flatnonzero(last) + 1


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule expands to."""
    first, lengths = int(rules[0, 0]), [0]
    for pair in rules[1:].tolist():
        lengths.append(sum(lengths[s - first + 1] if s >= first else 1 for s in pair))
    return np.array(lengths, "<u4")


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for: of a whole block or of one document."""
    first, symbols = int(rules[0, 0]), symbols.astype("i8")
    while len(at := np.flatnonzero(symbols >= first)):
        pairs = rules[symbols[at] - first + 1]
        place = at + np.arange(len(at))
        out = np.empty(len(symbols) + len(at), "i8")
        second = np.zeros(len(out), bool)
        second[place + 1] = True
        out[~second] = symbols
        out[place], out[place + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols.astype("<u4")


def write(docs: DataFrame, path: str, tokenizer: str | None = None, text: str = "text", key: str = "doc_id") -> None:
    """Encode all texts in ascending key order, with END after each, and store them in ``path``; null is empty.

    ``tokenizer``: path of a tokenizer file in JSON, or the folder of ``word_bpe_49k.json``.
    """
    spark = prepare(docs.sparkSession)
    source = vocabulary(spark, tokenizer, "word_bpe_49k.json")
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
    kinds += [pa.binary()] * 3
    names = [field.split()[0] for field in BLOCKS.split(", ")]
    end = np.array([END], "<u4").tobytes()

    def block(shard: int, number: int, keys: list, ids: list[bytes]) -> pa.RecordBatch:
        sizes = [len(x) // 4 for x in ids]
        rules, symbols, ends = compress(np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes))
        row = [shard, number, keys, sizes, ends, rules.tobytes(), rule_lengths(rules).tobytes(), symbols.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = _encoder(source.value), TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [(t.as_py() or "") for t in part.column(1)]
                for own, found in zip(part.column(0).to_pylist(), encoded(encoder, texts)):
                    keys.append(own)
                    ids.append(found + end)
                    size += len(ids[-1]) // 4
                    if size >= BLOCK_TOKENS:
                        yield block(shard, number, keys, ids)
                        keys, ids, size, number = [], [], 0, number + 1
        if keys:
            yield block(shard, number, keys, ids)

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def encoded(encoder: WordEncoder, texts: list[str]) -> list[bytes]:
    """Ids of each text; texts that hold a special token's string go to the tokenizer whole."""
    raw = [text.encode() for text in texts]
    whole = [any(s in text.lower() for s in encoder.special) for text in raw]
    found = encoder.encode([b"" if w else text for text, w in zip(raw, whole)])
    return [
        np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if w else ids
        for text, ids, w in zip(texts, found, whole)
    ]


def read(docs: DataFrame, path: str) -> DataFrame:
    """Documents of a store: doc_id, ``start`` (ids of all documents before it), n_tokens and the ids themselves."""
    stored = docs.sparkSession.read.schema(BLOCKS).parquet(path)
    tokens = F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda total, n: total + n)
    # One row for each shard, of which there are as many as tasks that wrote the store.
    shards = stored.select("shard", "block", tokens.alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    total = shards.groupBy("shard").agg(F.sum("size").alias("size"))
    total = total.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(total, "shard")
    starts = starts.select("shard", "block", (F.col("start") + F.col("shard_start")).alias("start"))
    rows = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

    def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                ids = expand(np.frombuffer(row["symbols"], "<u4"), rules)
                ends = np.cumsum([0, *row["n_tokens"]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(ends[:-1] + row["start"], pa.int64()),
                        pa.array(row["n_tokens"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return stored.join(sized(starts, "block-starts"), ["shard", "block"]).mapInArrow(expanded, rows)


def store(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents to a new store below the shared folder and read it back."""
    path = os.path.join(scratch_path(docs.sparkSession, "token-store"), "blocks")
    write(docs, path, tokenizer)
    return read(docs, path)
