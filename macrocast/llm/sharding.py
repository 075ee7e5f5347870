"""Documents dealt into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie together and the order says nothing about the source.
A sample of keys, drawn in proportion to document sizes, gives the boundaries of many small ranges. Ranges that turn out
too full, such as large groups of copies, are cut again between single documents. Every shard takes neighbouring ranges.
All sizes are exact; the sample only decides where the cuts lie.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrocast.config import materialize
from macrocast.llm.texts import prepare

# Bytes that each document takes in a shard besides its text.
OVERHEAD = 8
# A shard is made of so many ranges, or of more so that none is larger than RANGE_BYTES.
RANGES, RANGE_BYTES = 64, 4 << 30
# Keys drawn for each range.
DRAWS = 20
# A range is too full beyond so many times its due size, its largest document aside.
FULL = 2


def _packed(spot: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Keys of 16 bytes that sort by ``spot``, then by ``own``."""
    unsigned = np.column_stack([spot, own]).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(unsigned.astype(">u8")).view("S16").ravel()


def _ranges(records: DataFrame, cuts: np.ndarray) -> DataFrame:
    """``records`` with the number of the range that holds each key."""

    @F.pandas_udf("int")
    def range_of(spot: pd.Series, own: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, _packed(spot.to_numpy(), own.to_numpy()), side="right"))

    return records.withColumn("range", range_of("spot", "own"))


def _drawn(records: DataFrame, due: float, turn: int) -> pd.DataFrame:
    """Keys drawn in proportion to sizes, about DRAWS for each ``due`` bytes, in order."""
    chance = F.pmod(F.xxhash64(F.lit(turn), "own"), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(F.col("size") * (DRAWS / due) + chance)
    drawn = records.select("spot", "own", times.alias("times")).filter("times > 0").toPandas()
    return drawn.sort_values(["spot", "own"])


def _cuts(drawn: pd.DataFrame, whole_texts: bool) -> np.ndarray:
    """Every DRAWS-th drawn key. With ``whole_texts`` the cut lies before all copies of its text."""
    seen = drawn["times"].cumsum() // DRAWS
    chosen = drawn[seen > seen.shift(fill_value=0)]
    own = np.full(len(chosen), np.iinfo(np.int64).min) if whole_texts else chosen["own"].to_numpy()
    return _packed(chosen["spot"].to_numpy(), own)


def place(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place of every document: (key, size, text_crc32, shard, slot, range).

    Shards differ in bytes by about one range, a small part of a shard, unless single documents are larger. Slots count
    from 0 in each shard. Copies of a text share a shard if they fit a range or two. Null texts count as empty ones. An
    empty table gives no rows. Rows that repeat a key each get a slot.
    """
    prepare(docs.sparkSession)
    body = F.coalesce(text, F.lit(""))
    records = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + OVERHEAD).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("spot"),
        F.xxhash64(F.col(key)).alias("own"),
    )
    records = materialize(records, "shard-records")
    total = records.agg(F.sum("size")).first()[0] or 0
    due = max(total, 1) / max(RANGES * shards, total // RANGE_BYTES)

    cuts, turn = np.unique(_cuts(_drawn(records, due, 0), whole_texts=True)), 0
    while True:
        ranged = _ranges(records, cuts)
        rest = F.sum("size") - F.max("size")
        sizes = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n"), rest.alias("rest"))
        sizes = sizes.toPandas().sort_values("range")
        full = sizes.loc[sizes["rest"] > FULL * due, "range"].tolist()
        turn += 1
        finer = np.union1d(cuts, _cuts(_drawn(ranged.filter(F.col("range").isin(full)), due, turn), False)) if full else cuts
        if len(finer) == len(cuts):
            break
        cuts = finer

    # A range goes to the shard in which its middle lies.
    middle = sizes["size"].cumsum() - sizes["size"] / 2
    shard = np.minimum(middle * shards // max(total, 1), shards - 1).astype(int).to_numpy()
    first = (sizes["n"].groupby(shard).cumsum() - sizes["n"]).to_numpy()
    places = np.zeros((2, len(cuts) + 1), np.int64)
    places[:, sizes["range"]] = shard, first

    @F.pandas_udf("shard int, first long")
    def place_of(number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(places[:, number].T, columns=["shard", "first"])

    slot = F.row_number().over(Window.partitionBy("range").orderBy("spot", "own")) - 1
    numbered = ranged.withColumn("at", slot).withColumn("place", place_of("range"))
    return numbered.select(
        F.col("key").alias(key), "size", "text_crc32", "place.shard", (F.col("place.first") + F.col("at")).alias("slot"), "range"
    )


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` as one Parquet folder for each shard, in the order of their slots within each file.

    Each range becomes a file of its own, so no task holds a whole shard. ``key`` must be unique.
    """
    places = place(docs, shards, key, text).withColumnRenamed(key, "key")
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(places, F.col("key").eqNullSafe(F.col("doc")[key]))
    rows = rows.select("shard", "range", "slot", "doc").repartition("shard", "range").sortWithinPartitions("shard", "slot")
    rows.drop("range").write.partitionBy("shard").parquet(path)
