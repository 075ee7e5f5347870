"""Web archives: pages as WARC 1.1 files, and an index of their captures ordered by URL key and time.

Every page becomes a record. Of pages with equal payloads the first is a ``response``; the others are ``revisit``
records that refer to it and hold no payload. Files are written and read by Spark alone, so any storage it knows
will do. Each file gives one run of index entries, sorted where the file was read. The runs meet in ranges of URL
keys, where a loser tree merges them into the history of captures.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrocast.config import scratch_path
from macrocast.llm.texts import prepare, sized

# Archive files hold at most this many records, so that a reader can take a file whole.
RECORDS_PER_FILE = 2000
CAPTURED_AT = "2025-01-01T00:00:00Z"
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

INDEX = (
    "url_key string, captured_at string, page_id string, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to string, file string, position long, length long"
)


def _digest(payload):
    """Base32 SHA-1 of a text's UTF-8 bytes: 40 bits at a time give eight digits."""
    code = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(code, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32_DIGITS)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html; captured_at is optional).

    A null html is an empty payload, a null url leaves out the target. Equal payloads of at least
    ``min_revisit_bytes`` are stored once, with the smallest page_id.
    """
    body = F.coalesce("html", F.lit(""))
    time = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(CAPTURED_AT)
    rows = pages.select("page_id", "url", body.alias("html"), F.coalesce(time, F.lit(CAPTURED_AT)).alias("time"))
    rows = rows.withColumn("digest", _digest(F.col("html"))).withColumn("size", F.octet_length("html"))
    known = rows.filter(F.col("size") >= min_revisit_bytes).select("page_id", "digest")
    first = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeats = known.join(first.filter("n > 1").drop("n"), "digest").filter("page_id > refers_to")
    repeats = sized(repeats.select("page_id", "refers_to").distinct(), "warc-revisits")
    rows = rows.join(repeats, "page_id", "left")

    again = F.col("refers_to").isNotNull()
    line = F.lit("\r\n")
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", line, line
    )
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), "time",
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        line, line,
    )
    records = rows.withColumn("block", block).select(F.concat(head, "block").alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the last to the first, then the path, without scheme, www and fragment."""
    match = re.match(r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?([^#]*)", url, re.IGNORECASE)
    host = match[1].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (match[2] or "/").lower()


def records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Position, length, headers and block of each record of an archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        stop = start + int(headers["Content-Length"])
        yield at, stop + 4 - at, headers, content[start:stop]
        at = stop + 4


def _entry(file: str, position: int, length: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, url = headers["WARC-Type"], headers.get("WARC-Target-URI")
    if kind == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    name = re.compile("<urn:page:(.*)>")
    refers_to = name.match(headers["WARC-Refers-To"])[1] if kind == "revisit" else None
    page = name.match(headers["WARC-Record-ID"])[1] or None
    return url_key(url or ""), headers["WARC-Date"], page, url, size, digest, kind, refers_to, file, position, length


def _order(entry: tuple) -> tuple:
    return entry[0], entry[1], len(entry[2] or ""), entry[2] or ""


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, the winner goes up."""
    k = max(len(runs), 1)
    heads = [0] * k
    last = (1,)

    def key(run: int) -> tuple:
        done = run >= len(runs) or heads[run] >= len(runs[run])
        return last if done else (0, _order(runs[run][heads[run]]), run)

    keys = [key(run) for run in range(k)]
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
    best = winners[1] if k > 1 else 0
    while keys[best] != last:
        yield runs[best][heads[best]]
        heads[best] += 1
        keys[best] = key(best)
        node = (best + k) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                best, losers[node] = losers[node], best
            node //= 2


def read_index(pages: DataFrame, path: str) -> DataFrame:
    """Index of all archives in ``path``, in global order of URL key, time and page."""
    prepare(pages.sparkSession)
    names = [field.split()[0] for field in INDEX.split(", ")]
    kinds = [pa.int64() if field.endswith("long") else pa.string() for field in INDEX.split(", ")]
    schema = pa.schema(list(zip(names, kinds)))

    def batch_of(entries: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*entries), kinds)], schema=schema)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*(column for column in batch.columns)):
                found = [_entry(file.as_py(), *record) for record in records(content.as_py())]
                if found:
                    yield batch_of(sorted(found, key=_order))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_file: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns)):
                by_file.setdefault(entry[names.index("file")], []).append(entry)
        for run in by_file.values():
            run.sort(key=_order)  # a shuffle may deliver the blocks of a run in any order
        out = []
        for entry in merge_runs(list(by_file.values())):
            out.append(entry)
            if len(out) == 10_000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    spark = pages.sparkSession
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    # Sampling the ranges reads the index a second time; stored, it is small and the archives are read once.
    stored = scratch_path(spark, "warc-runs")
    files.mapInArrow(runs, INDEX).write.parquet(stored)
    index = spark.read.schema(INDEX).parquet(stored)
    return index.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merged, INDEX)
