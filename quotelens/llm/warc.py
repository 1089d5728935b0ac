"""WARC archives: writing, streaming reads, and revisit resolution.

A record is a row (record_id, record_type, url, refers_to, digest, payload).
Archives are gzip-compressed WARC 1.1 files that Spark's text writer puts into
a folder; its line separator is the blank line that ends a WARC record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
NEXT_RECORD = END + "WARC/1."
RECORD = ("record_id string, record_type string, url string, refers_to string, digest string, payload binary")
# Payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 100


def mark_revisits(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Mark repeated payloads as revisits of the record with the smallest ``sort_key``.

    Needs columns record_id, sort_key and payload; adds digest, record_type and
    refers_to. Only headers (digest, id) are grouped. Repeats of the smallest
    key itself stay responses, and so do records without a key. NULL payloads are empty.
    """
    with_digest = records.withColumn("digest", F.sha2(F.coalesce("payload", F.lit(b"")), 256))
    firsts = (with_digest.where((F.octet_length("payload") >= min_bytes) & F.col("sort_key").isNotNull())
              .groupBy("digest")
              .agg(F.min(F.struct("sort_key", "record_id")).alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "first"))
    repeats = F.col("sort_key") > F.col("first.sort_key")
    return (with_digest.join(firsts, "digest", "left")
            .withColumn("record_type", F.when(repeats, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(repeats, F.col("first.record_id")))
            .drop("first"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write one WARC record per row with fresh headers; revisits carry no payload."""
    clean = lambda c: F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"[\r\n]+", " ")
    revisit = F.col("record_type") == "revisit"
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END)
    body = F.when(revisit, http.cast("binary")).otherwise(F.concat(http.cast("binary"), F.coalesce("payload", F.lit(b""))))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"),
        F.lit("\r\nWARC-Record-ID: <"), clean("record_id"),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), clean("url"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <"), clean("refers_to"), F.lit(
            ">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(F.col("body")).cast("string"), F.lit(END))
    (records.withColumn("body", body)
     .select(F.concat(header.cast("binary"), F.col("body")).cast("string").alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(folder))


def _record(raw: bytes, block_at: int, length: int) -> tuple:
    fields = dict(re.findall(rb"(?m)^([\w-]+):[ \t]*(.*?)\r?$", raw[:block_at]))
    text = lambda k: fields[k].decode("utf-8", "replace").strip("<>") if k in fields else None
    kind, block = text(b"WARC-Type"), raw[block_at:block_at + length]
    payload = block.partition(END.encode())[2] if b"application/http" in fields.get(b"Content-Type", b"") else block
    digest = text(b"WARC-Payload-Digest")
    return (text(b"WARC-Record-ID"), kind, text(b"WARC-Target-URI"), text(b"WARC-Refers-To"),
            digest and digest.rpartition(":")[2], None if kind == "revisit" else payload)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces of each file into records by their Content-Length.

    A payload may hold what looks like the start of a record; the length says
    where the record really ends. Pieces of one file arrive in order, because
    compressed files are never split.
    """
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n in
                        ("record_id", "record_type", "url", "refers_to", "digest", "payload")])
    path, pieces, have, need, block_at, done, size = None, [], 0, 0, 0, [], 0
    for batch in batches:
        for source, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if source != path:
                path, pieces = source, []
            elif pieces:
                piece = NEXT_RECORD.encode() + piece
            else:
                piece = NEXT_RECORD[len(END):].encode() + piece
            if not pieces:
                block_at = piece.find(END.encode()) + len(END)
                length = re.search(rb"(?mi)^Content-Length:[ \t]*(\d+)", piece[:block_at])
                need, have = block_at + int(length[1]) if length else len(piece), 0
            pieces.append(piece)
            have += len(piece)
            if have >= need:
                done.append(_record(b"".join(pieces), block_at, need - block_at))
                size += have
                pieces = []
            if size > 1 << 22:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)
                done, size = [], 0
    if done:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of the compressed archives in a folder; revisits have a NULL payload."""
    lines = spark.read.option("lineSep", NEXT_RECORD).text(folder)
    return (lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
            .mapInArrow(_records, RECORD))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the payload size and digest of the response it refers to.

    Headers are shuffled by payload digest and joined to the original responses.
    Returns record_id, record_type, url, refers_to, payload_bytes and
    payload_digest; a revisit whose original is missing keeps its own digest and a NULL size.
    """
    headers = records.select("record_id", "record_type", "url", "refers_to", "digest",
                             F.octet_length("payload").cast("long").alias("size"),
                             F.sha2("payload", 256).alias("computed"))
    originals = (headers.where(F.col("record_type") == "response")
                 .groupBy(F.col("computed").alias("digest")).agg(F.max("size").alias("original_size")))
    revisits = (headers.where(F.col("record_type") == "revisit").join(originals, "digest", "left")
                .select("record_id", "record_type", "url", "refers_to",
                        F.col("original_size").alias("payload_bytes"), F.col("digest").alias("payload_digest")))
    return (headers.where(F.col("record_type") != "revisit")
            .select("record_id", "record_type", "url", "refers_to",
                    F.col("size").alias("payload_bytes"), F.col("computed").alias("payload_digest"))
            .unionByName(revisits))
