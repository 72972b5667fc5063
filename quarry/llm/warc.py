"""WARC archives compressed with a shared zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary; every
record then is a frame of its own, so a reader can start at any record.  A
page whose payload another page already brought is stored as a revisit: its
headers name the earlier record and no payload is repeated.

Archives are written by Spark's text writer, one per task, and so go to any
file system and appear only when their task has succeeded.  The writer puts a
separator after each row; here it is an empty skippable frame, which readers
of the format pass over.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import struct
import urllib.parse
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, trained_dictionary
from quarry.session import staged, work_path

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
REVISIT_FROM = 100  # payloads of fewer bytes are always stored
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit (``refers_to`` given) carries no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Date": date,
               "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
               "Content-Type": "application/http; msgtype=response",
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Length": str(len(block))}
    if url is not None:
        headers["WARC-Target-URI"] = urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if revisit:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write one record per page into archives under ``path``.

    Of pages with equal payloads of ``REVISIT_FROM`` bytes or more, those with
    the smallest page_id are responses and the others revisit them.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = staged(records.filter(F.octet_length("payload") >= REVISIT_FROM).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).filter("pages > 1").drop("pages"), "firsts")
    told = records.join(firsts, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))).drop("first")

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = None
        for batch in batches:
            found = [record_bytes(None if pd.isna(r.page_id) else int(r.page_id), r.url, bytes(r.payload), r.digest,
                                  None if pd.isna(r.refers_to) else int(r.refers_to), date)
                     for r in batch.itertuples(index=False)]
            lead = []
            if compressor is None and found:
                dictionary = trained_dictionary(found[:500])
                compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
                lead = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
            yield pd.DataFrame({"frame": lead + [compressor.compress(r) for r in found]})

    columns = told.select("page_id", "url", "payload", "digest", "refers_to")
    (columns.mapInPandas(frames, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).text(path))


def archive_records(data: bytes) -> Iterator[bytes]:
    """The records of one archive, each decoded from its own frame."""
    dictionary, at, feed = None, 0, 1 << 16
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
        if magic in SKIPPABLE_MAGIC:
            if magic == DICTIONARY_MAGIC and at == 0:
                dictionary = zstandard.ZstdCompressionDict(data[8:8 + size])
            at += 8 + size
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(data[at:at + feed]))
            at += feed
        at -= len(frame.unused_data) + max(0, at - len(data))
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Check a record's headers, lengths and digest; return the fields of ``RECORD``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
    length = int(fields["content-length"])
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"malformed record {fields.get('warc-record-id')}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
    ids = [fields.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("warc-record-id", "warc-refers-to")]
    page_id, refers_to = (int(i) if i else None for i in ids)
    return page_id, size, digest, kind, refers_to


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``; a damaged one stops the job."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                found = pd.DataFrame([parse_record(r) for r in archive_records(bytes(data))],
                                     columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into archives and read them back."""
    path = work_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path, dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return read_archives(spark, path)
