"""Web archives (WARC) in which a payload is stored once.

``write_captures`` writes a response record for each page. ``deduplicate``
reads archives, finds records with equal payloads by their digests, and writes
new archives where all but one of them are revisit records: headers that point
to the original. ``resolve`` joins revisits to their originals again.

Records end with two line breaks. Spark's text source writes and reads them with
that as its line separator, so archives go through the cluster's file system
and its commit protocol like any table. Each file is one gzip stream.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custrelay.llm.tables import written

END = b"\r\n\r\n"
RESPONSE, REVISIT = "response", "revisit"
# Payloads of fewer bytes are always stored.
MIN_BYTES = 0
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(r"<urn:record:(-?\d*)>")
_UNSAFE = re.compile(rb"[^\x21-\x7E]")
# Records handed on together.
_BATCH_BYTES = 4 << 20

RECORD = ("record_id long, record_type string, uri string, payload_digest string, payload_bytes long, "
          "refers_to long, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: int | None, uri: str | None, payload: bytes, digest: str, date: str,
                  refers_to: int | None = None, revisit: bool = False) -> bytes:
    """One record without the line breaks that end it; a revisit has no payload.

    Bytes of ``uri`` that an address may not hold are percent-encoded.
    """
    name = lambda i: f"<urn:record:{'' if i is None else i}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    head = {"WARC-Type": REVISIT if revisit else RESPONSE, "WARC-Record-ID": name(record_id), "WARC-Date": date,
            "WARC-Target-URI": uri if uri is None else _UNSAFE.sub(lambda m: b"%%%02X" % m[0][0], uri.encode()).decode(),
            "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Profile": _PROFILE if revisit else None,
            "WARC-Refers-To": name(refers_to) if revisit else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = [f"{k}: {v}" for k, v in head.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + block


def parse_records(fragments: Iterator[bytes]) -> Iterator[dict]:
    """Records of archives that were split at ``END``; holds one record at a time."""
    buffer, stopped = bytearray(), False

    def fill(size: int) -> bool:
        nonlocal stopped
        parts, held = [], len(buffer)
        while held < size and not stopped:
            part = next(fragments, None)
            stopped = part is None
            if not stopped:
                parts += [part, END]
                held += len(part) + len(END)
        buffer.extend(b"".join(parts))
        return held >= size

    while fill(2):
        if buffer.startswith(b"\r\n"):
            del buffer[:2]  # a file whose last payload ends with a line break leaves some over
            continue
        while (at := buffer.find(END)) < 0:
            if not fill(len(buffer) + 1):
                raise ValueError("an archive ends inside a record's headers")
        first, *lines = bytes(buffer[:at]).decode().split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"no record starts with {first[:40]!r}")
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(head["content-length"])
        start = at + len(END)
        if not fill(start + size + len(END)):
            raise ValueError("an archive ends inside a record")
        block = bytes(buffer[start:start + size])
        del buffer[:start + size + len(END)]
        payload = block.partition(END)[2] if head.get("content-type", "").startswith("application/http") else block
        number = lambda key: int(m[1]) if (m := _ID.fullmatch(head.get(key, ""))) and m[1] else None
        yield {"record_id": number("warc-record-id"), "record_type": head["warc-type"], "uri": head.get("warc-target-uri"),
               "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:"), "payload_bytes": len(payload),
               "refers_to": number("warc-refers-to"), "payload": payload}


def _write(records: DataFrame, folder: str) -> None:
    """Write the binary column ``record``; existing folders are refused."""
    records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", END.decode()) \
        .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder)


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def write_captures(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """A response record for each row of ``pages`` (``page_id, url, html``); a null html is empty."""
    date = date or _now()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = zip(*(c.to_pylist() for c in batch.slice(first, 256).columns))
                records = [format_record(i, url, p or b"", payload_digest(p or b""), date) for i, url, p in rows]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    rows = pages.select(F.col("page_id").cast("long"), "url", F.col("html").cast("binary"))
    _write(rows.mapInArrow(run, "record binary"), folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the gzip archives in a folder, see ``RECORD``; without ``payloads`` that column is null."""
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("uri", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for record in parse_records(f.as_py() for batch in batches for f in batch.column(0)):
            if not payloads:
                record["payload"] = None
            rows.append(record)
            size += 500 + len(record["payload"] or b"")
            if size > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    fragments = spark.read.option("lineSep", END.decode()).text(folder)
    return fragments.select(F.col("value").cast("binary")).mapInArrow(run, RECORD)


def deduplicate(spark: SparkSession, source: str, folder: str, min_bytes: int = MIN_BYTES, date: str | None = None) -> None:
    """Write the records of the archives in ``source`` again, each payload once, with fresh headers.

    Of records with equal payloads of at least ``min_bytes``, the one with the
    smallest id stays a response and the others become revisits of it. Only
    digests that occur more than once are joined, and only headers are shuffled
    to find them. Repeated records with the smallest id all stay responses, and
    so do records whose ids are all null.
    """
    date = date or _now()
    heads = read_archives(spark, source, payloads=False).filter(F.col("payload_bytes") >= min_bytes)
    originals = written(heads.groupBy("payload_digest").agg(F.min("record_id").alias("original"), F.count(F.lit(1)).alias("n"))
                        .filter("n > 1 AND original IS NOT NULL").drop("n"), "original-records")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256).to_pylist()
                records = [format_record(r["record_id"], r["uri"], r["payload"], r["payload_digest"], date, r["original"],
                                         r["original"] is not None) for r in rows]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    again = (F.col("payload_bytes") >= min_bytes) & ~F.col("record_id").eqNullSafe(F.col("original"))
    records = read_archives(spark, source).join(originals, "payload_digest", "left").select(
        "record_id", "uri", "payload_digest", F.when(again, F.col("original")).alias("original"),
        F.when(F.coalesce(again & F.col("original").isNotNull(), F.lit(False)), F.lit(b"")).otherwise(F.col("payload")).alias("payload"))
    _write(records.mapInArrow(run, "record binary"), folder)


def resolve(records: DataFrame) -> DataFrame:
    """``records`` without payloads, revisits with the size and id of the response that holds theirs.

    Headers meet by digest. A revisit whose response is not among the records
    keeps its own reference and has no size.
    """
    columns = ["record_id", "record_type", "uri", "payload_digest", "payload_bytes", "refers_to"]
    responses = records.filter(F.col("record_type") == RESPONSE)
    originals = responses.groupBy("payload_digest").agg(F.min("record_id").alias("_id"), F.max("payload_bytes").alias("_bytes"))
    revisits = records.filter(F.col("record_type") == REVISIT).join(originals, "payload_digest", "left") \
        .withColumns({"payload_bytes": F.col("_bytes"), "refers_to": F.coalesce("_id", "refers_to")})
    return responses.select(*columns).unionByName(revisits.select(*columns))
