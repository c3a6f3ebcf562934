"""Write captures of web pages as WARC files and put the records of each capture together again."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import batch

LEAST_REPEATED_BYTES = 1000
CAPTURES_PER_FILE = 2000
BATCH_BYTES = 4_000_000  # of record contents that a task holds at once

_END = "\r\n\r\n"
_RECORD = "type string, record_id string, capture string, refers_to string, url string, bytes long, digest string, content binary"
_RECORDS = pa.schema([("type", pa.string()), ("record_id", pa.string()), ("capture", pa.string()), ("refers_to", pa.string()),
                      ("url", pa.string()), ("bytes", pa.int64()), ("digest", pa.string()), ("content", pa.binary())])


def _record_id(kind: str, *names: Column) -> Column:
    """A stable URN in UUID form, so that a task that runs again writes the same record."""
    code = F.md5(F.concat_ws("|", F.lit(kind), *(F.coalesce(n.cast("string"), F.lit("")) for n in names)).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, Column | str | None], body: Column) -> Column:
    """A whole record but for its end; headers without a value are left out."""
    lines = [F.lit("WARC/1.1")] + [
        F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in headers.items()]
    return F.concat(F.concat_ws("\r\n", *lines, F.concat(F.lit("Content-Length: "), F.octet_length(body))), F.lit(_END), body)


def write_archives(pages: DataFrame, folder: str, written_at: datetime | None = None) -> None:
    """Write a request, a response or revisit, and a metadata record for each row of ``pages(page_id, url, html)``.

    Of equal payloads of LEAST_REPEATED_BYTES or more, the one with the largest page_id is stored and
    the others are revisits of it. A missing html is an empty payload. ``folder`` gets gzip files.
    """
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"), F.translate(F.coalesce(F.col("url").cast("string"), F.lit("")), "\r\n", "").alias("url"),
        payload.alias("html"), F.octet_length(payload).alias("bytes"), F.sha1(payload.cast("binary")).alias("digest"))
    stored = pages.where(F.col("bytes") >= LEAST_REPEATED_BYTES).groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("stored"), F.count(F.lit(1)).alias("uses")).where("uses > 1")
    pages = pages.join(stored, "digest", "left")

    capture = _record_id("response", F.col("page_id"), F.col("url"), F.col("digest"))
    target = _record_id("response", F.col("stored.page_id"), F.col("stored.url"), F.col("digest"))
    revisit = F.col("stored").isNotNull() & (capture != target)
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(_END))
    answer = _record({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": capture, **common,
        "WARC-Refers-To": F.when(revisit, target), "WARC-Refers-To-Target-URI": F.when(revisit, F.col("stored.url")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"), "Content-Type": "application/http;msgtype=response",
    }, F.concat(http, F.when(revisit, "").otherwise(F.col("html"))))
    asked = F.regexp_extract("url", "^[^:]*://([^/?#]*)([^#]*)", 1), F.regexp_extract("url", "^[^:]*://([^/?#]*)([^#]*)", 2)
    request = _record({
        "WARC-Type": "request", "WARC-Record-ID": _record_id("request", capture), "WARC-Concurrent-To": capture, **common,
        "Content-Type": "application/http;msgtype=request",
    }, F.concat(F.lit("GET "), asked[1], F.lit(" HTTP/1.1\r\nHost: "), asked[0], F.lit(_END)))
    about = _record({
        "WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", capture), "WARC-Concurrent-To": capture, **common,
        "Content-Type": "application/warc-fields",
    }, F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")))
    pages.select(F.explode(F.array(request, answer, about)).alias("value")).write.option("lineSep", _END).option(
        "compression", "gzip").option("maxRecordsPerFile", 3 * CAPTURES_PER_FILE).text(folder)


def _records_in(archive: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record, one at a time; lengths decide, so content may hold anything."""
    while archive.readline():
        headers = {}
        while line := archive.readline().decode().removesuffix("\r\n"):
            name, _, value = line.partition(": ")
            headers[name.lower()] = value
        yield headers, archive.read(int(headers["content-length"]))
        archive.read(len(_END))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the WARC files in ``folder``.

    ``capture`` is the id that the records of one capture share. ``bytes`` and ``digest`` describe the
    whole payload of a response, also for revisits, which carry none; ``content`` holds the payload of
    a response, and the block of other records.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for archive in b["content"]:
                rows, held = [], 0
                for headers, content in _records_in(gzip.GzipFile(fileobj=BytesIO(archive.as_py()))):
                    kind, size, digest = headers["warc-type"], len(content), None
                    if kind in ("response", "revisit"):
                        http, _, content = content.partition(b"\r\n\r\n")
                        size, digest = len(content), sha1(content).hexdigest()
                        if kind == "revisit":
                            size = int(http.lower().partition(b"content-length: ")[2].split(b"\r\n")[0])
                            digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    own = headers["warc-record-id"]
                    rows.append((kind, own, headers.get("warc-concurrent-to", own), headers.get("warc-refers-to"),
                                 headers.get("warc-target-uri"), size, digest, content))
                    held += len(content)
                    if held > BATCH_BYTES:
                        yield batch(_RECORDS, *zip(*rows, strict=True))
                        rows, held = [], 0
                if rows:
                    yield batch(_RECORDS, *zip(*rows, strict=True))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: ``capture, request, response, metadata``.

    Records find each other through their concurrent-to ids. A part without a record is null, and a
    record written twice counts once.
    """
    record = F.struct("type", "record_id", "refers_to", "url", "bytes", "digest", "content")
    part = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), record), ignorenulls=True)
    return records.groupBy("capture").agg(
        part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata"))


def capture_report(captures: DataFrame) -> DataFrame:
    """For each capture: page_id, payload_bytes, payload_digest, record_type and the page_id it refers to."""
    page = F.regexp_extract(F.col("metadata.content").cast("string"), r"page-id: (-?\d+)", 1)
    found = captures.select(
        "capture", F.when(page != "", page.cast("long")).alias("page_id"), F.col("response.bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        F.col("response.refers_to").alias("target"), F.col("response.url").alias("url")).checkpoint()
    targets = found.select(F.col("capture").alias("target"), F.col("page_id").alias("refers_to"))
    return found.join(targets, "target", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
