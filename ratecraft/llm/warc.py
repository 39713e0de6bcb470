"""Web archives (WARC files): writing pages and reading whole payloads back.

A page is stored as an HTTP response with a chunked body. Payloads that occur
more than once are stored once; the other pages become revisit records that
refer to it. A record longer than a limit is cut into segments: the first
keeps the record's type, the rest are continuation records with the first
one's id and a running number, and the last states the total length.

Reading turns that around: continuation records are grouped by the id of their
origin, put in order of their numbers, checked against the total length, and
the chunk framing is taken off.

Archives are written and read by Spark, so they can lie in any store it knows.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.storage import saved
from ratecraft.session import new_run_folder

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
REVISIT_MIN_BYTES = 1000
# Bounds an archive file, which one task reads.
RECORDS_PER_FILE = 20_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_RECORD_SCHEMA = (
    "record_id string, record_type string, uri string, refers_to string, "
    "origin_id string, segment long, total_length long, block binary"
)


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(c), c) for c in (payload[i : i + size] for i in range(0, len(payload), size))]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or null if it is cut short or not framed."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        at = line + 2
        if size <= 0:
            return b"".join(parts) if size == 0 else None
        if at + size + 2 > len(body):
            return None
        parts.append(body[at : at + size])
        at += size + 2


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response, without chunk framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [f"{k}: {v}\r\n" for k, v in headers if v is not None]
    return b"".join([b"WARC/1.1\r\n", *(x.encode() for x in lines), b"Content-Length: %d\r\n\r\n" % len(block), block, b"\r\n\r\n"])


def page_records(key: int, uri: str | None, payload: bytes, original: int | None, date: str) -> Iterator[bytes]:
    """The records of one page: a response in one or more segments, or a revisit."""
    name = lambda k, part=1: f"<urn:page:{k}:{part}>"
    uri = uri and " ".join(uri.split())
    about = [("WARC-Target-URI", uri or None), ("WARC-Date", date)]
    if original is not None:
        refers = [("WARC-Record-ID", name(key)), ("WARC-Type", "revisit"), ("WARC-Refers-To", name(original))]
        profile = ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        yield _record([*refers, profile, *about], _HTTP + b"\r\n")
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    n = -(-len(block) // SEGMENT_BYTES)
    for i in range(n):
        part = [("WARC-Record-ID", name(key, i + 1)), ("WARC-Type", "continuation" if i else "response")]
        if n > 1:
            part.append(("WARC-Segment-Number", i + 1))
        if i:
            part.append(("WARC-Segment-Origin-ID", name(key)))
        if i and i == n - 1:
            part.append(("WARC-Segment-Total-Length", len(block)))
        yield _record([*part, *about], block[i * SEGMENT_BYTES : (i + 1) * SEGMENT_BYTES])


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
) -> None:
    """Writes gzipped archives of ``pages`` below ``folder``, which must not exist yet.

    Of pages with equal payloads of at least 1000 bytes, that with the largest
    id is stored; the others refer to it. A null payload is empty; a null URL
    is left out; rows without an id are not written. Ids must be unique.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("key"),
        F.col(url_col).cast("string").alias("uri"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary")).alias("payload"),
    )
    digests = saved(
        rows.where(F.octet_length("payload") >= REVISIT_MIN_BYTES).select("key", F.sha1("payload").alias("digest")), "digests"
    )
    shared = digests.groupBy("digest").agg(F.max("key").alias("original"), F.min("key").alias("least"))
    revisits = (
        digests.join(shared.where("least < original"), "digest").where("key < original").select("key", "original")
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("key", "uri", "payload", "original"))):
                found = page_records(*(v.as_py() for v in row), date)
                # Spark ends every line with the record's last line feed.
                yield pa.record_batch([pa.array([r[:-1] for r in found], pa.binary())], ["record"])

    lines = rows.join(revisits, "key", "left").mapInArrow(records, "record binary")
    writer = lines.select(F.col("record").cast("string")).write
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression="gzip", lineSep="\n")


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of every record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives (gzipped or plain, of any name) in ``folder``, segments apart.

    A task holds one archive at a time as a whole, so archives must be under 2 GB.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "uri", "refers_to", "origin_id", "segment", "total_length", "block"]
        kinds = [pa.string()] * 5 + [pa.int64()] * 2 + [pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                stream = io.BytesIO(content.as_py())
                if stream.getbuffer()[:2] == b"\x1f\x8b":
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
                rows, size = [], 0
                for h, block in parse_records(stream):
                    number = lambda k: int(h[k]) if k in h else None
                    rows.append((
                        h.get("warc-record-id"), h.get("warc-type"), h.get("warc-target-uri"), h.get("warc-refers-to"),
                        h.get("warc-segment-origin-id"), number("warc-segment-number"), number("warc-segment-total-length"), block,
                    ))
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").load(folder)
    return files.select("content").mapInArrow(parse, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, record_type, uri, refers_to, payload`` of every response and revisit in ``folder``.

    Segmented responses are put together again. The payload is null for
    revisits, for records with a missing segment or a wrong total length, and
    for bodies whose chunk framing is broken. Only segmented records are
    shuffled.
    """
    records = read_records(spark, folder)
    whole = records.where("segment is null").select("record_id", "record_type", "uri", "refers_to", "block")
    parts = records.where("segment is not null")
    pieces = F.array_sort(F.collect_list(F.struct("segment", F.col("block").cast("string").alias("block"))))
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    joined = (
        parts.groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(first("record_type"), first("uri"), F.max("total_length").alias("total_length"), pieces.alias("pieces"))
        .withColumn("block", F.array_join("pieces.block", "").cast("binary"))
    )
    complete = F.element_at("pieces.segment", -1) == F.size("pieces")
    complete &= F.octet_length("block") == F.col("total_length")
    joined = joined.select(
        "record_id", "record_type", "uri", F.lit(None).cast("string").alias("refers_to"), F.when(complete, F.col("block")).alias("block")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("record_type").to_pylist(), batch.column("block"))
            payloads = [http_payload(b.as_py()) if b.is_valid and kind == "response" else None for kind, b in rows]
            yield pa.record_batch([*batch.columns[:4], pa.array(payloads, pa.binary())], [*batch.schema.names[:4], "payload"])

    return whole.unionByName(joined).mapInArrow(
        decode, "record_id string, record_type string, uri string, refers_to string, payload binary"
    )


def archive_digests(pages: DataFrame) -> DataFrame:
    """Archives ``pages``, reads the archives back and gives one row per page.

    ``page_id, payload_bytes, payload_digest`` (hex SHA-1), ``record_type`` and
    ``refers_to``, the page that holds a revisit's payload.
    """
    spark = pages.sparkSession
    folder = f"{new_run_folder(spark, 'archives')}/warc"
    write_archives(pages, folder)
    page = lambda c: F.regexp_extract(c, r":(-?\d+):", 1).cast("long")
    found = saved(
        read_archives(spark, folder).select(
            page("record_id").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
        ),
        "records",
    )
    stored = found.where("record_type = 'response'")
    # Only revisits look up a payload, so responses, which refer to nothing, don't pile up under a null key.
    payload = stored.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = found.where("refers_to is not null").drop("payload_bytes", "payload_digest")
    return stored.unionByName(revisits.join(payload, "refers_to", "left")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
