"""Archives written and read back, and archives with faults."""

from __future__ import annotations

import hashlib

from ratecraft.llm import warc
from ratecraft.llm.warc import archive_digests, chunked, read_archives, read_records, unchunked, write_archives


def test_pages_and_revisits(spark, small_dir):
    big = "é<p>\r\n\r\nWARC/1.1\r\n</p>" * 9000
    texts = [None, "", "x", big, "a" * 1000, "a" * 999, "a" * 1000, "a" * 999, big, "a" * 1000, None, "0\r\n\r\n"]
    texts += [r["html"] for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("html").collect()]
    urls = [None, "http://a/\r\nX: y", "é", ""]
    rows = [(i, urls[i % 4], t, "z") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string").repartition(3)
    last = {t: i for i, t in enumerate(texts) if t and len(t.encode()) >= 1000}
    found = {r["page_id"]: tuple(r)[1:] for r in archive_digests(pages).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        data = (t or "").encode()
        refers = last[t] if last.get(t, i) != i else None
        kind = "response" if refers is None else "revisit"
        assert found[i] == (len(data), hashlib.sha1(data).hexdigest(), kind, refers)


def test_missing_segments_and_wrong_lengths_give_no_payload(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 100)
    folder = tmp_path / "faults"
    folder.mkdir()
    parts = {k: list(warc.page_records(k, "u", b"p" * 250, None, "d")) for k in range(5)}
    assert len(parts[0]) > 3
    # Made up faults: a lost middle, a lost end, a lost beginning, a wrong total.
    records = [*parts[0][::-1], *parts[1][:1], *parts[1][2:], *parts[2][:-1], *parts[3][1:]]
    records += [r.replace(b"Total-Length: ", b"Total-Length: 9") for r in parts[4]]
    (folder / "part-0.warc").write_bytes(b"".join(records))
    found = {r["record_id"]: r["payload"] for r in read_archives(spark, str(folder)).collect()}
    assert found == {f"<urn:page:{k}:1>": None if k else bytearray(b"p" * 250) for k in range(5)}


def test_chunk_framing():
    for payload in (b"", b"x", b"\r\n" * 50, bytes(range(256)) * 99):
        assert unchunked(chunked(payload, 7)) == payload
    assert unchunked(b"5;name=value\r\nhello\r\n0\r\n\r\n") == b"hello"
    for broken in (b"", b"5\r\nhel", b"zz\r\n", b"5\r\nhello\r\n", b"-1\r\n"):
        assert unchunked(broken) is None


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive_digests(pages).count() == 0
    write_archives(pages, str(tmp_path / "none"))


def test_archives_of_any_name_are_read(spark, tmp_path):
    # A made-up crawl archive with one record.
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1:>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "CRAWL-1.warc").write_bytes(record)
    (tmp_path / "_SUCCESS").write_bytes(b"")
    assert [bytes(r["block"]) for r in read_records(spark, str(tmp_path)).collect()] == [b"hi"]
