"""Numbered lines from delivered text files, split across several tasks."""

from __future__ import annotations
from ratecraft.sources.text import read_lines


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    # Made-up deliveries; the second file starts with a byte-order mark and
    # uses Windows line ends.
    first = [f"{u}::{u + 1}::4::{978300000 + u}" for u in range(1, 200)]
    second = ["\ufeff7::8::3.5::978300760", "bad line", "9::10::5::978300761"]
    (folder / "a.dat").write_text("\n".join(first) + "\n", encoding="utf-8")
    (folder / "b.dat").write_bytes(("\r\n".join(second) + "\r\n").encode("utf-8"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = read_lines(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file"].rsplit("/", 1)[-1], []).append((r["line_no"], r["line"]))
    assert sorted(by_file["a.dat"]) == list(enumerate(first, start=1))
    # The text source drops the byte-order mark itself; the parsers would too.
    want = [second[0].lstrip("\ufeff")] + second[1:]
    assert sorted(by_file["b.dat"]) == list(enumerate(want, start=1))
