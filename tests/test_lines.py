"""Parsing delivered lines: field rules, quarantine and idempotent loads."""

from __future__ import annotations

import pytest

from ratecraft.operators.facts import merge_catalogue
from ratecraft.sources.tables import MOVIES_SCHEMA

LINE_SCHEMA = "file string, line_no bigint, line string"


def _lines(spark, texts):
    return spark.createDataFrame([("f.dat", i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def test_merge_catalogue(spark):
    movies = spark.createDataFrame([(1, "A (2000)", "x"), (1, "A (2000)", "x"), (2, None, "y"), (3, "C", None), (4, "D", "z")], MOVIES_SCHEMA)
    # Made-up catalogue entries, out of order.
    entries = [
        ("b", 1, 1, "B (2001)", ""), ("a", 9, 1, "old", "w"), ("a", 1, 2, "", "y"), ("a", 2, 5, "", ""), ("a", 3, 6, "N", ""), ("a", 10, 4, "d", "z"), ("b", 2, 4, "D", ""),
    ]
    delivered = spark.createDataFrame(entries, "file string, line_no long, movie_id long, title string, genres string")
    merged = merge_catalogue(movies, delivered)
    assert sorted(map(tuple, merged.collect())) == [
        (1, "B (2001)", "w", "changed"), (2, None, "y", "same"), (3, "C", None, "same"), (4, "D", "z", "same"), (5, "", "", "new"), (6, "N", "", "new"),
    ]
    again = merge_catalogue(merged.drop("change"), delivered)
    assert {r["change"] for r in again.collect()} == {"same"}
