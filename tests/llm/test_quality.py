"""Measures and verdicts against a plain reading of each text."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ratecraft.llm.quality import MEASURES, host_verdicts, judge, keep_good


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
    )


def texts_of(small_dir, spark):
    odd = [None, "", " \n\t ", "x", "é\u00a0ü 漢", "a b c d e f g h " * 5, "same line\nsame line\n same line", "w " * 60_000, "#*$%&|<>", "a\x0bb\x0cc\rd"]
    return odd + [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]


def test_measures(spark, small_dir):
    texts = texts_of(small_dir, spark)
    rows = [(i, t, f"host{i % 3}", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    found = {r["doc_id"]: r for r in judge(docs).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        expected = plain_measures(t)
        assert tuple(found[i][m] for m in MEASURES) == expected, repr(t)[:80]
        failed = expected[0] < 20 or 100 * expected[4] > 30 * expected[0]
        assert found[i]["base_failed"] == failed
        assert not (failed and found[i]["kept"])


def test_a_bad_host_is_rejected_and_a_small_one_is_not(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    # One host fails nearly always; another has a single document, which fails.
    rows = [(i, bad if i % 20 else good, "bad") for i in range(200)]
    rows += [(1000 + i, good, f"h{i % 10}") for i in range(400)] + [(5000, bad, "new"), (5001, good, None), (5002, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in keep_good(docs).select("doc_id").collect()}
    assert kept == {*range(1000, 1400), 5001}


def test_rates_shrink_towards_all_hosts(spark):
    rows = [(f"h{i}", i % 4 == 0 and j % 2 == 0) for i in range(40) for j in range(50)] + [("one", True)]
    hosts = {r["host"]: r for r in host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert hosts["h4"]["failure_rate"] == pytest.approx(0.5, abs=0.03)
    assert 0.1 < hosts["one"]["failure_rate"] < 0.7


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_prior_recovers_how_much_hosts_differ(spark):
    # Made-up hosts with two documents each, whose failure rates follow a beta distribution of strength 4.
    import numpy as np

    rng = np.random.default_rng(6)
    failed = rng.random((30_000, 2)) < rng.beta(1.2, 2.8, 30_000)[:, None]
    rows = [(f"h{i}", bool(x)) for i, pair in enumerate(failed) for x in pair]
    measured = spark.createDataFrame(rows, "host string, failed boolean")
    clean = host_verdicts(measured).where("n_failed = 0").first()["failure_rate"]
    share = failed.mean()
    assert 2 * clean / (share - clean) == pytest.approx(4, rel=0.15)
    single = host_verdicts(measured.dropDuplicates(["host"])).agg({"failure_rate": "max"}).first()[0]
    assert single == pytest.approx(share, abs=0.02)
