"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import numpy as np
import pytest

from ratecraft.llm.periodic import collapse_runs, common_extension, find_runs, recompress, run_digests
from ratecraft.llm.words import find_words


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            start = max(end - q + 1, start + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def runs_of(texts: list[str]) -> list[list[tuple[int, int, int]]]:
    out = [[] for _ in texts]
    for text, *run in zip(*find_runs(find_words([t.encode() for t in texts])[1])):
        out[text].append(tuple(int(x) for x in run))
    return out


@pytest.mark.parametrize("seed", range(8))
def test_runs_of_random_texts(seed):
    rng = np.random.default_rng(seed)
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.integers(0, 5)):
            passage = rng.choice(list("abc"), rng.integers(1, 9)).tolist()
            parts += passage * int(rng.integers(1, 9)) + passage[: rng.integers(len(passage))]
        texts.append(" ".join(parts))
    assert runs_of(texts) == [plain_runs(t.split()) for t in texts]


def test_long_runs_and_neighbouring_texts():
    texts = ["x " * 5000, "x " * 7, "", "a b " * 3000 + "b", ("p " + "q " * 50) * 40, "x " * 5]
    assert runs_of(texts) == [
        [(0, 5000, 1)], [(0, 7, 1)], [], [(0, 6000, 2)],
        sorted([(0, 2040, 51)] + [(51 * i + 1, 50, 1) for i in range(40)]), [],
    ]


def test_extensions_by_grammar_are_exact():
    rng = np.random.default_rng(3)
    sequence = np.concatenate([np.tile(rng.integers(0, 4, 37), 30), rng.integers(0, 2, 500), np.zeros(300, int), [9]])
    a, b = rng.integers(0, len(sequence), (2, 400))
    a, b = a[a != b], b[a != b]
    got = common_extension(recompress(sequence), a, b)
    for i, j, k in zip(a, b, got):
        tail = min(len(sequence) - i, len(sequence) - j)
        differ = np.flatnonzero(sequence[i : i + tail] != sequence[j : j + tail])
        assert k == (differ[0] if len(differ) else tail)


def test_documents_and_digests(spark):
    # Made-up texts, with a repeated row, a null and an empty text.
    rows = [(1, "so a b\na b a b  a b end", "x"), (1, "so a b\na b a b  a b end", "x"), (2, None, "x"), (3, "", None), (4, "no " * 6 + "go " * 8, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    collapsed = collapse_runs(docs)
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapsed.collect()}
    assert got == {1: ([(1, 8, 2)], "so a b end"), 2: ([], ""), 3: ([], ""), 4: ([(0, 6, 1), (6, 8, 1)], "no go")}
    digests = {r["doc_id"]: r for r in run_digests(collapsed).collect()}
    assert [digests[4][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 6, 8, 1, 8000]
    assert [digests[2][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
    import hashlib

    assert digests[4]["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,8,1\n").hexdigest()
    assert digests[3]["runs_sha256"] == digests[3]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert collapse_runs(docs.limit(0)).count() == 0
