"""Sampled segmentations against an enumeration of all, and exact decoding."""

from __future__ import annotations

import os
from collections import Counter
from math import exp, log
from zlib import crc32

import numpy as np
import pytest

from ratecraft.llm import segmentation
from ratecraft.llm.segmentation import Pieces, decode_pieces, sample_segmentations, sample_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["the cat", " a  b\n\tc é 漢 ▁x", "", None, "\x00\r\n", "ab" * 4000, "   ", "the cat"]


@pytest.fixture(scope="module")
def vocabulary():
    return Pieces(MODEL)


def every_way(vocabulary, text: bytes) -> dict[tuple[int, ...], float]:
    """All segmentations of ASCII letters and spaces with their probabilities."""
    of = {c: i for i, c in enumerate(vocabulary.content) if c and not i in set(vocabulary.of_byte.tolist())}
    ways: list[dict] = [{(): 0.0}] + [{} for _ in text]
    for end in range(1, len(text) + 1):
        for begin in range(end):
            if (piece := of.get(text[begin:end])) is not None:
                for way, weight in ways[begin].items():
                    ways[end][(*way, piece)] = weight + vocabulary.weight[piece]
    total = log(sum(exp(w) for w in ways[-1].values()))
    return {way: exp(w - total) for way, w in ways[-1].items()}


def test_samples_follow_the_distribution_without_replacement(vocabulary):
    expected = every_way(vocabulary, b" cat on")
    n = 6000
    found: dict[int, dict[int, tuple]] = {}
    for text, number, way, chance, _ in sample_texts(vocabulary, [b"cat on"] * n, np.arange(n), 3):
        found.setdefault(text, {})[number] = tuple(way.tolist())
        assert chance == pytest.approx(log(expected[tuple(way.tolist())]), abs=1e-9)
    assert all(len(set(f.values())) == 3 for f in found.values())
    first = Counter(f[1] for f in found.values())
    second = Counter(f[2] for f in found.values())
    for way, p in expected.items():
        assert first[way] / n == pytest.approx(p, abs=0.025)
        drawn_second = sum(q * p / (1 - q) for other, q in expected.items() if other != way)
        assert second[way] / n == pytest.approx(drawn_second, abs=0.025)


def test_long_words_follow_the_distribution(vocabulary, monkeypatch):
    monkeypatch.setattr(segmentation, "_LONG_WORD", 3)
    expected = every_way(vocabulary, b" cat9on")
    n = 6000
    found = Counter()
    for _, number, way, chance, _ in sample_texts(vocabulary, [b"cat9on"] * n, np.arange(n), 2):
        assert chance == pytest.approx(log(expected[tuple(way.tolist())]), abs=1e-9)
        found[number, tuple(way.tolist())] += 1
    for way, p in expected.items():
        assert found[1, way] / n == pytest.approx(p, abs=0.025)


def test_texts_without_spaces_are_drawn_alike_alone_and_among_others(vocabulary):
    # Texts made up for this test: Chinese characters, and letters that pieces cross everywhere.
    texts = ["".join(chr(0x4E00 + i * i % 20000) for i in range(20000)), "ab" * 20000, "=" * 300, "漢é9" * 50]
    data = [t.encode() for t in texts] + [b"unbroken" * 30] * 200
    together = list(sample_texts(vocabulary, data, np.arange(len(data)), 2))
    for t in range(len(texts)):
        alone = list(sample_texts(vocabulary, [data[t]], np.array([t]), 2))
        ways = [x[2].tolist() for x in together if x[0] == t]
        assert [x[2].tolist() for x in alone] == ways
        assert all(vocabulary.decode(w) == data[t] for w in ways)


def test_inclusion_weights_give_unbiased_totals(vocabulary):
    n = 4000
    ratios = [exp(p - q) for _, _, _, p, q in sample_texts(vocabulary, [b"cat on"] * n, np.arange(n), 3)]
    assert sum(ratios) / n == pytest.approx(1.0, abs=0.05)


def test_all_segmentations_are_found_when_there_are_few(vocabulary):
    expected = every_way(vocabulary, b" at")
    found = {tuple(w.tolist()): q for _, _, w, _, q in sample_texts(vocabulary, [b"at"], np.array([3]), 50)}
    assert set(found) == set(expected)
    assert set(found.values()) == {0.0}


def test_decoding_gives_the_text_back(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, sample string")
    rows = decode_pieces(sample_segmentations(docs, MODEL, 3), MODEL).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(TEXTS)))
    for r in rows:
        assert r["text"] == (TEXTS[r["doc_id"]] or "")
        assert r["decoded_crc32"] == crc32(r["text"].encode())
    assert sum(r["doc_id"] == 2 for r in rows) == 1


def test_the_draw_depends_on_the_key_only(spark):
    docs = spark.createDataFrame([(i, "some words to cut " * 5) for i in (5, 5, 6, None)], "doc_id long, text string")
    drawn = {}
    for r in sample_segmentations(docs.repartition(4), MODEL).collect():
        drawn.setdefault((r["doc_id"], r["sample"]), set()).add(tuple(r["piece_ids"]))
    assert all(len(x) == 1 for x in drawn.values()) and len(drawn) == 6
    assert drawn[5, 1] != drawn[6, 1]


def test_empty_table(spark):
    assert sample_segmentations(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
