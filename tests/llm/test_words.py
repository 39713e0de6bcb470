"""Word positions and hashes against splitting in Python."""

from __future__ import annotations

import random

from ratecraft.llm import words
from ratecraft.llm.words import find_words, runs, word_hash


def test_words_of_mixed_texts(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 64)
    rng = random.Random(1)
    texts = [None, b"", b"  ", b"a", "é\tü 漢".encode(), b"x" * 1000 + b" y"]
    texts += [bytes(rng.choices(b"ab \n\t", k=rng.randrange(300))) for _ in range(50)]
    buffer, found = find_words(texts)
    cut = [buffer[a:b] for a, b in zip(found.start, found.end)]
    for i, t in enumerate(texts):
        assert cut[found.first[i] : found.first[i + 1]] == (t or b"").split()
    hashes = {}
    for w, h in zip(cut, found.hash.tolist()):
        assert hashes.setdefault(w, h) == h == word_hash(w.decode())
    assert len(set(hashes.values())) == len(hashes)


def test_runs_stay_within_a_text():
    _, found = find_words([b"a b c d", b"c d", b"a b c"])
    h, inside = runs(found, 3)
    assert inside.tolist() == [True, True, False, False, False, False, True]
    assert h[0] == h[6] != h[1]
