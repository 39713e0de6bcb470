"""Word probabilities against all label sequences, and accuracy on texts that training never saw."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from ratecraft.llm.language import fit_chain, has_letter, identify_languages, label_chances, learn_languages

# Made-up languages: each builds words from its own syllables and shares some short words.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "ber", "mi"], "cc": ["é", "eau", "to", "ç"]}


def made_up_text(lang: str, rng, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words))


def test_chances_equal_sums_over_all_label_sequences():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 7):
        scores, move = rng.normal(size=(n, 3)), rng.normal(size=(3, 3))
        starts = rng.random(n) < 0.3
        starts[0] = True
        chances, pairs, total = np.zeros((n, 3)), np.zeros((3, 3)), 0.0
        for labels in itertools.product(range(3), repeat=n):
            linked = [(a, b) for a, b, s in zip(labels, labels[1:], starts[1:]) if not s]
            weight = np.exp(sum(scores[i, x] for i, x in enumerate(labels)) + sum(move[p] for p in linked))
            total += weight
            for i, x in enumerate(labels):
                chances[i, x] += weight
            for p in linked:
                pairs[p] += weight
        got, expected = label_chances(scores, move, starts)
        assert got == pytest.approx(chances / total) and expected == pytest.approx(pairs / total)


def test_held_out_texts_and_switches(spark):
    rng = np.random.default_rng(2)
    row = lambda i, lang: (i, made_up_text(lang, rng, int(rng.integers(5, 60))), lang)
    train = [row(i, list(SYLLABLES)[i % 3]) for i in range(120)] + [(120, None, "aa"), (121, "!!", "bb"), (122, "ka", None)]
    model = learn_languages(spark.createDataFrame(train, "doc_id bigint, text string, lang string"))
    test = [row(i, list(SYLLABLES)[i % 3]) for i in range(90)]
    mixed = made_up_text("aa", rng, 30) + ". " + made_up_text("bb", rng, 20)
    odd = [(90, None, None), (91, "12 — 3!", None), (92, "", None), (93, mixed, None), (93, mixed, None)]
    docs = spark.createDataFrame(test + odd, "doc_id bigint, text string, score string")
    rows = identify_languages(docs, model).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == 95 and np.mean([got[i]["lang_pred"] == lang for i, _, lang in test]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert {(got[i]["lang_pred"], got[i]["score"], len(got[i]["spans"])) for i in (90, 91, 92)} == {("und", 0.0, 0)}
    spans = got[93]["spans"]
    assert got[93]["lang_pred"] == "aa" and sum(s["words"] for s in spans) == 50
    assert sum(s["words"] for s in spans if s["lang"] == "bb") == pytest.approx(20, abs=3)


def test_no_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id bigint, text string, lang string")
    assert [r["lang_pred"] for r in identify_languages(docs, learn_languages(docs)).collect()] == ["und"]
    assert fit_chain([], []).labels == []


@pytest.mark.parametrize("text, found", [("é", True), ("漢", True), ("— …", False), ("1 a", True), ("", False), (None, False)])
def test_letters(text, found):
    assert has_letter(text and text.encode()) == found
