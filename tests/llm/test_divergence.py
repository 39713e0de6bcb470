"""Source distances against sums over a dense matrix, and the whole job against a plain count."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratecraft.llm.divergence import SCALE, SLICE_BYTES, pair_distances, source_divergence, term_slices


@pytest.mark.parametrize("rows, columns, filled", [(1, 1, 1.0), (2, 5, 0.4), (7, 40, 0.1), (20, 3, 0.5), (13, 130, 0.02), (4, 9, 0.0)])
def test_pair_distances_equal_dense_sums(rows, columns, filled):
    rng = np.random.default_rng(rows)
    dense = np.where(rng.random((rows, columns)) < filled, rng.integers(10, 99, (rows, columns)), 0)
    empty = rng.integers(1, 9, rows)
    row, column = np.nonzero(dense)
    got = pair_distances(row, column, dense[row, column], empty, columns)
    shares = np.where(dense > 0, dense, empty[:, None])
    for a in range(rows):
        for b in range(a + 1, rows):
            assert got[a, b] == np.abs(shares[a] - shares[b]).sum()


def test_terms_of_long_texts():
    text = ("Ab1é-" * (SLICE_BYTES // 4) + "x" * (2 * SLICE_BYTES) + " End").encode()
    assert Counter(w for words in term_slices(text) for w in words) == Counter(re.findall(rb"[a-z\x80-\xff]+", text.lower()))


def plain_divergence(docs, least, top):
    groups, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    rows = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        counts = {s: c for (l, s), c in groups.items() if l == lang}
        share = lambda c: {t: 1 + SCALE * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        whole = share(sum(counts.values(), Counter()))
        shares = {s: share(c) for s, c in counts.items()}
        for s, p in shares.items():
            pairs = [(o, sum(abs(p[t] - q[t]) for t in kept)) for o, q in shares.items() if o != s]
            terms = [(t, p[t] - whole[t]) for t in kept if counts[s][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                rows |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items)}
    return rows


def test_job_equals_a_plain_count(spark):
    rng = np.random.default_rng(5)
    words = ["The", "the", "été", "a1b", "of", "zu", "Ärger", "x-y", "rare"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 9))), ["en", "fr", None][i % 3], [None, "s1", "s2", "s3"][rng.integers(4)]) for i in range(90)]
    docs += [docs[0], (90, None, "de", "s1"), (91, "", "de", "s9"), (92, "lonely", "xx", "s1")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string").selectExpr("*", "1 as term", "2 as n")
    got = [tuple(r) for r in source_divergence(frame, min_documents=4, top=3).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(docs, 4, 3)
    assert source_divergence(frame.limit(0)).count() == 0
