"""SimHash groups against a comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash
from itertools import combinations

from ratecraft.llm.components import components
from ratecraft.llm.simhash import covering_masks, linked_fingerprints, near_duplicates, one_of_each_group


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(keys: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest reachable key of each, by comparing all pairs."""
    label = {i: i for i in keys}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(keys, 2):
            if (keys[a] ^ keys[b]).bit_count() <= radius and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_every_close_pair_shares_a_table():
    masks = [m % (1 << 64) for m in covering_masks(2)]
    assert len(masks) == 7
    for i, j in combinations(range(64), 2):
        assert any(not m & (1 << i | 1 << j) for m in masks)
    assert all(30 <= m.bit_count() <= 40 for m in masks)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    prints = {0: 0, 1: (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(15):
            prints.setdefault(len(prints), value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    prints = {i: v for v, i in {v: i for i, v in reversed(prints.items())}.items()}
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in prints.items()]
    links = linked_fingerprints(spark.createDataFrame(rows, "fingerprint long, node long"), 2)
    found = {r["vertex"]: r["component"] for r in components(links, "node", "least").collect()}
    assert {i: found.get(i, i) for i in prints} == groups(prints, 2)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1200)] + [(5, 5), (None, 3), (7, None), (8, 7)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1200)}}


def test_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base.upper(), base + " more", None, "", " \n", "two words", "Two  words", "é É", "x" * 50_000, base.replace("word7 ", "other ")]
    docs = spark.createDataFrame([(i + 3, t, "a") for i, t in enumerate(texts)] + [(3, base, "b"), (None, base, "c")], "doc_id long, text string, component_id string")
    rows = near_duplicates(docs).collect()
    prints = {i + 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert len(rows) == len(texts) + 2
    expected = groups(prints, 2)
    for r in rows:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert r["fingerprint"] == f"{prints[r['doc_id']]:016x}"
            assert r["component_id"] == expected[r["doc_id"]]
    left = [r["doc_id"] for r in one_of_each_group(docs).collect()]
    assert sorted(i for i in left if i is not None) == sorted([3, *set(expected.values())])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
