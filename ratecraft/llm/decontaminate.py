"""Benchmark passages inside documents.

Each benchmark item is compared with every run of as many words in every
document. A run and an item match when the weighted Jaccard similarity of
their five-word shingles (each weighted by how often it occurs) reaches 0.8.

Three steps keep that affordable and none of them loses a match:

- only runs that share a shingle with an item of their length are looked at;
- each such run gets a SimHash fingerprint. Items' fingerprints are cut into
  blocks of 8 bits and listed under every block value within
  ``radius // 8`` flips. Of 8 blocks at least one differs in so few bits if the
  whole differs in at most ``radius``, so all items within the radius are found;
- the exact similarity decides.

The radius itself is a choice: a run at similarity 0.8 differs from its item in
about 9 of 64 bits, in over 19 in one case of a thousand and in over 23
practically never; copies differ in none.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.licenses import SEPARATORS
from ratecraft.llm.words import find_words, runs, text_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCKS, BLOCK_BITS = 8, 8
# Items that tasks hold at once; a larger benchmark takes several passes.
PASS_ITEMS = 10_000
PASS_BYTES = 32 << 20
_RUNS_AT_ONCE = 1 << 15


def _window_fingerprints(shingles: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Fingerprints of the shingle runs ``[start, stop)``, whose starts ascend."""
    out = np.zeros(len(start), np.uint64)
    for at in range(0, len(start), _RUNS_AT_ONCE):
        a, b = start[at : at + _RUNS_AT_ONCE], stop[at : at + _RUNS_AT_ONCE]
        steps = np.zeros(int(b.max()) - int(a[0]) + 1, np.int64)
        np.add.at(steps, a - a[0], 1)
        np.add.at(steps, b - a[0], -1)
        needed = np.flatnonzero(np.cumsum(steps) > 0) + a[0]
        bits = np.unpackbits(shingles[needed].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums = np.zeros((len(needed) + 1, 64), np.int32)
        np.cumsum(bits, axis=0, out=sums[1:])
        lo = np.searchsorted(needed, a)
        ones = sums[lo + (b - a)] - sums[lo]
        out[at : at + len(a)] = np.packbits(2 * ones > (b - a)[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def _similarity(a: Counter, b: Counter) -> float:
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class _Items:
    """The items that have ``k``-word shingles, ready to be looked up."""

    def __init__(self, items: list[tuple[int, bytes]], k: int, radius: int):
        self.k, self.radius = k, radius
        self.ids = [i for i, _ in items]
        _, words = find_words([t for _, t in items], SEPARATORS)
        self.size = np.diff(words.first)
        h, inside = runs(words, k)
        owner = words.text[: len(h)]
        self.counts = [Counter(h[a : b - k + 1].tolist()) for a, b in zip(words.first[:-1], words.first[1:])]
        pairs = np.unique(np.stack([h[inside], self.size[owner[inside]].astype(np.uint64)]), axis=1)
        self.shingle, self.shingle_size = pairs[0], pairs[1].astype(np.int64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.shingle & np.uint64(0xFFFFF)).astype(np.int64)] = True
        self.prints = _window_fingerprints(h, words.first[:-1], words.first[1:] - k + 1)
        near = np.flatnonzero(np.bitwise_count(np.arange(1 << BLOCK_BITS)) <= radius // BLOCKS)
        keys = [
            ((self.size * BLOCKS + b)[:, None] << BLOCK_BITS) + (self._block(self.prints, b)[:, None] ^ near)
            for b in range(BLOCKS)
        ]
        key = np.concatenate([x.ravel() for x in keys])
        item = np.tile(np.repeat(np.arange(len(items)), len(near)), BLOCKS)
        order = np.argsort(key, kind="stable")
        self.key, self.item = key[order], item[order]

    @staticmethod
    def _block(prints: np.ndarray, b: int) -> np.ndarray:
        return ((prints >> np.uint64(b * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def within_radius(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (run, item) of equal size whose fingerprints are within the radius."""
        found = []
        for b in range(BLOCKS):
            key = ((size * BLOCKS + b) << BLOCK_BITS) + self._block(prints, b)
            lo, hi = np.searchsorted(self.key, key), np.searchsorted(self.key, key, "right")
            n = hi - lo
            run = np.repeat(np.arange(len(prints)), n)
            item = self.item[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo, n)]
            near = np.bitwise_count(prints[run] ^ self.prints[item]) <= self.radius
            found.append(run[near] * len(self.ids) + item[near])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.ids), pairs % len(self.ids)

    def matches(self, words, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, item id, first word, words and similarity of each text's best run per item."""
        h, inside = runs(words, self.k)
        at = np.flatnonzero(self.maybe[(h & np.uint64(0xFFFFF)).astype(np.int64)] & inside)
        lo, hi = np.searchsorted(self.shingle, h[at]), np.searchsorted(self.shingle, h[at], "right")
        at, n, lo = at[hi > lo], (hi - lo)[hi > lo], lo[hi > lo]
        place = np.repeat(at, n)
        sizes = self.shingle_size[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo, n)]
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for size in np.unique(sizes).tolist():
            hits = place[sizes == size]
            text = words.text[hits]
            begin, end = words.first[text], words.first[text + 1]
            # All runs of this size over a shared shingle; a shorter text is one run.
            first = np.maximum(hits - (size - self.k), begin)
            last = np.maximum(np.minimum(hits, end - size), begin)
            steps = np.zeros(int(last.max()) + 2, np.int64)
            np.add.at(steps, np.minimum(first, last), 1)
            np.add.at(steps, last + 1, -1)
            start = np.flatnonzero(np.cumsum(steps) > 0)
            stop = np.minimum(start + size, words.first[words.text[start] + 1]) - self.k + 1
            run, item = self.within_radius(_window_fingerprints(h, start, stop), size)
            for r, i in zip(run.tolist(), item.tolist()):
                a, b = int(start[r]), int(stop[r])
                similarity = _similarity(Counter(h[a:b].tolist()), self.counts[i])
                key = (int(words.text[a]), self.ids[i])
                found = (similarity, -(a - int(words.first[key[0]])), b - a + self.k - 1)
                if similarity >= threshold and found > best.get(key, (0.0, 0, 0)):
                    best[key] = found
        for (text, item_id), (similarity, start, size) in best.items():
            yield text, item_id, -start, size, similarity


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, bytes]]]:
    """The items in parts of bounded size."""
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    items = items.where("id is not null and text is not null").distinct()
    size = items.agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("bytes")).first()
    n = max(math.ceil(size["n"] / PASS_ITEMS), math.ceil((size["bytes"] or 0) / PASS_BYTES))
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == i)
        yield [(r["id"], bytes(r["text"]).lower()) for r in part.collect()]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = SIMILARITY,
    radius: int = RADIUS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: each document's best run for each item it holds.

    Words are runs of letters and digits, A-Z lower-cased, so changed
    punctuation does not hide a passage. An item of fewer than five words is
    one shingle. Null or empty texts on either side match nothing; of items
    that share an id each is searched for; repeated documents are reported
    each; empty tables give an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    names = ["item_id", "similarity", "first_word", "n_words"]

    def search(items: list[tuple[int, bytes]]):
        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = np.diff(find_words([t for _, t in items], SEPARATORS)[1].first)
            by_length = {
                k: _Items([x for x, n in zip(items, sizes) if min(n, SHINGLE_WORDS) == k], k, radius)
                for k in {min(int(n), SHINGLE_WORDS) for n in sizes} - {0}
            }
            for batch in batches:
                for at, texts in text_groups(batch, "text"):
                    _, words = find_words([t and t.lower() for t in texts], SEPARATORS)
                    found = [m for x in by_length.values() for m in x.matches(words, threshold)]
                    if found:
                        text, item, first, n, similarity = zip(*found)
                        ids = batch.column(0).take(pa.array([at + i for i in text]))
                        yield pa.record_batch(
                            [ids, pa.array(item), pa.array(similarity), pa.array(first), pa.array(n)], ["doc_id", *names]
                        )

        return rows.mapInArrow(compute, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark, item_id_col, item_text_col):
        found = found.unionByName(search(items))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` (a table keyed by ``doc_id``) that hold no benchmark passage."""
    return docs.join(find_leaks(docs, benchmark, **options).select("doc_id").distinct(), "doc_id", "left_anti")
