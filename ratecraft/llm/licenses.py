"""License scans: phrases that name a license, and text blocks that contain a license template.

A template is contained in a text when a window, a run of words a few times as
long as the template, has at least a given share of the template's different
words, and its marks. Where lines break does not matter, and long texts do not
match by chance. All such pairs are found exactly, by a set-similarity join
with three filters. Words are put in order of how many lines of the whole
corpus hold them, rarest first:

- prefix: a window that misses all of a template's rarest words, one more than
  it may lack, cannot reach the threshold, so only the blocks of text around
  such words are looked at;
- length: nor can a block with too few template words;
- position: nor one where too few words follow the first that both share.

Templates are few and small; only their words are counted, so what tasks
receive is bounded by the templates, not by the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.words import Words, find_words, text_groups, word_hash

# Everything in ASCII but digits and lower-case letters, as texts are lower-cased first.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Usual wordings of license notices, by label. Notices of other licenses share most of the words, so each
# wording has marks, words in a row that must all be there; "|" is between two forms of one mark.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ["apache", "version 2|license 2"]),
    ("mit", "Released under the MIT License", ["mit license|under the mit"]),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ["copy of this software"],
    ),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", []),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ["mozilla public license", "v 2|version 2|license 2"],
    ),
    (
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ["gnu general public license", "version 3|license 3"],
    ),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ["by nc 4|by nc version 4"]),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ["by sa 4|by sa version 4"]),
]
THRESHOLD = 0.8
# Words of a window for each different word of the template.
WINDOW = 3


def _template_words(text: str) -> list[str]:
    buffer, words = find_words([text.lower().encode()], SEPARATORS)
    return sorted({buffer[a:b].decode() for a, b in zip(words.start.tolist(), words.end.tolist())})


class _Vocabulary:
    """Word numbers for a fixed, small set of words; -1 for all others."""

    def __init__(self, words: list[str]):
        self.words = words
        hashes = np.array([word_hash(w) for w in words], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)] = True

    def numbers(self, h: np.ndarray) -> np.ndarray:
        out = np.full(len(h), -1, np.int64)
        at = np.flatnonzero(self.maybe[(h & np.uint64(0xFFFF)).astype(np.int64)])
        slot = np.minimum(np.searchsorted(self.hashes, h[at]), len(self.hashes) - 1)
        same = self.hashes[slot] == h[at]
        out[at[same]] = self.order[slot[same]]
        return out


def _read(texts: list[bytes | None], vocabulary: _Vocabulary):
    """Words, their numbers, and the line of each numbered word."""
    buffer, words = find_words([t and t.lower() for t in texts], SEPARATORS)
    number = vocabulary.numbers(words.hash)
    known = np.flatnonzero(number >= 0)
    line = np.searchsorted(np.flatnonzero(np.frombuffer(buffer, np.uint8) == 10), words.start[known])
    return words, number, known, line


def block_counts(docs: DataFrame, words: list[str], text_col: str = "text") -> dict[str, int]:
    """In how many lines of all documents each of a few ``words`` occurs."""
    vocabulary = _Vocabulary(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, texts in text_groups(batch, "text"):
                _, number, known, line = _read(texts, vocabulary)
                pairs = np.unique(line * len(words) + number[known])
                total += np.bincount(pairs % len(words), minlength=len(words))
        yield pa.record_batch([pa.array(range(len(words)), pa.int64()), pa.array(total)], ["word", "n"])

    rows = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "word long, n long")
    found = {r["word"]: r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: found.get(i, 0) for i, w in enumerate(words)}


def _row_ends(at_word: np.ndarray, ranks: np.ndarray, form: list[int]) -> np.ndarray:
    """Where in ``ranks`` the last word of ``form`` stands, with the others right before it."""
    n = max(len(ranks) - len(form) + 1, 0)
    hit = at_word[len(form) - 1 :][:n] - at_word[:n] == len(form) - 1
    for i, rank in enumerate(form):
        hit &= ranks[i : i + n] == rank
    return np.flatnonzero(hit) + len(form) - 1


def _most_shared(
    at_word: np.ndarray, ranks: np.ndarray, words: frozenset[int], marks: list[list[list[int]]], length: int
) -> int:
    """The most different ``words`` in a window of ``length`` words that has all ``marks``."""

    def within(ends: np.ndarray, size: int) -> np.ndarray:
        """For the window up to each place, whether it holds one of the rows of ``size`` words with these ends."""
        begin = np.full(len(ranks), -length)
        begin[ends] = at_word[ends] - size + 1
        return np.maximum.accumulate(begin) > at_word - length

    shared = np.zeros(len(ranks), np.int64)
    for word in words:
        shared += within(np.flatnonzero(ranks == word), 1)
    for forms in marks:
        shared *= np.any([within(_row_ends(at_word, ranks, form), len(form)) for form in forms], axis=0)
    return int(shared.max(initial=0))


class _Join:
    """Templates as sets of word ranks (0 is the rarest), indexed by their prefixes."""

    def __init__(self, templates: list[tuple[str, str, list[str]]], ranked: list[str], threshold: float):
        rank = {w: i for i, w in enumerate(ranked)}
        self.sets, self.by_prefix = [], defaultdict(list)
        for label, text, marks in templates:
            members = sorted(rank[w] for w in _template_words(text))
            if not members:
                continue
            need = max(1, math.ceil(threshold * len(members) - 1e-9))
            for at, r in enumerate(members[: len(members) - need + 1]):
                self.by_prefix[r].append((len(self.sets), at))
            forms = [[[rank[w] for w in form.split()] for form in mark.split("|")] for mark in marks]
            self.sets.append((label, frozenset(members), need, forms))
        self.reach = WINDOW * max((len(words) for _, words, _, _ in self.sets), default=0)
        self.in_prefix = np.zeros(len(ranked), bool)
        self.in_prefix[np.array(list(self.by_prefix), np.int64)] = True

    def blocks(self, words: Words, number: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text and range in ``known`` of each block around prefix words; every window with one lies in a block."""
        hits = known[self.in_prefix[number[known]]]
        text = words.text[hits]
        begin = np.maximum(hits - self.reach + 1, words.first[text])
        end = np.minimum(hits + self.reach, words.first[text + 1])
        opens = np.flatnonzero(begin >= np.append(0, end[:-1])) if len(hits) else hits
        closes = np.append(opens[1:], len(hits))[: len(opens)] - 1
        lo, hi = np.searchsorted(known, begin[opens]), np.searchsorted(known, end[closes])
        yield from zip(text[opens].tolist(), lo.tolist(), hi.tolist())

    def matches(self, at_word: np.ndarray, ranks: np.ndarray) -> Iterator[tuple[str, float]]:
        """Label and containment of every template in a block, given its ranked words and their places."""
        block = np.unique(ranks).tolist()
        seen, members = set(), set(block)
        for j, r in enumerate(block):
            for t, at in self.by_prefix.get(r, ()):
                if t in seen:
                    continue
                seen.add(t)
                label, words, need, marks = self.sets[t]
                if len(block) < need or min(len(words) - at, len(block) - j) < need:
                    continue
                if len(words & members) < need:
                    continue
                shared = _most_shared(at_word, ranks, words, marks, WINDOW * len(words))
                if shared >= need:
                    yield label, shared / len(words)


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str, list[str]]] = TEMPLATES,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: its words, the places of license phrases, and all license labels.

    ``n_words``; ``n_base``, places where a phrase's words stand in a row, with
    ``first_word`` and ``last_word``, the first and last such place (null if
    none); ``base_labels`` from phrases and ``labels`` from phrases and
    templates, comma-joined; ``score``, the largest containment of a template
    that reaches ``threshold``, else 0. Null and empty texts have no words and
    no labels; repeated rows are scanned each; an empty table gives an empty
    result.
    """
    phrases = [([word_hash(w) for w in phrase.split()], label) for phrase, label in PHRASES.items()]
    vocabulary_words = sorted({w for _, text, marks in templates for w in _template_words(" ".join([text, *marks]))})
    counts = block_counts(docs, vocabulary_words, text_col) if vocabulary_words else {}
    ranked = sorted(vocabulary_words, key=lambda w: (counts[w], w))
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(ranked)
        join = _Join(templates, ranked, threshold)
        for batch in batches:
            for at, texts in text_groups(batch, "text"):
                words, number, known, _ = _read(texts, vocabulary)
                places, base, labels, score = defaultdict(list), defaultdict(set), defaultdict(set), defaultdict(float)
                for hashes, label in phrases:
                    n = max(len(words.hash) - len(hashes) + 1, 0)
                    hit = words.text[:n] == words.text[len(hashes) - 1 :][:n]
                    for i, h in enumerate(hashes):
                        hit &= words.hash[i : i + n] == np.uint64(h)
                    for w in np.flatnonzero(hit).tolist():
                        text = int(words.text[w])
                        places[text].append(w - int(words.first[text]))
                        base[text].add(label)
                for text, a, b in join.blocks(words, number, known):
                    for label, share in join.matches(known[a:b], number[known[a:b]]):
                        labels[text].add(label)
                        score[text] = max(score[text], share)
                n_words = np.diff(words.first)
                rows = [
                    (
                        int(n_words[i]),
                        len(places[i]) if i in places else 0,
                        min(places[i]) if i in places else None,
                        max(places[i]) if i in places else None,
                        ",".join(sorted(base.get(i, ()))),
                        ",".join(sorted(base.get(i, set()) | labels.get(i, set()))),
                        score.get(i, 0.0),
                    )
                    for i in range(len(texts))
                ]
                kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                found = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), *found], ["doc_id", *names])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(
        compute,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
