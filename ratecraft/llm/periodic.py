"""Stretches of text that repeat one passage again and again.

A run is a stretch of words with smallest period ``q`` that holds at least
four periods and cannot be extended. Wherever it lies, four neighbouring
multiples of ``q`` fall into it, so words are only compared at multiples of each
period (a harmonic number of places). Places that pass are extended exactly in
both directions with a grammar of the texts, built by recompression: equal
neighbours become one symbol, then certain pairs do, until little is left
(Jeż 2015). Equal stretches get equal symbols except at their ends, so two places
are compared symbol by symbol in few steps, however long the passage.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.words import Words, find_words, mixed, text_groups

MIN_WORDS, MIN_PERIODS = 6, 4
# Recompression ends when this many symbols are left.
FEW_SYMBOLS = 32

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: each text's runs in order, and its words without the repeats.

    Of every run the first period stays. Words are joined by one space. A null
    or empty text has no runs and collapses to an empty text; copies of a
    document are treated alike. Words are told apart by 64-bit hashes.
    """

    def collapse(batches):
        for batch in batches:
            for at, texts in text_groups(batch, "text"):
                runs, collapsed = _collapse_group(texts)
                ids = batch.column("doc_id").slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([ids, runs, collapsed], ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {id_type}, runs {RUNS_TYPE}, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One row per document of ``collapse_runs``: the run with most periods, and digests of all runs and of the text.

    Of runs with equally many periods the first, then the shortest period, is
    shown; without a run its columns are null.
    """
    run = "struct<start:bigint,length:bigint,period:bigint>"
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    top = F.reduce("runs", F.lit(None).cast(run), lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    return collapsed.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _collapse_group(texts: list[bytes | None]) -> tuple[pa.Array, pa.Array]:
    _, words = find_words(texts)
    text, start, length, period = find_runs(words)
    collapsed = [b" ".join((t or b"").split()) for t in texts]
    for i in np.unique(text):
        mine = text == i
        steps = np.zeros(words.first[i + 1] - words.first[i] + 1, np.int64)
        np.add.at(steps, start[mine] + period[mine], 1)
        np.add.at(steps, start[mine] + length[mine], -1)
        kept = np.flatnonzero(np.cumsum(steps)[:-1] == 0)
        parts = collapsed[i].split(b" ")
        collapsed[i] = b" ".join([parts[k] for k in kept])
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(offsets, runs), pa.array(collapsed, pa.binary()).cast(pa.string())


def find_runs(words: Words) -> tuple[np.ndarray, ...]:
    """``text, start, length, period`` of all runs, ordered by text, start and period; starts count within the text."""
    place, period = _candidates(words)
    if not len(place):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    # Only texts with a candidate are compressed, each followed by a symbol of its own.
    chosen = np.unique(words.text[place])
    begin, size = words.first[chosen], words.first[chosen + 1] - words.first[chosen]
    shift = np.cumsum(size + 1) - size - 1
    total = int(shift[-1] + size[-1] + 1)
    inside = np.ones(total, bool)
    inside[shift + size] = False
    source = np.repeat(begin - shift, size + 1) + np.arange(total)
    _, symbols = np.unique(words.hash[source[inside]], return_inverse=True)
    sequence = np.zeros(total, np.int64)
    sequence[inside] = symbols
    sequence[~inside] = len(words.hash) + np.arange(len(chosen))
    at = place - begin[np.searchsorted(chosen, words.text[place])] + shift[np.searchsorted(chosen, words.text[place])]

    after = common_extension(recompress(sequence), at, at + period)
    # Read backwards, a text ends at the symbol of the text before it; the first ends at the end.
    turned = np.concatenate([sequence[::-1][1:], [len(words.hash) + len(chosen)]])
    before = common_extension(recompress(turned), total - 1 - at, total - 1 - at - period)
    start, length = at - before, period + after + before
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    # The same stretch is also found at multiples of its period: the smallest stays.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    owner = np.searchsorted(shift, start, "right") - 1
    return chosen[owner], start - shift[owner], length, period


def _candidates(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where four words, one period apart each, are equal."""
    sizes = np.diff(words.first)
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    low, longest = 1, int(sizes.max(initial=0)) // MIN_PERIODS
    while low <= longest:
        # Periods up to twice as long are tried on the texts long enough for them.
        kept = np.flatnonzero((sizes >= MIN_PERIODS * low)[words.text])
        hashes = words.hash[kept]
        for period in range(low, min(2 * low - 1, longest) + 1):
            grid = hashes[::period]
            same = grid[1:] == grid[:-1]
            found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period if len(same) > 2 else []
            if len(found):
                found = found[words.text[kept[found]] == words.text[kept[found + 3 * period]]]
                places.append(kept[found])
                periods.append(np.full(len(found), period))
        low *= 2
    return np.concatenate(places), np.concatenate(periods)


class Level(NamedTuple):
    """The sequence in one set of symbols of the grammar."""

    symbol: np.ndarray
    start: np.ndarray  # where each symbol's expansion starts; one more entry at the end
    same: np.ndarray  # for each place, the end of its stretch of equal symbols


def recompress(sequence: np.ndarray) -> list[Level]:
    """The levels of a run-length grammar of ``sequence``, from its symbols to few."""
    symbol, start, levels = sequence, np.arange(len(sequence) + 1), []
    while True:
        edges = np.flatnonzero(np.diff(symbol)) + 1
        firsts = np.concatenate([[0], edges])
        counts = np.diff(np.append(firsts, len(symbol)))
        levels.append(Level(symbol, start, np.repeat(firsts + counts, counts)))
        if len(symbol) <= FEW_SYMBOLS:
            return levels
        if len(firsts) < len(symbol):
            # Blocks: a stretch of equal symbols becomes one symbol, told by symbol and count.
            symbol, start = _named(symbol[firsts], counts), np.append(start[firsts], start[-1])
        else:
            # Pairs: symbols are dealt into two halves; one of the first before one of the second joins it.
            half = mixed(symbol.astype(np.uint64) + np.uint64(len(levels) << 40)) & np.uint64(1) == 1
            joins = np.append(half[:-1] & ~half[1:], False)
            starts = np.flatnonzero(~np.concatenate([[False], joins[:-1]]))
            partner = np.where(joins[starts], np.append(symbol, 0)[starts + 1] + 1, 0)
            symbol, start = _named(symbol[starts], partner), np.append(start[starts], start[-1])


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for every different pair."""
    _, left = np.unique(left, return_inverse=True)
    values, right = np.unique(right, return_inverse=True)
    return np.unique(left.astype(np.int64) * len(values) + right, return_inverse=True)[1]


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of places, how many symbols from there on are equal."""
    at, other = a.copy(), b.copy()
    starts = lambda level, place: level.start[np.searchsorted(level.start, place)] == place
    # Up, leaving each level as soon as both places start a symbol of the next; then down to where they differ.
    up = list(zip(levels, levels[1:]))
    for level, above in [*up, *((level, None) for level in levels[::-1])]:
        active = np.arange(len(at))
        while len(active):
            if above is not None:
                active = active[~(starts(above, at[active]) & starts(above, other[active]))]
            i, j = np.searchsorted(level.start, at[active]), np.searchsorted(level.start, other[active])
            i, j = np.minimum(i, len(level.symbol) - 1), np.minimum(j, len(level.symbol) - 1)
            equal = (level.start[i] == at[active]) & (level.start[j] == other[active]) & (level.symbol[i] == level.symbol[j])
            active, i, j = active[equal], i[equal], j[equal]
            steps = np.minimum(level.same[i] - i, level.same[j] - j)
            at[active], other[active] = level.start[i + steps], level.start[j + steps]
    return at - a
