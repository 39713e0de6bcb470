"""Words of many texts as numpy arrays: where they lie, and a 64-bit hash of each.

Finding and hashing words one by one in Python costs more than everything that
follows. Here a group of texts is one byte buffer: word edges come from a
table of separator bytes, and each word's hash is the difference of two
running sums, so the work per byte is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Bytes of one group of texts, and of one slice whose running sums are held at once.
GROUP_BYTES = 4 << 20
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """The words of a group of texts, in order."""

    start: np.ndarray  # byte offset in the joined buffer
    end: np.ndarray
    hash: np.ndarray  # unsigned 64-bit
    text: np.ndarray  # which text of the group
    first: np.ndarray  # for each text, its first word's position in these arrays; one more entry at the end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base):
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(_BASE_INVERSE)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes of the byte spans ``[start, end)``, which ascend and don't overlap."""
    out, i = np.zeros(len(start), np.uint64), 0
    while i < len(start):
        base = int(start[i])
        # As many spans as fit into a slice; a longer one gets a slice of its own.
        j = max(int(np.searchsorted(end, base + SLICE_BYTES, "right")), i + 1)
        part = data[base : int(end[j - 1])]
        size = SLICE_BYTES
        while size < len(part) + 1:
            size *= 2
        up, down = powers(size)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
        a, b = start[i:j] - base, end[i:j] - base
        out[i:j] = mixed((sums[b] - sums[a]) * down[a])
        i = j
    return out


def find_words(texts: list[bytes | None], separators: bytes = WHITE_SPACE) -> tuple[bytes, Words]:
    """The joined buffer of ``texts`` (null counts as empty) and its words."""
    buffer = b"\n".join(t or b"" for t in texts)
    data = np.frombuffer(buffer, np.uint8)
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    in_word[10] = False  # between two texts
    edges = np.flatnonzero(np.diff(in_word[data], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    first = np.append(np.searchsorted(start, begins), len(start))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return buffer, Words(start, end, span_hashes(data, start, end), text, first)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words, and which of them lie within one text."""
    n = max(len(words.hash) - length + 1, 0)
    h = np.zeros(n, np.uint64)
    for i in range(length):
        h = h * _BASE + words.hash[i : i + n]
    return mixed(h), words.text[:n] == words.text[length - 1 : length - 1 + n]


def word_hash(word: str) -> int:
    """The hash that ``find_words`` gives ``word``."""
    return int(find_words([word.encode()])[1].hash[0])


def text_groups(batch: pa.RecordBatch, column: str, most: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """The texts of a record batch in groups of at most ``most`` bytes (or one text), each with its first row's position."""
    values = batch.column(column).cast(pa.binary() if pa.types.is_string(batch.column(column).type) else pa.large_binary())
    at, group, size = 0, [], 0
    for i, value in enumerate(values):
        text = value.as_py()
        if group and size + len(text or b"") > most:
            yield at, group
            at, group, size = i, [], 0
        group.append(text)
        size += len(text or b"") + 1
    if group:
        yield at, group
