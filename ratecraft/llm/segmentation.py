"""Sampled SentencePiece segmentations of whole texts, and decoding them.

A text can be cut into vocabulary pieces in very many ways; they form a
lattice whose edges are pieces. Training on several of them makes a model
robust to how words are split. This module draws distinct segmentations
without replacement, each with the probability that the pieces' weights give it.

Adding independent Gumbel noise to the log-probability of every segmentation
and taking the k largest does exactly that. The noise need not be drawn for
each: the largest value of a set of segmentations is itself Gumbel-distributed
around the log of the set's total probability. So a best-first (A*) search
works on sets. It takes the best set, walks down the lattice to the
segmentation that holds the maximum, and returns the sets that branch off the
way with maxima of their own, bounded by the one just taken.

Pieces never reach over the start of a word, so lattices are built once per
different word of a group of texts, and all words walk down at the same time.
Words of scripts without spaces are cut further, wherever no piece crosses:
what is drawn on one side of such a place does not depend on the other.
Random numbers are hashes of the row's key and the position, so a repeated
task draws the same segmentations.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import lru_cache
from math import exp, log
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratecraft.llm.words import mixed, span_hashes, text_groups

SAMPLES = 2
# Bytes of texts whose words share one lattice.
_GROUP_BYTES = 2 << 20
# Longer words, as in scripts without spaces, are cut wherever no piece crosses.
_LONG_WORD = 48
# With fewer places than this to work on at once, single numbers are faster than arrays.
_FEW = 64
_SPACE_MARK = "▁"
_64 = (1 << 64) - 1
# Sets this much less likely (in nats) than all others together never hold the maximum in double precision.
_NEGLIGIBLE = -40.0


def _uniform(*parts: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend only on ``parts``."""
    h = np.zeros(1, np.uint64)
    for x in parts:
        h = mixed((h ^ np.asarray(x).astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15))
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _uniform_one(*parts: int) -> float:
    """The same for single numbers."""
    h = 0
    for x in parts:
        h = ((h ^ x) + 0x9E3779B97F4A7C15) & _64
        h = ((h ^ (h >> 33)) * 0xFF51AFD7ED558CCD) & _64
        h = ((h ^ (h >> 33)) * 0xC4CEB9FE1A85EC53) & _64
        h ^= h >> 33
    return ((h >> 11) + 0.5) * 2.0**-53


def _gumbel(location: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    return location - np.log(-np.log(uniform))


def _bounded(values: np.ndarray, bound: float) -> np.ndarray:
    """Gumbel values turned into values of the same location that stay below ``bound``."""
    return -np.logaddexp(-bound, -values)


class Pieces:
    """The vocabulary of a SentencePiece model with byte fallback: a trie, piece weights and piece bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.of_byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(model.is_byte(int(i)) for i in self.of_byte):
            raise ValueError("the model has no byte pieces")
        special = {i for i in range(n) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.content = [b"" if i in special else model.id_to_piece(i).replace(_SPACE_MARK, " ").encode() for i in range(n)]
        scores = np.array([model.get_score(i) for i in range(n)])
        plain = [i for i in range(n) if i not in special and not model.is_byte(i)]
        if any(b" " in self.content[i].lstrip(b" ") for i in plain):
            raise ValueError("the model has pieces that reach over a space")
        self.weight = scores.copy()
        if np.all(scores == np.round(scores)):
            # A BPE model stores the order of its merges. By Zipf's law a rank stands for a frequency.
            rank = np.argsort(np.argsort(-scores[plain], kind="stable"), kind="stable")
            self.weight[plain] = -np.log((rank + 1.0) * np.log(len(plain) * 1.781))
        self.weight[self.of_byte] = self.weight[plain].min() - 1
        for b, i in enumerate(self.of_byte):
            self.content[i] = bytes([b])
        children: list[dict[int, int]] = [{}]
        self.piece = [-1]
        for i in plain:
            at = 0
            for b in self.content[i]:
                if b not in children[at]:
                    children[at][b] = len(children)
                    children.append({})
                    self.piece.append(-1)
                at = children[at][b]
            self.piece[at] = i
        self.piece = np.array(self.piece, np.int32)
        self.next = np.zeros((len(children), 256), np.int32)
        for at, found in enumerate(children):
            for b, to in found.items():
                self.next[at, b] = to

    def decode(self, ids: list[int]) -> bytes:
        """The text of a segmentation."""
        return b"".join(map(self.content.__getitem__, ids))[1:]


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """The vocabulary of this Python worker."""
    return Pieces(path)


class Lattice(NamedTuple):
    """All ways to cut some byte strings ("units"). Node i is the place before byte i; edges are sorted by node."""

    first: np.ndarray  # each node's first edge; one more entry at the end
    node: np.ndarray  # each edge's node
    piece: np.ndarray
    to: np.ndarray
    chance: np.ndarray  # of the edge, among all segmentations that pass its node
    log_chance: np.ndarray
    up_to: np.ndarray  # chances summed over the node's edges so far


def _matches(vocabulary: Pieces, data: np.ndarray, at: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and id of every piece that begins at a place ``at`` and ends by its ``stop``."""
    place, state = at, np.zeros(len(at), np.int32)
    sources, targets, found = [at[:0]], [at[:0]], [at[:0]]
    while len(at):
        state = vocabulary.next[state, data[place]]
        on = np.flatnonzero(state)
        at, place, stop, state = at[on], place[on] + np.int32(1), stop[on], state[on]
        piece = vocabulary.piece[state]
        hit = np.flatnonzero(piece >= 0)
        sources.append(at[hit])
        targets.append(place[hit])
        found.append(piece[hit])
        more = np.flatnonzero(place < stop)
        at, place, stop, state = at[more], place[more], stop[more], state[more]
    return np.concatenate(sources), np.concatenate(targets), np.concatenate(found)


def _uncrossed(vocabulary: Pieces, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Starts of characters inside the words ``data[start:end]`` that no piece reaches over."""
    size = end - start
    last = np.cumsum(size)
    at = (np.arange(size.sum()) + np.repeat(start - (last - size), size)).astype(np.int32)
    source, target, _ = _matches(vocabulary, data, at, np.repeat(end, size).astype(np.int32))
    n = len(data) + 1
    inside = np.cumsum(np.bincount(source + 1, minlength=n) - np.bincount(target, minlength=n))
    return at[(inside[at] == 0) & ((data[at] & 0xC0) != 0x80)]


def build_lattice(vocabulary: Pieces, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Lattice:
    """The lattice of the units ``data[start:end]``, which fill ``data`` without gaps."""
    n = len(data)
    unit_end = np.repeat(end, end - start).astype(np.int32)
    source, target, found = _matches(vocabulary, data, np.arange(n, dtype=np.int32), unit_end)
    # Characters that are no pieces are spelled out in bytes.
    lead = (data & 0xC0) != 0x80
    lead[start] = True
    opens = np.flatnonzero(lead)
    width = np.diff(np.append(opens, n))
    has_piece = np.zeros(n + 1, bool)
    character = np.cumsum(lead)
    has_piece[source[lead[source] & np.append(lead, True)[target] & (character[target - 1] == character[source])]] = True
    spelled = np.flatnonzero(~np.repeat(has_piece[opens], width)).astype(np.int32)
    source = np.concatenate([source, spelled])
    target = np.concatenate([target, spelled + np.int32(1)])
    piece = np.concatenate([found, vocabulary.of_byte[data[spelled]]])
    order = np.argsort(source, kind="stable")
    source, target, piece = source[order], target[order], piece[order]
    first = np.searchsorted(source, np.arange(n + 1))

    # Total probability from each node to its unit's end, from the last byte to the first.
    to_end = np.zeros(n + 1)
    weight = vocabulary.weight[piece]
    left = unit_end - np.arange(n)
    by_distance = np.argsort(left, kind="stable")
    steps = np.searchsorted(left[by_distance], np.arange(1, int(left.max(initial=0)) + 2))
    value = np.zeros(len(piece))
    ends_unit = np.zeros(n + 1, bool)
    ends_unit[end] = True
    few = int(np.argmax(np.append(np.diff(steps), 0) < _FEW))
    for a, b in zip(steps[:few].tolist(), steps[1 : few + 1].tolist()):
        nodes = by_distance[a:b]
        nodes = nodes[first[nodes + 1] > first[nodes]]  # none within a character that is a piece
        if not len(nodes):
            continue
        degree = first[nodes + 1] - first[nodes]
        bounds = np.cumsum(degree) - degree
        edges = np.arange(degree.sum()) + np.repeat(first[nodes] - bounds, degree)
        value[edges] = weight[edges] + np.where(ends_unit[target[edges]], 0.0, to_end[target[edges]])
        to_end[nodes] = np.logaddexp.reduceat(value[edges], bounds)
    _finish(by_distance[steps[few] :], first, target, weight, ends_unit, value, to_end)
    log_chance = value - to_end[source]
    chance = np.exp(log_chance)
    sums = np.append(0.0, np.cumsum(chance))
    up_to = sums[1:] - sums[first[source]]
    up_to[first[1:] - 1] = 2.0  # rounding must not lead past a node's last edge
    return Lattice(first, source, piece, target, chance, log_chance, up_to)


def _finish(nodes: np.ndarray, *arrays: np.ndarray) -> None:
    """Fills in the last two arrays, values of edges and totals to the unit's end, for ``nodes`` one by one."""
    first, target, weight, ends_unit, value, to_end = map(memoryview, arrays)
    for node in nodes.tolist():
        a, b = first[node], first[node + 1]
        if a == b:
            continue
        found = [weight[e] if ends_unit[target[e]] else weight[e] + to_end[target[e]] for e in range(a, b)]
        top = max(found)
        to_end[node] = top + log(sum([exp(v - top) for v in found]))
        for e, v in zip(range(a, b), found):
            value[e] = v


def _walk(lattice: Lattice, node: np.ndarray, stop: np.ndarray, *key: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """A random way from each ``node`` to its ``stop``: all edges in order, and how many each way has."""
    who, steps, step = np.arange(len(node)), [], 0
    length = np.zeros(len(node), np.int64)
    while len(who) >= _FEW:
        u = _uniform(*(k[who] if isinstance(k, np.ndarray) else k for k in key), step)
        edge = lattice.first[node]
        later = np.flatnonzero(lattice.up_to[edge] < u)
        while len(later):
            edge[later] += 1
            later = later[lattice.up_to[edge[later]] < u[later]]
        steps.append((who, edge))
        length[who] += 1
        node = lattice.to[edge]
        more = node < stop[who]
        who, node, step = who[more], node[more], step + 1
    first, up_to, to = map(memoryview, (lattice.first, lattice.up_to, lattice.to))
    rest = []
    for w, at, last in zip(who.tolist(), node.tolist(), stop[who].tolist()):
        numbers, way = [int(k[w]) if isinstance(k, np.ndarray) else k for k in key], []
        while at < last:
            u, edge = _uniform_one(*numbers, step + len(way)), first[at]
            while up_to[edge] < u:
                edge += 1
            way.append(edge)
            at = to[edge]
        length[w] += len(way)
        rest.append((w, way))
    begin = np.cumsum(length) - length
    out = np.zeros(length.sum(), np.int64)
    for w, way in rest:
        out[begin[w] + step : begin[w] + length[w]] = way
    for i, (who, edge) in enumerate(steps):
        out[begin[who] + i] = edge
    return out, length


class _Search:
    """Best-first search over the segmentations of one text.

    Sets of segmentations are named by a drawn one, a position on it, and the
    edges already taken there: all that share the way up to the position and
    go on differently.
    """

    def __init__(self, lattice: Lattice, tails: list[np.ndarray], key: np.uint64):
        self.lattice, self.tails, self.key = lattice, tails, key
        self.found: list[np.ndarray] = []
        self.log_chance: list[float] = []
        self.maxima: list[np.ndarray] = []
        self.before: list[np.ndarray] = []
        self.taken: list[dict[int, set[int]]] = []

    def add(self, way: np.ndarray, fresh_from: int, value: float) -> None:
        """Records a segmentation and the sets that branch off it from a position on."""
        lattice, n = self.lattice, 256
        while True:
            part = way[:n]
            before = np.zeros(len(part) + 1)
            np.cumsum(lattice.log_chance[part], out=before[1:])
            if n >= len(way) or before[-1] < _NEGLIGIBLE:
                break
            n *= 2
        if before[-1] < _NEGLIGIBLE:
            part = part[: int(np.argmax(before < _NEGLIGIBLE))]
            before = before[: len(part) + 1]
        rest = 1.0 - lattice.chance[part]  # nothing where there is only one edge
        rest[:fresh_from] = 0.0
        at = np.flatnonzero(rest > 0)
        maxima = np.full(len(part), -np.inf)
        noise = _uniform(self.key, len(self.found) + 101, at)
        maxima[at] = _bounded(_gumbel(before[at] + np.log(rest[at]), noise), value)
        self.found.append(way)
        self.log_chance.append(float(before[-1] if len(part) == len(way) else lattice.log_chance[way].sum()))
        self.maxima.append(maxima)
        self.before.append(before)
        self.taken.append({})

    def best(self) -> tuple[float, int, int]:
        """The largest maximum among the open sets, and where it is."""
        tops = [(float(m.max(initial=-np.inf)), i) for i, m in enumerate(self.maxima)]
        value, i = max(tops)
        return value, i, int(self.maxima[i].argmax()) if len(self.maxima[i]) else 0

    def branch(self, value: float, i: int, at: int, unit_stop: int, tail_from: int) -> None:
        """Draws the segmentation that holds a set's maximum and closes the set around it."""
        lattice, way, n, key = self.lattice, self.found[i], len(self.found), int(self.key)
        node = int(lattice.node[way[at]])
        taken = self.taken[i].setdefault(at, {int(way[at])})
        edge, rest = self._pick(node, taken, _uniform_one(key, n + 201, at))
        taken.add(edge)
        self.maxima[i][at] = -np.inf
        if rest > 0:
            location = np.array([self.before[i][at] + np.log(rest)])
            noise = np.array([_uniform_one(key, n + 301, at)])
            self.maxima[i][at] = _bounded(_gumbel(location, noise), value)[0]
        fresh = [edge]
        while (to := int(lattice.to[fresh[-1]])) < unit_stop:
            fresh.append(self._pick(to, (), _uniform_one(key, n + 401, at, len(fresh)))[0])
        self.add(np.concatenate([way[:at], fresh, self.tails[n][tail_from:]]), at + 1, value)

    def _pick(self, node: int, without: Collection[int], u: float) -> tuple[int, float]:
        """A random edge of ``node``, and the chance of those that are then left."""
        first = int(self.lattice.first[node])
        chance = self.lattice.chance[first : int(self.lattice.first[node + 1])].tolist()
        open_ = [(first + i, p) for i, p in enumerate(chance) if first + i not in without]
        total = sum(p for _, p in open_)
        left = u * total
        for edge, p in open_:
            left -= p
            if left < 0:
                break
        return edge, total - p if len(open_) > 1 else 0.0


def sample_texts(
    vocabulary: Pieces, texts: list[bytes | None], keys: np.ndarray, samples: int
) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
    """Text, number, piece ids, log-probability and log inclusion probability of each drawn segmentation."""
    padded = [b" " + t if t else b"" for t in texts]
    buffer = b"".join(padded)
    data = np.frombuffer(buffer, np.uint8)
    text_end = np.cumsum([len(t) for t in padded])
    text_start = np.append(0, text_end[:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    cut[text_start] = True
    cut[-1] = False
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data)) if len(start) else start
    if len(long := np.flatnonzero(end - start > _LONG_WORD)):
        cut[_uncrossed(vocabulary, data, start[long], end[long])] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
    _, where, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
    size = (end - start)[where]
    last = np.cumsum(size)
    unique = data[np.arange(size.sum()) + np.repeat(start[where] - (last - size), size)]
    lattice = build_lattice(vocabulary, unique, last - size, last)

    unit = np.searchsorted(start, np.append(text_start, len(data)))  # each text's first unit
    owner = np.repeat(np.arange(len(texts)), np.diff(unit))
    row_key = mixed(keys.astype(np.uint64) + np.uint64(1))
    place = (np.arange(len(start)) - unit[owner]).astype(np.uint64)
    # An independent way through every text per sample; later ones serve as the rest after a branch.
    drawn = []
    for i in range(samples):
        edges, n = _walk(lattice, (last - size)[which], last[which], row_key[owner], place, i)
        drawn.append((edges, np.append(0, np.cumsum(n))))
    for t in range(len(texts)):
        a, b = int(unit[t]), int(unit[t + 1])
        if a == b:
            yield t, 1, np.zeros(0, np.int64), 0.0, 0.0
            continue
        search = _Search(lattice, [edges[begin[a] : begin[b]] for edges, begin in drawn], row_key[t])
        values = [float(_gumbel(np.zeros(1), _uniform(row_key[t], 7))[0])]
        search.add(search.tails[0], 0, values[0])
        # Where units begin on each found way, to know what follows a branch.
        begins = [drawn[0][1][a : b + 1] - drawn[0][1][a]]
        threshold = -np.inf
        while True:
            value, i, at = search.best()
            if len(search.found) == samples or value == -np.inf:
                threshold = value
                break
            n = len(search.found)
            u = int(np.searchsorted(begins[i], at, "right")) - 1
            tail = drawn[n][1][a : b + 1] - drawn[n][1][a]
            search.branch(value, i, at, int(last[which[a + u]]), int(tail[u + 1]))
            moved = len(search.found[n]) - int(tail[-1])
            begins.append(np.concatenate([begins[i][: u + 1], tail[u + 1 :] + moved]))
            values.append(value)
        for i, (way, log_chance) in enumerate(zip(search.found, search.log_chance)):
            # The chance that this segmentation's noisy value passes the first one left out.
            over = log_chance - threshold
            included = 0.0 if threshold == -np.inf else over if over < -30 else float(np.log(-np.expm1(-np.exp(min(over, 700.0)))))
            yield t, i + 1, lattice.piece[way], log_chance, included


def sample_segmentations(
    docs: DataFrame, model: str, samples: int = SAMPLES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, sample, piece_ids, log_probability, log_inclusion, decoded_crc32`` for ``samples`` segmentations of every text.

    ``model`` is the path of a SentencePiece file on the workers. Samples of a
    text are distinct, in the order drawn; a text with fewer segmentations
    gives fewer rows. Dividing a sample's probability by its inclusion
    probability weights it for unbiased averages. ``decoded_crc32`` is the
    checksum of what the pieces decode to, to compare with the text's. Null and empty texts have one
    segmentation, without pieces. The draw depends on ``doc_id`` alone (null
    counts as 0), so repeated rows repeat it. An empty table gives an empty
    result.
    """
    names = ["doc_id", "sample", "piece_ids", "log_probability", "log_inclusion", "decoded_crc32"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model)
        for batch in batches:
            ids = batch.column(0)
            keys = ids.fill_null(0).to_numpy(zero_copy_only=False)
            for at, texts in text_groups(batch, "text", _GROUP_BYTES):
                found = list(sample_texts(vocabulary, texts, keys[at : at + len(texts)], samples))
                text, number, way, chance, included = zip(*found)
                offsets = pa.array(np.cumsum([0, *map(len, way)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(way), pa.int32()))
                sums = pa.array([crc32(vocabulary.decode(w.tolist())) for w in way], pa.int64())
                columns = [ids.take(pa.array([at + t for t in text])), pa.array(number, pa.int32()), lists, pa.array(chance), pa.array(included), sums]
                yield pa.record_batch(columns, names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(
        compute, "doc_id long, sample int, piece_ids array<int>, log_probability double, log_inclusion double, decoded_crc32 long"
    )


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``piece_ids`` spell (null for null)."""
    schema = StructType([*encoded.schema.fields, StructField("text", StringType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model)
        for batch in batches:
            lists = batch.column("piece_ids")
            texts = [vocabulary.decode(x.values.to_pylist()).decode() if x.is_valid else None for x in lists]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(compute, schema)
