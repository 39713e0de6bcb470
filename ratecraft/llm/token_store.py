"""Token ids of all documents, grammar-compressed, in files that allow reading single documents.

Documents are put in the order of their ids, encoded, and cut into shards.
Each shard is compressed by Re-Pair: the most frequent pairs of neighbouring
ids become new symbols, then the most frequent pairs of what results, and so
on until no pair saves space. A shard keeps its rules and how many ids each new symbol stands for, so a
reader finds a document's place by adding lengths and expands only that part.

The files are Parquet, one row per shard, with symbols in as few bits as the
shard needs.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.words import mixed, span_hashes, text_groups
from ratecraft.session import new_run_folder

END_ID = 2
# A rule costs two symbols of about 17 bits and a length of 32, which four replaced pairs save.
MIN_COUNT = 4
# Bytes of the texts in one shard.
SHARD_BYTES = 2 << 20
# Texts remembered with their ids by one Python worker.
CACHED_UNITS = 2_000_000
# Pieces encoded in one call: a call's fixed cost is shared, and its text stays in the processor's cache.
JOINED_UNITS = 300


class Encoder:
    """Ids of whole texts, encoding each different space-delimited piece of text once.

    Byte-level BPE vocabularies split a text before merging, always between a
    visible character and a following space or line feed. Pieces cut there
    encode the same alone as in their text. Pieces are told apart by 64-bit
    hashes. A special token's string in a text gets that token's id.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        # Bytes of each id: vocabularies of this kind write every byte as one character.
        tokens = self.tokenizer.get_vocab()
        self.width = np.zeros(max(tokens.values(), default=0) + 1, np.int64)
        self.width[list(tokens.values())] = [len(t) for t in tokens]
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.width[i] = len(token.content.encode())
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of the pieces, ascending
        self.place = np.zeros((0, 2), np.int64)  # where each piece's ids start in the pool, and how many they are
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, units: list[bytes]) -> None:
        ids, place = self._encoded(units)
        place[:, 0] += len(self.pool)
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, place, axis=0)
        self.pool = np.concatenate([self.pool, ids])

    def _encoded(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``units``, and where each unit's ids start and how many they are.

        Units that start and end in ASCII are encoded many at once, as one text
        that is always split between them: a unit that starts with a visible
        character follows a line feed. Others are encoded alone, and so are all if
        the tokenizer changes texts first, as ids then don't tell a unit's bytes.
        """
        plain = self.tokenizer.normalizer is None
        together = np.array([plain and 32 < u[-1] < 127 and (u[0] == 10 or 32 <= u[0] < 127) for u in units], bool)
        alone = [u for u, t in zip(units, together) if not t]
        joined = [b"\n" + u if u[0] > 32 else u for u, t in zip(units, together) if t]
        texts = alone + [b"".join(joined[i : i + JOINED_UNITS]) for i in range(0, len(joined), JOINED_UNITS)]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        ids = np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        place = np.zeros((len(units), 2), np.int64)
        last = np.cumsum(sizes[: len(alone)])
        place[~together] = np.stack([last - sizes[: len(alone)], sizes[: len(alone)]], axis=1)
        if joined:
            begin = int(sizes[: len(alone)].sum())
            ends = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)))
            last = begin + 1 + np.searchsorted(np.cumsum(self.width[ids[begin:]]), ends)
            # A line feed put before a unit has an id of its own.
            first = np.append(begin, last[:-1]) + np.array([u[0] > 32 for u, t in zip(units, together) if t])
            place[together] = np.stack([first, last - first], axis=1)
        return ids, place

    def encode(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and how many belong to each."""
        lengths = np.fromiter((len(t or b"") for t in texts), np.int64, len(texts))
        buffer = b"".join(t or b"" for t in texts)
        data = np.frombuffer(buffer, np.uint8)
        # White space beyond ASCII ends in a byte after one of these; leaving a text uncut is always right.
        visible = data > 32
        visible[1:] &= (data[1:] < 128) | ~np.isin(data[:-1], [0xC2, 0x80, 0x81, 0x9A])
        visible[:1] &= data[:1] < 128
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = visible[:-1] & ((data[1:] == 32) | (data[1:] == 10))
        # A single line feed before a letter or sign stands alone, too.
        cut[2:-1] |= visible[:-2] & (data[1:-1] == 10) & (data[2:] > 32) & (data[2:] < 127)
        ends = np.cumsum(lengths)
        cut[ends - lengths] = True
        cut[-1] = False
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data)) if len(start) else start
        hashes, which = np.unique(span_hashes(data, start, end), return_inverse=True)
        where = np.zeros(len(hashes), np.int64)
        where[which] = np.arange(len(which))  # any of a piece's places
        if len(self.known) + len(hashes) > CACHED_UNITS:
            self._forget()
        new = np.searchsorted(self.known, hashes) == np.searchsorted(self.known, hashes, "right")
        if new.any():
            self._learn(hashes[new], [buffer[a:b] for a, b in zip(start[where[new]].tolist(), end[where[new]].tolist())])
        first, n = self.place[np.searchsorted(self.known, hashes)][which].T
        total = np.append(0, np.cumsum(n))
        out = self.pool[np.arange(total[-1]) + np.repeat(first - total[:-1], n)]
        return out, np.diff(total[np.searchsorted(start, np.append(0, ends))])


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python worker."""
    return Encoder(path)


class Grammar(NamedTuple):
    """A compressed id sequence. Symbols from ``base`` on are rules."""

    symbols: np.ndarray
    base: int
    pairs: np.ndarray  # two symbols per rule; a rule uses only earlier ones
    lengths: np.ndarray  # ids that each rule stands for


def compress(ids: np.ndarray, base: int, min_count: int = MIN_COUNT) -> Grammar:
    """Re-Pair, until no pair can be replaced at least ``min_count`` times.

    A round replaces many pairs at once. Where pairs overlap, the more frequent
    one is replaced, so copies of a passage turn into the same symbols.
    """
    s = ids.astype(np.int32)
    pairs, lengths = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    # Places whose pair may still be frequent. Replacing only takes pairs of old
    # symbols away, so a rare pair stays rare until one of its symbols is new.
    live = np.ones(len(s), bool)
    rank = np.zeros(len(s) + 2, np.int64)
    while len(s) >= min_count:
        live[-1] = False
        maybe = np.flatnonzero(live)
        left, right = s[maybe], s[maybe + 1]
        # In a run of one symbol every other pair counts.
        alike = np.flatnonzero(left == right)
        equal = maybe[alike]
        begins = np.flatnonzero(np.diff(equal, prepend=-2) > 1)
        within = np.arange(len(equal)) - np.repeat(begins, np.diff(np.append(begins, len(equal))))
        # A pair is at most as frequent as its bucket, so few need exact counts.
        buckets = 1 << min(20, len(maybe).bit_length() + 1)
        bucket = (left * np.int32(40503) + right) & np.int32(buckets - 1)
        open_ = (np.bincount(bucket, minlength=buckets) >= min_count)[bucket]
        live[maybe[~open_]] = False
        open_[alike[within % 2 == 1]] = False
        maybe = maybe[open_]
        found, which, count = _tally(left[open_], right[open_])
        often = (count >= min_count)[which]
        live[maybe[~often]] = False
        maybe, which = maybe[often], which[often]
        # Among equally frequent pairs a hash decides, so that many places are settled in one round.
        order = (count << 32) | (mixed(found.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        mine = rank[maybe + 1] = order[which]
        first = (mine > rank[maybe]) & (mine >= rank[maybe + 2])
        rank[maybe + 1] = 0
        at, rule = maybe[first], which[first]
        used = np.bincount(rule, minlength=len(found)) >= min_count
        if not used.any():
            break
        at, rule = at[used[rule]], rule[used[rule]]
        s[at] = base + len(pairs) + (np.cumsum(used) - 1)[rule]
        live[at] = live[np.maximum(at - 1, 0)] = True
        kept = np.ones(len(s), bool)
        kept[at + 1] = False
        # The symbol before a new one may itself have been joined; then the new symbol before it is live already.
        s, live = s[kept], live[kept]
        new = np.stack([found[used] >> 32, found[used] & 0xFFFFFFFF], axis=1)
        lengths = np.append(lengths, _lengths(new, base, lengths).sum(axis=1))
        pairs = np.concatenate([pairs, new])
    return Grammar(s, base, pairs, lengths)


def _tally(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs as ``left << 32 | right``, ascending; which of them each place holds; and how often each occurs."""
    bits, place = int(right.max(initial=0)).bit_length(), len(left).bit_length()
    if int(left.max(initial=0)).bit_length() + bits + place > 63:
        return np.unique((left.astype(np.int64) << 32) | right, return_inverse=True, return_counts=True)
    # Sorting numbers that carry their place is several times faster than sorting places by number.
    packed = np.sort((((left.astype(np.int64) << bits) | right) << place) | np.arange(len(left)))
    pairs = packed >> place
    new = np.diff(pairs, prepend=-1) != 0
    which = np.empty(len(left), np.int64)
    which[packed & ((1 << place) - 1)] = np.cumsum(new) - 1
    begins = np.flatnonzero(new)
    found = pairs[begins]
    return ((found >> bits) << 32) | (found & ((1 << bits) - 1)), which, np.diff(np.append(begins, len(left)))


def _lengths(symbols: np.ndarray, base: int, lengths: np.ndarray) -> np.ndarray:
    return np.append(1, lengths)[np.maximum(symbols - base + 1, 0)]


def expand(g: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids ``[start, stop)`` of a compressed sequence; only the symbols that cover them are expanded."""
    ends = np.cumsum(_lengths(g.symbols, g.base, g.lengths))
    start, stop = max(start, 0), min(int(ends[-1]) if len(ends) else 0, 1 << 62 if stop is None else stop)
    if start >= stop:
        return np.zeros(0, np.int64)
    a, b = int(np.searchsorted(ends, start, "right")), int(np.searchsorted(ends, stop)) + 1
    skipped = int(ends[a - 1]) if a else 0
    s = g.symbols[a:b].astype(np.int64)
    at = np.append(skipped, ends[a : b - 1]) - skipped
    out = np.zeros(int(ends[b - 1]) - skipped, np.int64)
    while len(s):
        plain = s < g.base
        out[at[plain]] = s[plain]
        rule, at = g.pairs[s[~plain] - g.base], at[~plain]
        s = np.concatenate([rule[:, 0], rule[:, 1]])
        at = np.concatenate([at, at + _lengths(rule[:, 0], g.base, g.lengths)])
    return out[start - skipped : stop - skipped]


def pack(values: np.ndarray, bits: int) -> bytes:
    """Numbers in ``bits`` bits each, lowest bit first."""
    planes = [((values >> i) & 1).astype(np.uint8) for i in range(bits)]
    return np.packbits(np.stack(planes, axis=1), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """The numbers in ``packed``, of at least eight bits each, so that the last byte's rest is no number."""
    n = len(packed) * 8 // bits
    planes = np.unpackbits(np.frombuffer(packed, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    out = np.zeros(n, np.int64)
    for i in range(bits):
        out |= planes[:, i].astype(np.int64) << i
    return out


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every text and writes the shards to ``folder``, which must not exist yet.

    ``tokenizer`` is the path of a byte-level BPE file on the workers. A null
    text is empty; each document ends with id 2. Rows are ordered by id, null
    ids first; repeated rows are stored each.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, texts in text_groups(batch, "text", SHARD_BYTES):
                ids, n = encode.encode(texts)
                ids, n = np.insert(ids, np.cumsum(n), END_ID), n + 1
                base = max(encode.vocabulary, END_ID + 1)
                g = compress(ids, base)
                bits = max(8, (base + len(g.pairs)).bit_length())
                row = [part, number, len(ids), base, bits]
                packed = [pack(g.symbols, bits), pack(g.pairs.ravel(), bits), g.lengths.astype("<u4").tobytes()]
                listed = [batch.column(0).slice(at, len(texts)).to_pylist(), n.tolist()]
                kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
                columns = [pa.array([x], t) for x, t in zip([*row, *packed], kinds)]
                columns += [pa.array([x], pa.list_(pa.int64())) for x in listed]
                yield pa.record_batch(columns, [f.split()[0] for f in _FIELDS])
                number += 1

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, ", ".join(_FIELDS)).write.parquet(folder)


_FIELDS = [
    "part int", "shard int", "n_ids long", "base int", "bits int", "symbols binary", "rules binary",
    "rule_lengths binary", "doc_ids array<long>", "doc_lengths array<long>",
]


def read_grammar(row: dict) -> Grammar:
    """The compressed sequence in one row of the files."""
    pairs = unpack(row["rules"], row["bits"]).reshape(-1, 2)
    lengths = np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64)
    return Grammar(unpack(row["symbols"], row["bits"]), row["base"], pairs, lengths)


def _documents(spark: SparkSession, folder: str, fields: str, describe: Callable[[np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """``part, shard, offset, doc_id`` of every document, and what ``describe`` makes of a shard's ids and documents' bounds."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "shard", "offset", "doc_id", *(f.split()[0] for f in fields.split(", "))]
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                bounds = np.cumsum([0, *row["doc_lengths"]])
                place = [pa.array([row[k]] * (len(bounds) - 1), pa.int32()) for k in ("part", "shard")]
                known = [*place, pa.array(bounds[:-1]), pa.array(row["doc_ids"], pa.int64())]
                yield pa.record_batch([*known, *describe(expand(read_grammar(row)), bounds)], names)

    return spark.read.parquet(folder).mapInArrow(read, f"part int, shard int, offset long, doc_id long, {fields}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``part, shard, offset, doc_id, ids`` of every document; ``offset`` counts the ids before it in its shard."""

    def lists(ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))]

    return _documents(spark, folder, "ids array<int>", lists)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_tokens``, with ``n_tokens`` and ``ids_crc32`` (over little-endian unsigned 32-bit ids) for the ids."""

    def sums(ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        packed = ids.astype("<u4")
        found = [zlib.crc32(packed[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        return [pa.array(np.diff(bounds)), pa.array(found, pa.int64())]

    return _documents(spark, folder, "n_tokens long, ids_crc32 long", sums)


def shard_starts(spark: SparkSession, folder: str) -> DataFrame:
    """``part, shard, first``: how many ids all shards before one hold."""
    shards = spark.read.parquet(folder).select("part", "shard", "n_ids")
    sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row per written partition.
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")
    return shards.withColumn("within", within).join(before, "part").select(
        "part", "shard", (F.col("before") + F.col("within")).alias("first")
    )


def stored_token_checksums(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Writes the ids of ``docs`` to new files, reads them back and gives each document's place and checksum."""
    folder = f"{new_run_folder(docs.sparkSession, 'tokens')}/shards"
    write_tokens(docs, folder, tokenizer)
    sums = token_checksums(docs.sparkSession, folder)
    return sums.join(shard_starts(docs.sparkSession, folder), ["part", "shard"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
