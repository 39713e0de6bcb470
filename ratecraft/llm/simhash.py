"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has one bit per hash bit: 1 where most of its word
shingles' hashes have a 1. Two documents are near-duplicates when their
fingerprints differ in at most ``radius`` bits.

Pairs are found without comparing all fingerprints. Each bit position gets a
non-zero vector of ``radius + 1`` bits, and each non-zero vector v names a
table that keeps the positions whose vector has an odd product with v. For any
``radius`` positions some v is orthogonal to all of theirs, so two
fingerprints within the radius agree on everything that this table keeps:
every such pair collides in some table, with certainty.

A bucket can hold very many different fingerprints (a template filled in
thousands of ways), so no pairs are made inside it. Members of a shared bucket
are instead listed at all values within half the radius, flipping only bits
that the table does not keep. Two fingerprints are within the radius exactly
when they meet at such a value, and only a few dozen can meet at one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.components import components
from ratecraft.llm.storage import saved

BITS = 64
HASH_SEED = 42


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The unsigned fingerprint of one UTF-8 text; zero if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[k - 1 :].tolist())], np.uint64
    )
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a signed long with the fingerprint's 64 bits) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows
            )
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """The kept bits of each table, as signed longs; ``2 ** (radius + 1) - 1`` tables."""
    vectors = (1 << (radius + 1)) - 1
    of_bit = [1 + i % vectors for i in range(bits)]
    masks = [sum(1 << i for i in range(bits) if (of_bit[i] & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [_signed(m) for m in masks]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_fingerprints(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``node, least`` that connect all fingerprints within an even ``radius`` of each other.

    ``distinct`` has one row ``fingerprint, node`` per different fingerprint.
    """
    if radius % 2 or not 0 <= radius < BITS // 2:
        raise ValueError("radius must be an even number of bits")
    masks = F.array(*(F.lit(m).cast("long") for m in covering_masks(radius)))
    tables = distinct.select(
        "fingerprint", "node", F.explode(masks).alias("kept")
    ).withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("kept")))
    shared = (
        tables.groupBy("kept", "bucket")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low < high")
    )
    free = (
        tables.join(shared.select("kept", "bucket"), ["kept", "bucket"], "left_semi")
        .groupBy("fingerprint", "node")
        .agg(F.bit_or(F.bitwise_not("kept")).alias("free"))
    )
    flips = [sum(1 << i for i in c) for n in range(radius // 2 + 1) for c in combinations(range(BITS), n)]
    near = F.filter(
        F.array(*(F.lit(_signed(x)).cast("long") for x in flips)),
        lambda x: x.bitwiseAND(F.col("free")) == x,
    )
    return (
        free.select("node", "fingerprint", F.explode(near).alias("flip"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
        .agg(F.collect_list("node").alias("nodes"))  # at most 65 for a radius of 2
        .where(F.size("nodes") > 1)
        .select(F.explode("nodes").alias("node"), F.array_min("nodes").alias("least"))
        .where("node > least")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the
    smallest ``doc_id`` reachable over links of at most ``radius`` differing
    bits, the document itself included. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Repeated rows stay
    repeated; a row with a null id takes part in no component (null). Other
    columns are not read. An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = saved(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    found = components(linked_fingerprints(nodes, radius), "node", "least")
    groups = nodes.join(found, nodes["node"] == found["vertex"], "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` (a table keyed by ``doc_id``) without near-duplicates of an earlier document.

    Of each component the document with the smallest id stays. Rows with a
    null id stay, as nothing can name them.
    """
    later = near_duplicates(docs, **options).where("component_id < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti")
