"""How the sources of one language differ in the words they use.

The counts of every source's terms form a matrix, one row per source and one
column per term, that is mostly zero. It is cut into tiles of columns. Each
tile is stored as a K-squared tree with K = 2: four bits per quadrant that
holds a count, telling which of its own quadrants do, level by level. All
pairs of sources walk down the tree together. Where both quadrants are empty,
their share follows from the width alone; only leaves with a count are
compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.storage import saved

# A term counts in a language that has it in this many documents.
MIN_DOCUMENTS = 30
# Added to every count, so that a term a source lacks still has a share.
SMOOTHING = 5
# Shares are whole parts of this.
SCALE = 1_000_000_000
TOP_TERMS = 50
# Columns of a tile on average, and nodes that are expanded at once.
TILE_TERMS = 2048
FRONTIER = 1 << 18

# Letters and all bytes beyond ASCII stay, with A-Z in lower case; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# A text is split in slices of about this many bytes, and counts are handed on at this many entries.
SLICE_BYTES = 4 << 20
MAX_ENTRIES = 400_000

COUNT_SCHEMA = "lang string, source string, term string, n bigint, documents bigint"


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source of a language is from the others.

    Part ``pair``: the distance to each other source, the sum over the kept
    terms of the difference of the two shares. Part ``term``: the ``top`` terms
    that the source uses more than its language does. Null texts, languages
    and sources count as empty; an empty table gives no rows.
    """
    counts = saved(term_counts(docs), "term-counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    terms = saved(terms.where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    cells = saved(counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "kept-counts")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term is null").select("lang", "source")
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups = saved(groups, "sources")

    priced = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = priced.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    above = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    most = groups.agg(F.max("terms")).first()[0] or 0
    tiles = most // TILE_TERMS + 1
    empty = groups.select(
        F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"),
        "lang", "source", F.lit(None).cast("string").alias("term"), _share(F.lit(0), "total").alias("share"),
    )
    tile = F.pmod(F.xxhash64("term"), F.lit(tiles)).cast("int").alias("tile")
    cut = priced.select(tile, "lang", "source", "term", "share").unionByName(empty)
    pairs = cut.groupBy("lang", "tile").applyInPandas(_tile_distances, "lang string, a string, b string, value bigint")
    pairs = pairs.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = pairs.select("lang", F.explode(F.array(F.array("a", "b"), F.array("b", "a"))).alias("p"), "value")
    both = both.select("lang", F.col("p")[0].alias("source"), F.lit("pair").alias("part"), F.col("p")[1].alias("item"), "value")
    return both.withColumn("rank", F.row_number().over(order)).unionByName(above)


def _share(n, total: str):
    """The smoothed share of ``n`` in whole parts, from 1 on; decimals keep it exact for any count."""
    exact = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    above = (exact(n) + SMOOTHING) * F.lit(SCALE)
    below = exact(total) + exact("terms") * SMOOTHING
    below = F.when(below > 0, below)
    return ((above - above % below) / below + 1).cast("bigint")


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``; each language and source also has a row without a term."""

    def count(batches):
        counts = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                n, documents = counts[lang, source]
                seen = set()
                for words in term_slices(text.as_py()):
                    n.update(words)
                    seen.update(words)
                documents.update(seen)
            if sum(len(n) for n, _ in counts.values()) > MAX_ENTRIES:
                yield from _count_rows(counts)
                counts.clear()
        yield from _count_rows(counts)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    partial = texts.mapInArrow(count, COUNT_SCHEMA)
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def term_slices(text: bytes):
    """The terms of a text, a slice of it at a time."""
    start = 0
    while start < len(text):
        piece = text[start : start + SLICE_BYTES].translate(_TERM_BYTES)
        end = start + len(piece)
        if end < len(text):
            cut = piece.rfind(b" ") + 1
            if cut == 0:  # one term longer than a slice
                rest = text[end:].translate(_TERM_BYTES)
                cut = len(piece) + (rest.find(b" ") + 1 or len(rest))
                piece += rest
            piece, end = piece[:cut], start + cut
        yield piece.split()
        start = end


def _count_rows(counts):
    for (lang, source), (n, documents) in counts.items():
        terms = pa.array([None, *n], pa.binary()).cast(pa.string())
        size = len(terms)
        columns = [pa.array([lang] * size), pa.array([source] * size), terms]
        columns += [pa.array([0, *n.values()], pa.int64()), pa.array([0, *(documents[t] for t in n)], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])


def _tile_distances(key, rows: pd.DataFrame) -> pd.DataFrame:
    """Distances of all pairs of a language's sources over one tile's terms."""
    groups = rows[rows["term"].isna()].sort_values("source")
    cells = rows[rows["term"].notna()]
    sources = groups["source"].to_numpy()
    row = pd.Index(sources).get_indexer(cells["source"])
    column, terms = pd.factorize(cells["term"])
    found = pair_distances(row, column, cells["share"].to_numpy(), groups["share"].fillna(0).to_numpy(), len(terms))
    a, b = np.triu_indices(len(sources), 1)
    return pd.DataFrame({"lang": key[0], "a": sources[a], "b": sources[b], "value": found[a, b]})


class QuadTree:
    """The cells of a sparse matrix as a K-squared tree: per level, which quadrants of each filled node are filled."""

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, size: int):
        self.depth = max(size - 1, 1).bit_length()
        code = np.zeros(len(row), np.int64)
        for bit in range(self.depth):
            code |= ((column >> bit) & 1) << (2 * bit) | ((row >> bit) & 1) << (2 * bit + 1)
        order = np.argsort(code)
        self.value, level = value[order], code[order]
        self.filled, self.before = [], []
        for _ in range(self.depth):
            parents = np.unique(level >> 2)
            bits = np.zeros(4 * len(parents), bool)
            bits[4 * np.searchsorted(parents, level >> 2) + (level & 3)] = True
            self.filled.insert(0, bits)
            self.before.insert(0, np.cumsum(bits) - 1)
            level = parents

    def child(self, depth: int, node: np.ndarray, quadrant: np.ndarray) -> np.ndarray:
        """Each node's child in a quadrant, -1 if it is empty."""
        if not len(self.filled[depth]):
            return np.full(len(node), -1)
        at = 4 * np.maximum(node, 0) + quadrant
        return np.where((node >= 0) & self.filled[depth][at], self.before[depth][at], -1)


def pair_distances(row: np.ndarray, column: np.ndarray, share: np.ndarray, empty: np.ndarray, columns: int) -> np.ndarray:
    """Per pair of rows ``a < b`` the sum over all columns of their shares' difference.

    ``empty`` is each row's share where it has no cell. A tile's sums stay
    below 2^53, so adding them as doubles is exact.
    """
    rows = len(empty)
    tree = QuadTree(row, column, share, max(rows, columns, 2))
    exact = np.zeros(rows * rows)
    # Per level: columns in which a pair of row blocks has nothing.
    widths = [np.zeros((-(-rows // (1 << s)),) * 2, np.int64) for s in range(tree.depth + 1)]
    zero, root = np.zeros(1, np.int64), np.full(1, 0 if len(row) else -1)
    frontier = [(0, zero, zero, zero, root, root)]
    halves = np.array([(i, j, k) for i in (0, 1) for j in (0, 1) for k in (0, 1)]).T
    while frontier:
        depth, a, b, c, node_a, node_b = frontier.pop()
        if len(a) > FRONTIER:
            middle = len(a) // 2
            frontier += [(depth, *(x[part] for x in (a, b, c, node_a, node_b))) for part in (slice(middle), slice(middle, None))]
            continue
        # Every pair of nodes splits into halves of both row blocks and of the columns.
        half_a, half_b, half_c = (np.tile(h, len(a)) for h in halves)
        a, b, c, node_a, node_b = (np.repeat(x, 8) for x in (a, b, c, node_a, node_b))
        node_a, node_b = tree.child(depth, node_a, 2 * half_a + half_c), tree.child(depth, node_b, 2 * half_b + half_c)
        a, b, c = 2 * a + half_a, 2 * b + half_b, 2 * c + half_c
        depth += 1
        size = 1 << (tree.depth - depth)
        inside = (a <= b) & (b * size < rows) & (c * size < columns)
        blank = inside & (node_a < 0) & (node_b < 0)
        np.add.at(widths[tree.depth - depth], (a[blank], b[blank]), np.minimum(columns - c[blank] * size, size))
        keep = inside & ~blank
        a, b, c, node_a, node_b = (x[keep] for x in (a, b, c, node_a, node_b))
        if depth < tree.depth:
            if len(a):
                frontier.append((depth, a, b, c, node_a, node_b))
            continue
        price = lambda node, r: np.where(node >= 0, tree.value[node], empty[r])
        exact += np.bincount(a * rows + b, np.abs(price(node_a, a) - price(node_b, b)), rows * rows)
    index = np.arange(rows)
    blank = sum(w[np.ix_(index >> s, index >> s)] for s, w in enumerate(widths))
    return exact.astype(np.int64).reshape(rows, rows) + blank * np.abs(empty[:, None] - empty[None, :])
