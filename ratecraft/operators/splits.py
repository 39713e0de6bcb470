"""Reproducible stratified holdouts.

The target (the rating) is cut at its 0, 25, 50, 75 and 100% quantiles into at
most four strata, and exactly ``ceil(n * p)`` rows are drawn from each stratum
without replacement.

Which rows are drawn is decided by a seeded 64-bit hash of each row's content
and its copy number among identical rows, so the draw does not depend on
partitioning, task order or cluster size, and each row of a stratum has the
same chance. The exact cut is found without sorting the table:

1. rows are counted per (stratum, hash bucket) -- a tiny aggregate;
2. the bucket where the count reaches the wanted size holds the last row to
   draw; only the rows of that one bucket per stratum are ranked to find it;
3. every row is drawn that does not come after its stratum's last one.

Copies of a row are numbered after grouping identical rows (a partial
aggregate, safe for a row repeated very often); a group with many copies is
expanded in chunks spread over many tasks.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.joins import measured_broadcast
from ratecraft.plans.store import TableStore

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
# Number of a row among rows with equal identity; part of the draw's row key.
COPY_COLUMN = "copy_no"
# Copies of one row beyond this many are expanded in chunks on many tasks.
COPY_CHUNK = 1024
# Hash buckets per stratum range from 2^8 up to 2^20, chosen so the boundary
# bucket holds a few thousand rows at most on average.
MIN_BUCKET_BITS = 8
MAX_BUCKET_BITS = 20
TARGET_BOUNDARY_ROWS = 4096


def draw_size(n: int, p: float) -> int:
    """``ceil(n * p)`` in exact decimal arithmetic (100 rows at p = 0.07 give 7)."""
    return math.ceil(n * Fraction(str(p)))


def strata_breaks(df: DataFrame, target: str = "rating") -> tuple[list[float], int]:
    """Distinct quantile breaks of ``target`` (linear interpolation) and the row count."""
    row = df.agg(
        F.percentile(F.col(target), QUANTILES).alias("q"), F.count(F.lit(1)).alias("n")
    ).first()
    qs = row["q"] or []
    breaks = sorted(set(float(x) for x in qs if x is not None))
    return breaks, int(row["n"])


def stratum_of(target: Column, breaks: list[float]) -> Column:
    """Stratum number: 1 for values up to the second break (lowest break included),
    then one per further break, right-closed."""
    if len(breaks) <= 2:
        return F.lit(1)
    expr = None
    for i, b in enumerate(breaks[1:-1], start=1):
        expr = F.when(target <= F.lit(b), F.lit(i)) if expr is None else expr.when(target <= F.lit(b), F.lit(i))
    return expr.otherwise(F.lit(len(breaks) - 1))


def strata_table(breaks: list[float]) -> list[tuple[int, float, float]]:
    if not breaks:
        return []
    if len(breaks) == 1:
        return [(1, breaks[0], breaks[0])]
    return [(i, breaks[i - 1], breaks[i]) for i in range(1, len(breaks))]


def numbered_copies(df: DataFrame, identity: list[str], carried: list[str] | None = None) -> DataFrame:
    """One row per input row: its columns and ``copy_no``, its number among rows with
    the same ``identity`` (0, 1, ...).

    Rows with equal identity are interchangeable, so the numbering is the same
    on every run. ``carried`` columns must be determined by the identity (as a
    fact's title is by its movie); they are grouped along, which keeps the
    aggregate a hash aggregate with a count as its only buffer.
    """
    carried = [c for c in (carried or []) if c not in identity]
    columns = identity + carried
    grouped = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_c"))
    few = grouped.where(F.col("_c") <= COPY_CHUNK).select(
        *columns, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_c") - 1)).alias(COPY_COLUMN)
    )
    parts = _shuffle_partitions(df)
    many = (
        grouped.where(F.col("_c") > COPY_CHUNK)
        .select(
            *columns,
            "_c",
            F.explode(
                F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_c") - 1) / COPY_CHUNK).cast("bigint"))
            ).alias("_chunk"),
        )
        .repartition(parts, *identity, "_chunk")
        .select(
            *columns,
            F.explode(
                F.sequence(
                    F.col("_chunk") * COPY_CHUNK,
                    F.least(F.col("_c"), (F.col("_chunk") + 1) * COPY_CHUNK) - 1,
                )
            ).alias(COPY_COLUMN),
        )
    )
    return few.unionByName(many)


def _shuffle_partitions(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(int(value), 1)
    except (TypeError, ValueError):
        return max(df.sparkSession.sparkContext.defaultParallelism, 1)


def _bucket_bits(n: int, strata: int) -> int:
    per = max(n // max(strata, 1), 1)
    bits = math.ceil(math.log2(max(per / TARGET_BOUNDARY_ROWS, 1)))
    return min(max(bits, MIN_BUCKET_BITS), MAX_BUCKET_BITS)


class Draw:
    """A seeded stratified draw over a table; see the module text for the method."""

    def __init__(
        self,
        df: DataFrame,
        p: float,
        seed: int,
        target: str = "rating",
        store: TableStore | None = None,
        name: str = "draw",
        identity: list[str] | None = None,
    ):
        """``df`` may already carry ``copy_no`` (rows numbered by an earlier draw
        over a superset, as dev rows from the validation split are); numbers
        need to be unique within equal identity, not contiguous."""
        if not 0 <= p <= 1:
            raise ValueError("p must lie in [0, 1]")
        self.p, self.seed, self.target = p, seed, target
        numbered = COPY_COLUMN in df.columns
        self.columns = [c for c in df.columns if c != COPY_COLUMN]
        # Columns that tell rows apart; the rest must follow from them.
        self.identity = list(identity) if identity else list(self.columns)
        if target not in self.identity:
            raise ValueError("the stratification target must be an identity column")
        self.breaks, self.n = strata_breaks(df, target)
        self.strata = strata_table(self.breaks)
        bits = _bucket_bits(self.n, len(self.strata))
        copies = df if numbered else numbered_copies(df, self.identity, self.columns)
        key = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in self.identity], F.col(COPY_COLUMN))
        keyed = copies.withColumns(
            {
                "_stratum": stratum_of(F.col(target), self.breaks),
                "_key": key,
            }
        ).withColumn("_bucket", F.shiftright(F.col("_key"), 64 - bits))
        # Numbering copies is a shuffle, so its result is written once and read
        # by the three passes below; an already numbered input is only projected.
        if store is not None and not numbered:
            keyed = store.write(keyed, f"{name}_keyed")
        self.keyed = keyed
        self._counts: dict[int, int] | None = None
        self._cuts: list[tuple[int, int | None, int]] | None = None
        self._last: DataFrame | None = None

    def _stratum_counts(self) -> dict[int, int]:
        if self._counts is None:
            self._find_cuts()
        return self._counts

    def drawn_total(self) -> int:
        """How many rows the draw takes over all strata."""
        return sum(draw_size(n, self.p) for n in self._stratum_counts().values())

    def strata_sizes(self) -> DataFrame:
        """``(stratum, lo, hi, n, n_drawn)``: one row per stratum."""
        spark = self.keyed.sparkSession
        counts = self._stratum_counts()
        rows = [
            (s, lo, hi, counts.get(s, 0), draw_size(counts.get(s, 0), self.p))
            for s, lo, hi in self.strata
        ]
        return spark.createDataFrame(
            rows, "stratum int, lo double, hi double, n bigint, n_drawn bigint"
        )

    def _last_drawn(self) -> DataFrame:
        """``_stratum, _last``: the last row that each stratum draws, as its sort key.

        Only the rows of one hash bucket per stratum are ranked to find it.
        """
        if self._last is None:
            if self._cuts is None:
                self._find_cuts()
            spark = self.keyed.sparkSession
            cuts = spark.createDataFrame(self._cuts, "_stratum int, _bucket long, _need long")
            rank = F.row_number().over(Window.partitionBy("_stratum").orderBy("_order"))
            last = (
                self.keyed.join(F.broadcast(cuts), ["_stratum", "_bucket"])
                .select("_stratum", "_need", self._order().alias("_order"))
                .withColumn("_rank", rank)
                .where(F.col("_rank") == F.col("_need"))
                .select("_stratum", F.col("_order").alias("_last"))
            )
            self._last = spark.createDataFrame(last.collect(), last.schema)  # one row per stratum
        return self._last

    def _order(self) -> Column:
        """What rows are drawn by: the seeded hash, then the row's content."""
        return F.struct("_key", *self.identity, COPY_COLUMN)

    def _find_cuts(self) -> None:
        """One job: counts per (stratum, bucket), running totals within each
        stratum, and per stratum its size and the first bucket whose running
        total reaches ``ceil(n * p)`` (exact decimal). Fills the stratum sizes
        and the cuts."""
        per_bucket = self.keyed.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
        within = Window.partitionBy("_stratum")
        cum = per_bucket.withColumns(
            {
                "_upto": F.sum("_n").over(within.orderBy("_bucket")),
                "_total": F.sum("_n").over(within),
            }
        )
        want = F.ceil(F.col("_total").cast("decimal(20,0)") * F.lit(str(self.p)).cast("decimal(20,18)"))
        cum = cum.withColumn("_want", want.cast("bigint"))
        reached = (F.col("_upto") >= F.col("_want")) & (F.col("_want") > 0)
        rows = (
            cum.groupBy("_stratum")
            .agg(
                F.max("_total").alias("_total"),
                F.min(F.when(reached, F.struct("_bucket", "_upto", "_n", "_want"))).alias("b"),
            )
            .select(
                "_stratum",
                "_total",
                F.col("b._bucket").alias("_cut_bucket"),
                (F.col("b._want") - (F.col("b._upto") - F.col("b._n"))).alias("_need"),
            )
            .collect()
        )
        self._counts = {r["_stratum"]: int(r["_total"]) for r in rows}
        found = {r["_stratum"]: (r["_cut_bucket"], r["_need"]) for r in rows}
        cuts = []
        for s, _, _ in self.strata:
            bucket, need = found.get(s, (None, 0))
            # A stratum with nothing to draw gets no cut bucket: none of it is drawn.
            cuts.append((s, bucket, int(need or 0)))
        self._cuts = cuts

    def flagged(self) -> DataFrame:
        """Every input row (copies apart) with ``stratum`` and ``drawn``."""
        rows = self.keyed.join(F.broadcast(self._last_drawn()), "_stratum", "left")
        # A stratum that draws nothing has no last row.
        drawn = F.coalesce(self._order() <= F.col("_last"), F.lit(False))
        return rows.select(
            *self.columns,
            COPY_COLUMN,
            F.col("_stratum").cast("int").alias("stratum"),
            drawn.alias("drawn"),
        )


def split_holdout(
    df: DataFrame,
    p: float,
    seed: int,
    cold: str,
    keys: tuple[str, ...] = ("movie_id", "user_id"),
    labels: tuple[str, str] = ("dev", "validation"),
    target: str = "rating",
    store: TableStore | None = None,
    name: str = "split",
    identity: list[str] | None = None,
    draw: "Draw | None" = None,
) -> DataFrame:
    """Labels every row of ``df`` as kept (``labels[0]``), held out (``labels[1]``)
    or, with ``cold='drop'``, ``'dropped'``.

    A drawn row is held out only if each of its ``keys`` occurs among the
    undrawn rows (not necessarily together). Other drawn rows go back to the
    kept side (``cold='return'``) or are discarded (``cold='drop'``). An
    existing ``draw`` of ``df`` with the same ``p`` and ``seed`` may be passed in.
    """
    if cold not in ("return", "drop"):
        raise ValueError("cold must be 'return' or 'drop'")
    if draw is None:
        draw = Draw(df, p, seed, target, store, name, identity)
    # Flags come from the written keyed table and one comparison a row, so they
    # are cheap to recompute in each pass below. Few keys have only drawn rows:
    # they are looked up, and the rows stay where they are.
    rows = flagged = draw.flagged()
    cold_row = F.lit(False)
    for i, key in enumerate(keys):
        unseen = flagged.groupBy(F.col(key).alias(f"_unseen{i}")).agg(F.bool_and("drawn").alias("_all"))
        unseen = unseen.where(F.col("_all") & F.col(f"_unseen{i}").isNotNull()).drop("_all")
        if store is not None:
            unseen = store.write(unseen, f"{name}_unseen_{key}")
        unseen, _ = measured_broadcast(unseen)
        rows = rows.join(unseen, F.col(key) == F.col(f"_unseen{i}"), "left")
        cold_row = cold_row | F.col(key).isNull() | F.col(f"_unseen{i}").isNotNull()
    kept_label, out_label = labels
    cold_label = kept_label if cold == "return" else "dropped"
    label = F.when(~F.col("drawn"), kept_label).when(cold_row, cold_label).otherwise(out_label)
    return rows.select(*draw.columns, COPY_COLUMN, "stratum", "drawn", label.alias("split"))
