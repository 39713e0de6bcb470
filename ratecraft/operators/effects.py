"""Additive rating model: mean plus shrunk item, user, release-year and week effects.

For an ordered list of terms, the effect of value ``v`` of term ``k`` is

    b_k(v) = sum over training rows with k = v of (rating - mu - earlier effects) / (n_v + lambda)

computed in one forward pass (item, then user, then year, then week), with one
lambda shared by all terms. ``lambda = 0`` gives plain means.

A whole grid of lambdas is fitted at once: each key carries an array with one
effect per grid value, and each term is one grouped aggregate with one sum per
grid value. The training rows are never multiplied by the grid, and the number
of jobs does not grow with it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import SECONDS_PER_WEEK
from ratecraft.operators.joins import measured_broadcast
from ratecraft.plans.store import TableStore

# Term name -> key column of the rating facts.
TERM_KEYS = {"movie": "movie_id", "user": "user_id", "year": "release_year", "week": "week"}
ALL_TERMS = ("movie", "user", "year", "week")

# Release years are read from four characters, so they lie in -999..9999 (plus
# null): the year table is small by construction and is always broadcast.
BOUNDED_TERMS = frozenset({"year"})


def lambda_grid(start: float = 0.0, stop: float = 10.0, step: float = 0.25) -> list[float]:
    """Inclusive grid ``start, start + step, ..., stop`` (41 values by default)."""
    count = int(round((stop - start) / step)) + 1
    return [start + i * step for i in range(count)]


def check_lambdas(lambdas: list[float]) -> list[float]:
    values = [float(x) for x in lambdas]
    if not values:
        raise ValueError("at least one lambda is needed")
    bad = [x for x in values if not x >= 0]
    if bad:
        raise ValueError(f"lambda must be >= 0, got {bad}")
    return values


@dataclass
class EffectsModel:
    """A fitted grid: ``mu`` and, per term, a table ``(key, n, eff)`` with ``eff[i]``
    the effect at ``lambdas[i]``."""

    mu: float | None
    n: int
    lambdas: list[float]
    terms: list[str]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    # The first term's raw sum and count per key ``(key, n, s)``, from which all its effects follow.
    sums: DataFrame | None = None

    def key_of(self, term: str) -> str:
        return TERM_KEYS[term]

    def effect_table(self, term: str, index: int = 0) -> DataFrame:
        """One term's effects at one grid value: ``(<key>, effect, n)``."""
        key = TERM_KEYS[term]
        return self.tables[term].select(
            F.col("key").alias(key), F.col("eff")[index].alias("effect"), "n"
        )

    def long_form(self, spark, index: int = 0) -> DataFrame:
        """The model as rows ``(term, key, effect, n)``: a 'mu' row, then one per key."""
        parts = []
        for term in self.terms:
            t = self.tables[term]
            parts.append(
                t.select(
                    F.lit(term).alias("term"),
                    F.col("key").cast("bigint").alias("key"),
                    F.col("eff")[index].alias("effect"),
                    F.col("n").cast("bigint").alias("n"),
                )
            )
        mu_row = spark.createDataFrame(
            [("mu", None, self.mu, self.n)], "term string, key bigint, effect double, n bigint"
        )
        out = mu_row
        for p in parts:
            out = out.unionByName(p)
        return out


def fit(
    train: DataFrame,
    terms: list[str] | tuple[str, ...] = ALL_TERMS,
    lambdas: list[float] | float = 0.0,
    store: TableStore | None = None,
    prefix: str = "effects",
    rating: str = "rating",
) -> EffectsModel:
    """Fits the mean and the terms, in order, at every lambda of ``lambdas``.

    With a ``store``, each term's table is written as soon as it is fitted, so the
    next term starts from a Parquet scan of a small table, not from the plan
    that built it.
    """
    grid = check_lambdas(lambdas if isinstance(lambdas, (list, tuple)) else [lambdas])
    terms = list(terms)
    for t in terms:
        if t not in TERM_KEYS:
            raise ValueError(f"unknown term {t!r}; use {sorted(TERM_KEYS)}")
    keys = sorted({TERM_KEYS[t] for t in terms})
    rows = train.where(F.col(rating).isNotNull()).select(*keys, F.col(rating).alias("_r"))
    if not terms:
        stats = rows.agg(F.avg("_r").alias("mu"), F.count(F.lit(1)).alias("n")).first()
        return EffectsModel(mu=stats["mu"], n=int(stats["n"]), lambdas=grid, terms=terms)
    # The first term needs only raw sums per key; the mean follows from that
    # small table, so no separate pass over the training rows is needed.
    first_key = TERM_KEYS[terms[0]]
    raw = rows.groupBy(first_key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sum("_r").alias("s")
    ).select(F.col(first_key).alias("key"), "n", "s")
    lookup = raw
    if store is not None:
        raw = store.write(raw, f"{prefix}_{terms[0]}_sums")
        lookup, _ = measured_broadcast(raw)
    stats = raw.agg(F.sum("s").alias("s"), F.sum("n").alias("n")).first()
    n = int(stats["n"] or 0)
    mu = stats["s"] / n if n else None
    model = EffectsModel(mu=mu, n=n, lambdas=grid, terms=terms, sums=lookup)
    mu_col = F.lit(mu if mu is not None else 0.0)
    earlier: list = []
    attach: list = []
    for i, term in enumerate(terms):
        key = TERM_KEYS[term]
        # The latest term is attached first: where that takes a shuffle, the
        # rows still carry nothing but their keys and rating.
        ahead = rows
        for join in reversed(attach):
            ahead = join(ahead)
        if i > 0 and term in BOUNDED_TERMS and i == len(terms) - 2:
            # A bounded term followed by the last term: both come from one pass
            # over the training rows.
            last = terms[-1]
            keys = [F.struct(F.lit(t).alias("term"), F.col(TERM_KEYS[t]).cast("bigint").alias("key")) for t in (term, last)]
            sums = ahead.select("*", F.inline(F.array(*keys))).groupBy("term", "key").agg(
                F.count(F.lit(1)).alias("n"), *_residual_sums(mu_col, earlier, len(grid))
            )
            pairs = rows.groupBy(F.col(key).alias("first"), F.col(TERM_KEYS[last]).alias("last")).agg(F.count(F.lit(1)).alias("n"))
            if store is not None:
                sums = store.write(sums, f"{prefix}_{term}_{last}_sums")
                pairs = store.write(pairs, f"{prefix}_{term}_{last}_pairs")
            model.tables[term], table = _last_effects(sums, pairs, term, last, grid)
            model.tables[last] = store.write(table, f"{prefix}_{last}") if store is not None else table
            break
        if i == 0:
            centred = F.col("s") - F.col("n") * mu_col
            eff = F.array(*[centred / (F.col("n") + F.lit(lam)) for lam in grid])
            # Effects at one lambda are as small as the sums, and looked up alike.
            table = (lookup if len(grid) == 1 else raw).select("key", "n", eff.alias("eff"))
        else:
            residuals = _residual_sums(mu_col, earlier, len(grid))
            agg = ahead.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *residuals)
            table = agg.select(F.col(key).alias("key"), F.col("n").cast("bigint").alias("n"), _shrunk(grid).alias("eff"))
            if store is not None:
                table = store.write(table, f"{prefix}_{term}")
        model.tables[term] = table
        if i == 0:
            # The first term rides along as its raw sum and count (two
            # numbers per row, not a grid-sized array); each grid
            # position's effect is computed in place.
            attach.append(lambda to, key=key: attach_sums(to, lookup, key))
            earlier.append(
                lambda li: (F.col("_s0") - F.col("_n0") * mu_col) / (F.col("_n0") + F.lit(grid[li]))
            )
        else:
            attach.append(
                lambda to, table=table, key=key, name=f"_e{i}", small=term in BOUNDED_TERMS: _attach(to, table, key, name, small)
            )
            earlier.append(lambda li, name=f"_e{i}": F.col(name)[li])
    return model


def _shrunk(grid: list[float]) -> Column:
    """Per grid position: the residual sum over the count plus lambda."""
    return F.array(*[F.col(f"s{li}") / (F.col("n") + F.lit(lam)) for li, lam in enumerate(grid)])


def _residual_sums(mu_col: Column, earlier: list, size: int) -> list[Column]:
    """Per grid position: sum of the rating minus the mean and the earlier effects.

    ``earlier`` holds, per earlier term, a function from a grid position to
    that term's effect on the row.
    """
    sums = []
    for li in range(size):
        r = F.col("_r") - mu_col
        for effect in earlier:
            r = r - effect(li)
        sums.append(F.sum(r).alias(f"s{li}"))
    return sums


def _last_effects(
    sums: DataFrame, pairs: DataFrame, term: str, last: str, grid: list[float]
) -> tuple[DataFrame, DataFrame]:
    """Effects of a bounded term and of the term after it.

    ``sums`` holds what the terms before both leave, per key of either. The last
    term's residual also lacks the bounded term's effect: over a key's rows,
    that effect times the rows that share both keys, which ``pairs`` counts.
    """
    of = lambda t: sums.where(F.col("term") == t)
    first = of(term).select(F.col("key").cast(pairs.schema["first"].dataType).alias("key"), F.col("n").cast("bigint").alias("n"), _shrunk(grid).alias("eff"))
    lookup = F.broadcast(first.select(F.col("key").alias("_k"), F.col("eff").alias("_b")))
    taken = pairs.join(lookup, F.col("first").eqNullSafe(F.col("_k")), "left").groupBy("last").agg(
        *[F.sum(F.col("n") * F.col("_b")[li]).alias(f"t{li}") for li in range(len(grid))]
    )
    left = of(last).join(taken, F.col("key").eqNullSafe(F.col("last")))
    effects = [(F.col(f"s{li}") - F.col(f"t{li}")) / (F.col("n") + F.lit(lam)) for li, lam in enumerate(grid)]
    second = left.select(F.col("last").alias("key"), F.col("n").cast("bigint").alias("n"), F.array(*effects).alias("eff"))
    return first, second


def attach_sums(rows: DataFrame, raw: DataFrame, key: str) -> DataFrame:
    """Adds the first term's raw sum and count to each row (null-safe left join)."""
    right = raw.select(F.col("key").alias("_k0"), F.col("s").alias("_s0"), F.col("n").alias("_n0"))
    joined = rows.join(right, rows[key].eqNullSafe(right["_k0"]), "left")
    return joined.drop("_k0")


def _attach(rows: DataFrame, table: DataFrame, key: str, name: str, broadcast: bool) -> DataFrame:
    """Adds a term's effect array to each row by a null-safe many-to-one left join."""
    right = table.select(F.col("key").alias(f"{name}_key"), F.col("eff").alias(name))
    if broadcast:
        right = F.broadcast(right)
    joined = rows.join(right, rows[key].eqNullSafe(right[f"{name}_key"]), "left")
    return joined.drop(f"{name}_key")


def with_effects(
    model: EffectsModel, rows: DataFrame, upto: int | None = None, start: int = 0
) -> tuple[DataFrame, list[str]]:
    """Attaches the effect arrays of the terms from ``start`` to ``upto`` to ``rows``."""
    names = []
    for i, term in list(enumerate(model.terms[:upto]))[start:]:
        name = f"_p{i}"
        rows = _attach(rows, model.tables[term], TERM_KEYS[term], name, term in BOUNDED_TERMS)
        names.append(name)
    return rows, names


def prediction(model: EffectsModel, names: list[str], index: int, unseen: str = "null") -> Column:
    """``mu`` plus the attached effects at grid position ``index``; never clipped.

    ``unseen='null'`` gives null when any key was absent from training;
    ``'zero'`` counts a missing effect as 0.
    """
    if unseen not in ("null", "zero"):
        raise ValueError("unseen must be 'null' or 'zero'")
    pred = F.lit(model.mu).cast("double")
    for name in names:
        e = F.col(name)[index]
        pred = pred + (F.coalesce(e, F.lit(0.0)) if unseen == "zero" else e)
    return pred


def predict(
    model: EffectsModel,
    rows: DataFrame,
    index: int = 0,
    unseen: str = "null",
    keep: list[str] | None = None,
) -> DataFrame:
    """Rows with a ``pred`` column at grid position ``index``."""
    attached, names = with_effects(model, rows)
    out = attached.withColumn("pred", prediction(model, names, index, unseen))
    cols = (keep or rows.columns) + ["pred"]
    return out.select(*cols)


def user_drift(rows: DataFrame, lam: float = 0.0) -> DataFrame:
    """``user_id, center, drift, n``: how each user's ``residual`` changes, in stars per week.

    ``center`` is the user's mean ``week``; rows without a week don't count.
    The slope is the covariance of residual and week over the week's variance,
    which Spark combines before the shuffle, so no user's rows are gathered.
    """
    (lam,) = check_lambdas([lam])
    week = F.col("week") / SECONDS_PER_WEEK
    residual = F.when(F.col("week").isNotNull(), F.col("residual"))
    sums = rows.groupBy("user_id").agg(
        F.avg("week").alias("center"),
        F.count("week").alias("n"),
        F.covar_pop(week, residual).alias("covariance"),
        F.var_pop(week).alias("variance"),
        (F.min("week") < F.max("week")).alias("moves"),
    )
    slope = F.col("n") * F.col("covariance") / (F.col("n") * F.col("variance") + F.lit(lam))
    return sums.select("user_id", "center", F.when(F.col("moves"), slope).otherwise(0.0).alias("drift"), "n")
