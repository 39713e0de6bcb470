"""Intervals for a model's error by redrawing users.

Ratings of one user are not independent, so chance is judged by drawing as
many users as there are, with replacement, each with all their ratings. Only
per-user sums are needed. Users are dealt into groups by a hash; one
multinomial draw says how many of each redraw come from each group, and each
group then redraws its own users. Together that is an exact draw over all
users, the same for a seed on any partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 4000
# Users a group holds at least on average, and the most groups there are.
GROUP_USERS, MAX_GROUPS = 1000, 256
MIDDLE = (2.5, 97.5)


def redrawn_sums(users: DataFrame, user: str, seed: int, draws: int = DRAWS) -> DataFrame:
    """``draw`` and, for every other column, its sum over the users of that redraw.

    ``users`` has one row per user and no nulls.
    """
    columns = [c for c in users.columns if c != user]
    n = users.count()
    groups = min(max(n // GROUP_USERS, 1), MAX_GROUPS)
    grouped = users.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), user), F.lit(groups)).cast("int"))
    sizes = np.zeros(groups)
    for row in grouped.groupBy("_group").count().collect():
        sizes[row["_group"]] = row["count"]
    taken = np.random.default_rng(seed).multinomial(n, sizes / max(n, 1), size=draws).astype(np.int32) if n else None

    def redraw(key, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows.sort_values(user)[columns].to_numpy(dtype=float)
        random = np.random.default_rng([seed, key[0]])
        out = np.empty((draws, len(columns)))
        for i, size in enumerate(taken[:, key[0]]):
            times = np.bincount(random.integers(0, len(values), size), minlength=len(values))
            out[i] = times @ values
        return pd.DataFrame(out, columns=columns).assign(draw=np.arange(draws))

    schema = ", ".join(f"`{c}` double" for c in columns) + ", draw int"
    drawn = grouped.groupBy("_group").applyInPandas(redraw, schema)
    return drawn.groupBy("draw").agg(*[F.sum(c).alias(c) for c in columns])


def error_intervals(users: DataFrame, user: str, models: list[int], seed: int, draws: int = DRAWS) -> dict[int, tuple]:
    """Per model number ``(lo, hi, gain_lo, gain_hi)``, the middle 95% of its rmse and of its gain on the model before.

    ``users`` holds each user's number of ratings ``n`` and, per model, the sum
    of squared errors ``sse<number>``. The gain is null if the model before is not in ``models``.
    """
    sums = redrawn_sums(users.select(user, "n", *[f"sse{m}" for m in models]), user, seed, draws).toPandas()
    if sums.empty:
        return {}
    rmse = {m: np.sqrt(sums[f"sse{m}"] / sums["n"]) for m in models}
    found = {}
    for m in models:
        gain = np.percentile(rmse[m - 1] - rmse[m], MIDDLE).tolist() if m - 1 in rmse else [None, None]
        found[m] = (*np.percentile(rmse[m], MIDDLE).tolist(), *gain)
    return found
