"""Stretches of steady activity: where the number of events per week changes.

A series is cut so that a Poisson model with one rate per stretch fits best,
each further stretch costing a penalty. The best cut is found exactly by
dynamic programming over possible cuts, dropping those that can never again
be best (Killick, Fearnhead and Eckley 2012).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import FIRST_SUNDAY, SECONDS_PER_WEEK

BURST_SCHEMA = "movie_id bigint, start_week bigint, end_week bigint, n bigint, per_week double, burst boolean"


def steady_stretches(weeks: np.ndarray, counts: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """``(first week, week after the last, events)`` of each stretch.

    ``weeks`` are the numbers of the weeks with events, ascending. A best cut
    never lies inside a gap, so only the edges of weeks with events are tried.
    """
    edges = np.unique(np.concatenate([weeks, weeks + 1]))
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(weeks, edges)]
    best, previous = np.zeros(len(edges)), np.zeros(len(edges), np.int64)
    best[0] = penalty
    open_cuts = np.array([0])
    for j in range(1, len(edges)):
        events, length = before[j] - before[open_cuts], edges[j] - edges[open_cuts]
        value = best[open_cuts] + events * np.log(np.maximum(events, 1) / length)
        top = int(np.argmax(value))
        best[j], previous[j] = value[top] - penalty, open_cuts[top]
        open_cuts = np.append(open_cuts[value > best[j] - 1e-7], j)
    found, j = [], len(edges) - 1
    while j > 0:
        i = int(previous[j])
        found.append((int(edges[i]), int(edges[j]), int(before[j] - before[i])))
        j = i
    return found[::-1]


def rating_bursts(facts: DataFrame, penalty: float | None = None) -> DataFrame:
    """``movie_id, start_week, end_week, n, per_week, burst``: each movie's stretches of steady ratings per week.

    A burst is a stretch with more ratings per week than each neighbour. The
    ratings are counted per movie and week first, so a task holds one number
    per week of a movie. The penalty is 2 ln(weeks) by default.
    """
    # Weeks start on Sundays, so the division leaves no rest.
    number = F.expr(f"week div {SECONDS_PER_WEEK} - if(week < {FIRST_SUNDAY}, 1, 0)")
    weekly = facts.where("week is not null").groupBy("movie_id", number.alias("number")).agg(F.count(F.lit(1)).alias("n"))

    def cut(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        weeks = rows["number"].to_numpy()
        price = 2 * math.log(weeks[-1] - weeks[0] + 1) if penalty is None else penalty
        found = steady_stretches(weeks, rows["n"].to_numpy(), price)
        rates = [n / (end - start) for start, end, n in found]
        around = [[rates[k] for k in (i - 1, i + 1) if 0 <= k < len(rates)] for i in range(len(rates))]
        return pd.DataFrame(
            {
                "movie_id": key[0],
                "start_week": [start * SECONDS_PER_WEEK + FIRST_SUNDAY for start, _, _ in found],
                "end_week": [(end - 1) * SECONDS_PER_WEEK + FIRST_SUNDAY for _, end, _ in found],
                "n": [n for _, _, n in found],
                "per_week": rates,
                "burst": [bool(near) and rate > max(near) for rate, near in zip(rates, around)],
            }
        )

    return weekly.groupBy("movie_id").applyInPandas(cut, BURST_SCHEMA)
