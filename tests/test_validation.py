"""Folds, backtests, further terms, intervals and bursts against plain versions on small made-up ratings."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.operators.bootstrap import error_intervals
from ratecraft.operators.bursts import rating_bursts, steady_stretches
from ratecraft.plans.store import TableStore

WEEK = 604800
SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, release_year int, week bigint"


def made_up_ratings(n: int, seed: int, weeks: int = 6, users: int = 12, movies: int = 9) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        movie, week = int(rng.integers(movies)), int(rng.integers(weeks)) * WEEK + 259200
        year = None if movie == 0 else 1990 + movie % 3
        rows.append((int(rng.integers(users)), movie, float(rng.integers(1, 11)) / 2, week + 1000, year, week))
    return rows


@pytest.fixture
def store(spark):
    return TableStore(spark, label="test")


def test_intervals_hold_the_middle_of_the_draws(spark):
    rng = np.random.default_rng(8)
    n, a = rng.integers(1, 9, 60), rng.gamma(2, 1, 60)
    b = a * rng.uniform(0.7, 1.1, 60)
    users = spark.createDataFrame([(i, int(n[i]), float(a[i]), float(b[i])) for i in range(60)], "u int, n int, sse1 double, sse2 double")
    found = error_intervals(users.repartition(5), "u", [1, 2], seed=5)
    assert found == error_intervals(users.repartition(2), "u", [1, 2], seed=5)
    drawn = rng.integers(0, 60, (40_000, 60))
    rmse = [np.sqrt(s[drawn].sum(1) / n[drawn].sum(1)) for s in (a, b)]
    for values, lo, hi in [(rmse[0], *found[1][:2]), (rmse[1], *found[2][:2]), (rmse[0] - rmse[1], *found[2][2:])]:
        assert 0.015 < np.mean(values < lo) < 0.035 and 0.015 < np.mean(values > hi) < 0.035
    assert found[1][2:] == (None, None)


def test_redraws_over_several_groups_draw_every_user_slot(spark):
    users = spark.range(2500).select(F.col("id").alias("u"), F.lit(1).alias("n"), F.lit(4.0).alias("sse1"))
    assert error_intervals(users, "u", [1], seed=1, draws=50)[1][:2] == (2.0, 2.0)


def _score(cut, penalty):
    return sum(n * math.log(n / (end - start)) if n else 0.0 for start, end, n in cut) - penalty * (len(cut) - 1)


@pytest.mark.parametrize("seed", range(6))
def test_stretches_have_the_best_score_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    rates = np.repeat(rng.choice([0.2, 1, 6, 15], 4), rng.integers(2, 9, 4))
    series = rng.poisson(rates)
    series[0], series[-1] = 1, max(series[-1], 1)
    penalty, total, size = 2 * math.log(len(series)), np.concatenate([[0], np.cumsum(series)]), len(series)
    best = [penalty] + [-math.inf] * size
    for j in range(1, size + 1):
        best[j] = max(best[i] + _score([(i, j, total[j] - total[i])], 0) - penalty for i in range(j))
    weeks = np.flatnonzero(series)
    cut = steady_stretches(weeks, series[weeks], penalty)
    assert _score(cut, penalty) == pytest.approx(best[size], abs=1e-6)
    assert cut[0][0] == 0 and cut[-1][1] == size and all(a[1] == b[0] for a, b in zip(cut, cut[1:]))


def test_a_planted_burst_is_marked(spark):
    weeks = [w for w in range(-20, 30) for _ in range(40 if 3 <= w < 7 else 2)]
    rows = [(1, w * WEEK + 259200) for w in weeks] + [(2, 259200), (3, None), (4, -(2**62) // WEEK * WEEK + 259200), (4, 2**62 // WEEK * WEEK + 259200)]
    got = rating_bursts(spark.createDataFrame(rows, "movie_id bigint, week bigint")).orderBy("movie_id", "start_week").collect()
    first = [((r["start_week"] - 259200) // WEEK, (r["end_week"] - 259200) // WEEK, r["n"], r["burst"]) for r in got if r["movie_id"] == 1]
    assert first == [(-20, 2, 46, False), (3, 6, 160, True), (7, 29, 46, False)]
    assert [tuple(r) for r in got if r["movie_id"] == 2] == [(2, 259200, 259200, 1, 1.0, False)]
    assert sum(r["n"] for r in got if r["movie_id"] == 4) == 2
