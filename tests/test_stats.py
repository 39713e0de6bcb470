"""Histograms, box statistics, sketches and smoothers against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.operators import profile, sketches, smooth, stats
from ratecraft.operators.facts import enrich
from ratecraft.sources.tables import read_movies, read_ratings


def test_histogram_example(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 1, 2, 3, 5, 8]], "x double")
    rows = stats.histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [3, 2, 1, 0, 1]
    assert rows[0]["lower"] == -1.0 and rows[0]["upper"] == 1.0


def test_histogram_of_constant_values_has_one_bin(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = stats.histogram(df, "x", 30).collect()
    assert [(r["bin"], r["n"]) for r in rows] == [(0, 2)]


def test_box_example(spark):
    df = spark.createDataFrame([("a", v) for v in [1, 2, 3, 4, 5, 100]], "g string, n bigint")
    r = stats.box_stats(df, "g", "n").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.25, 3.5, 4.75)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1, 5, 1)


def _type7(values, p):
    return float(np.quantile(np.array(values, dtype=float), p))


def test_approx_box_within_one_percent_in_rank(spark):
    rng = np.random.default_rng(7)
    rows = [("big", int(v)) for v in rng.zipf(1.5, 5000) % 100000] + [("small", v) for v in [1, 10]]
    rows += [(None, 3), (None, 4), (None, 9)]
    df = spark.createDataFrame(rows, "g string, n bigint")
    got = {r["g"]: r for r in stats.approx_box_stats(df, "g", "n").collect()}
    for g in ["big", "small", None]:
        vals = [v for k, v in rows if k == g]
        assert got[g]["n_movies"] == len(vals)
        for p, col in zip([0.25, 0.5, 0.75], ["q1", "median", "q3"]):
            lo, hi = _type7(vals, max(p - 0.01, 0)), _type7(vals, min(p + 0.01, 1))
            assert lo - 1e-9 <= got[g][col] <= hi + 1e-9, (g, col)


@pytest.fixture(scope="module")
def facts(spark, data_root):
    d = os.path.join(data_root, "odd")
    return enrich(read_ratings(spark, d), read_movies(spark, d)).cache()


def test_heavy_hitters_against_exact_counts(facts):
    n = facts.count()
    exact = {r["movie_id"]: r["n"] for r in profile.counts_by(facts, "movie_id").collect()}
    got = {r["movie_id"]: r for r in sketches.heavy_hitters(facts, "movie_id").collect()}
    for movie, c in exact.items():
        if c >= 0.01 * n:
            assert movie in got
        if c < 0.009 * n:
            assert movie not in got
    for movie, r in got.items():
        assert abs(r["n_est"] - exact[movie]) <= 0.01 * exact[movie]


def test_approx_distinct_within_two_percent(facts):
    exact = profile.distinct_counts(facts).first()
    est = sketches.approx_distinct(facts, {"m": "movie_id", "u": "user_id"}).first()
    assert est["n_rows"] == exact["n_rows"]
    assert abs(est["m"] - exact["n_movies"]) <= 0.02 * exact["n_movies"]
    assert abs(est["u"] - exact["n_users"]) <= 0.02 * exact["n_users"]


def _loess_brute(xs, ys, x0, span=0.75):
    n = len(xs)
    q = int(math.floor(span * n))
    d = np.abs(xs - x0)
    radius = np.sort(d)[q - 1]
    w = np.where(d < radius, (1 - (d / radius) ** 3) ** 3, 0.0)
    scale = xs.max() - xs.min()
    u = (xs - x0) / scale
    X = np.stack([np.ones(n), u, u * u], axis=1)
    beta = np.linalg.pinv(X.T @ (w[:, None] * X)) @ (X.T @ (w * ys))
    return beta[0]


def test_loess_fit_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    xs = np.sort(rng.uniform(0, 1000, 300))
    ys = np.sin(xs / 150) + rng.normal(0, 0.2, len(xs))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x double, y double")
    rows = smooth.loess(df, "x", "y").collect()
    assert len(rows) == 80
    for r in rows[::7]:
        assert r["fit"] == pytest.approx(_loess_brute(xs, ys, r["x"]), abs=1e-8)
        assert r["lo"] < r["fit"] < r["hi"]


def test_loess_band_uses_the_fit_at_every_point(spark):
    rng = np.random.default_rng(4)
    xs = np.sort(rng.choice(400, 90, replace=False)).astype(float)
    ys = np.cos(xs / 60) + rng.normal(0, 0.3, len(xs))
    # Fitting each unit vector gives the columns of the smoother matrix.
    matrix = lambda at: np.array([[_loess_brute(xs, unit, x) for unit in np.eye(len(xs))] for x in at])
    rest = np.eye(len(xs)) - matrix(xs)
    sigma = np.sqrt(np.sum((rest @ ys) ** 2) / np.trace(rest @ rest.T))
    rows = smooth.loess(spark.createDataFrame(list(zip(xs.tolist(), ys.tolist())), "x double, y double"), "x", "y").collect()
    want = sigma * np.linalg.norm(matrix([r["x"] for r in rows]), axis=1)
    assert [r["se"] for r in rows] == pytest.approx(want.tolist(), rel=1e-6)


@pytest.mark.parametrize("points", [[], [(1.0, 2.0)], [(1.0, 2.0), (1.0, 3.0)], [(1.0, 2.0), (5.0, 3.0), (None, 1.0)]])
def test_loess_of_few_points(spark, points):
    rows = smooth.loess(spark.createDataFrame(points, "x double, y double"), "x", "y").collect()
    assert len(rows) == (80 if points else 0)


def test_spline_follows_a_line(spark):
    xs = np.linspace(0, 50, 400)
    df = spark.createDataFrame([(float(x), 2.0 + 0.1 * float(x)) for x in xs], "x double, y double")
    rows = smooth.spline(df, "x", "y").collect()
    assert len(rows) == 80
    for r in rows:
        assert r["fit"] == pytest.approx(2.0 + 0.1 * r["x"], abs=1e-6)


@pytest.mark.parametrize("m", [1, 2, 3, 199, 200, 201, 999, 1001, 20_000])
def test_approximate_quartiles_of_any_group_size(spark, m):
    df = spark.range(m).select(F.lit("g").alias("g"), (F.col("id") * 3).alias("n"))
    row = stats.approx_box_stats(df, "g", "n").first()
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert row[name] == pytest.approx(3 * (m - 1) * p, abs=max(1e-9, 0.01 * 3 * m if m > 1000 else 0))


def test_heavy_hitters_with_a_small_share(spark):
    # 1,500 values hold 0.06% each; the rest occur once.
    df = spark.range(1_000_000).select(F.when(F.col("id") < 900_000, F.col("id") % 1500).otherwise(F.col("id")).alias("k"))
    found = {r["k"]: r["n_est"] for r in sketches.heavy_hitters(df.repartition(16), "k", min_share=0.0005).collect()}
    assert set(found) == set(range(1500))
    assert all(n == pytest.approx(600, rel=0.1) for n in found.values())
