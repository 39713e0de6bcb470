"""The analysis chain over a data folder: split laws, curves and the final score."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratecraft.operators.splits import draw_size
from ratecraft.plans import analysis as A
from ratecraft.plans.workspace import Workspace, workspace

CORE = ["user_id", "movie_id", "rating", "ts"]


@pytest.fixture(scope="module")
def ws(spark, data_root):
    return workspace(spark, os.path.join(data_root, "odd"))


def _bag(df):
    return Counter(tuple(r) for r in df.select(*CORE).collect())


def test_dev_and_validation_partition_the_facts(ws):
    split = A.validation_split(ws)
    assert _bag(split.kept) + _bag(split.held) == _bag(ws.facts())
    assert split.held.join(split.kept, "movie_id", "left_anti").count() == 0
    assert split.held.join(split.kept, "user_id", "left_anti").count() == 0


def test_identical_rows_drawn_together_share_a_fate(ws):
    labelled = A.validation_split(ws).labelled.where("drawn")
    fates = labelled.groupBy(*CORE).agg(F.countDistinct("split").alias("k"))
    assert fates.where("k > 1").count() == 0


def test_train_rows_per_stratum(ws):
    tt = A.train_test_split(ws)
    labelled = tt.labelled
    per = labelled.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("split").isin("test", "dropped").cast("int")).alias("drawn")
    ).collect()
    for r in per:
        assert r["drawn"] == draw_size(r["n"], A.TEST_P)
    assert _bag(labelled) == _bag(A.validation_split(ws).kept)
    test, train = tt.held, tt.kept
    assert test.join(train, "movie_id", "left_anti").count() == 0
    assert test.join(train, "user_id", "left_anti").count() == 0


def test_rerun_reproduces_the_split(spark, ws):
    fresh = Workspace(spark, ws.data_dir)
    assert _bag(A.validation_split(fresh).held) == _bag(A.validation_split(ws).held)
    assert _bag(A.train_test_split(fresh).held) == _bag(A.train_test_split(ws).held)


def test_curves_and_leaderboard(ws):
    curves = A.tuning_curves(ws).collect()
    assert len(curves) == 123
    board = {r["model_no"]: r for r in A.leaderboard(ws).collect()}
    assert sorted(board) == [1, 2, 3, 4, 5, 6]
    assert board[1]["lambda"] is None and board[2]["lambda"] == 0.0
    best = {r["model_no"]: r for r in A.best_lambdas(ws).collect()}
    for m in (4, 5, 6):
        pts = [(c["lambda"], c["rmse"]) for c in curves if c["model_no"] == m and c["rmse"] is not None]
        if pts:
            low = min(r for _, r in pts)
            assert best[m]["rmse"] == pytest.approx(low, abs=1e-12)
            assert best[m]["lambda"] == min(l for l, r in pts if abs(r - low) <= 1e-12)


def test_final_score_matches_a_direct_computation(spark, ws):
    lam = A.final_lambda(ws)
    score = A.final_validation_score(ws).first()
    preds = A.final_predictions(ws)
    if lam is None:
        assert score["rmse"] is None
        return
    agg = preds.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("pred").isNull().cast("int")).alias("nn"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred"), 2))).alias("rmse"),
    ).first()
    assert score["n"] == agg["n"] and score["n_null"] == agg["nn"]
    if agg["nn"] == 0:
        assert score["rmse"] == pytest.approx(agg["rmse"], rel=1e-12)


def test_written_report_agrees_with_the_labels(ws):
    split = A.validation_split(ws)
    written = A.validation_report(ws).first()
    counted = A.split_report(split).first()
    assert tuple(written) == tuple(counted)


def test_strata_report_counts_the_written_sets(ws):
    report = A.strata_report(ws).collect()
    facts, held = ws.facts().count(), A.validation_split(ws).held.count()
    for name, p, n in (("validation", A.VALIDATION_P, facts), ("test", A.TEST_P, facts - held)):
        rows = [r for r in report if r["holdout"] == name]
        assert sum(r["n"] for r in rows) == n
        for r in rows:
            assert r["n_drawn"] == draw_size(r["n"], p) == r["n_held"] + r["n_returned"] + r["n_dropped"]
            assert r["n_dropped" if name == "validation" else "n_returned"] == 0
    assert sum(r["n_held"] for r in report if r["holdout"] == "validation") == held
    assert sum(r["n_held"] for r in report if r["holdout"] == "test") == A.train_test_split(ws).held.count()


def test_any_rating_time_passes(spark, data_root):
    """Times that no timestamp holds, and the 64-bit limits, go through facts, splits and models."""
    folder = os.path.join(data_root, "sf0.001")
    ratings = Workspace(spark, folder).table("ratings")
    times = [2**63 - 1, -(2**63), 1082154512000000, -1]
    odd = ratings.limit(40).withColumn("ts", F.element_at(F.array(*[F.lit(t) for t in times]), F.abs(F.hash("movie_id")) % 4 + 1))
    ws = Workspace(spark, folder, tables={"ratings": ratings.unionByName(odd)})
    assert ws.stored_facts().where(F.col("ts").isNotNull() & F.col("week").isNull()).count() == 0
    assert A.ratings_to_final_score(ws).count() == 7
