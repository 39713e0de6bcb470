"""The additive model on a small case worked out in exact fractions."""

from __future__ import annotations

from fractions import Fraction as Q

import pytest

from ratecraft.operators.effects import fit, lambda_grid, predict
from ratecraft.operators.evaluate import best_lambda, score_curves
from ratecraft.plans.store import TableStore

WEEK_A, WEEK_B = 979430400, 980035200
TRAIN = [
    (1, 10, 5.0, WEEK_A, 1995),
    (1, 20, 3.0, WEEK_A, 1995),
    (2, 10, 4.0, WEEK_B, 1995),
    (2, 30, 2.0, WEEK_B, 2001),
    (3, 20, 3.5, WEEK_A, 1995),
    (3, 30, 1.0, WEEK_B, 2001),
    (3, 10, 4.5, WEEK_B, 1995),
    (4, 20, 5.0, WEEK_A, 1995),
]
TEST = [(1, 30, 2.5, WEEK_B, 2001), (2, 20, 3.5, WEEK_A, 1995), (4, 10, 5.0, WEEK_A, 1995)]
SCHEMA = "user_id bigint, movie_id bigint, rating double, week bigint, release_year int"

# Expected effects per lambda: items, users, years, weeks.
EXPECTED = {
    0.0: ({10: Q(1), 20: Q(1, 3), 30: Q(-2)}, {1: Q(-1, 6), 2: Q(0), 3: Q(-5, 18), 4: Q(7, 6)},
          {1995: Q(-5, 108), 2001: Q(5, 36)}, {WEEK_A: Q(7, 216), WEEK_B: Q(-7, 216)}),
    1.0: ({10: Q(3, 4), 20: Q(1, 4), 30: Q(-4, 3)}, {1: Q(0), 2: Q(-5, 36), 3: Q(-7, 24), 4: Q(5, 8)},
          {1995: Q(79, 504), 2001: Q(-65, 216)}, {WEEK_A: Q(1, 126), WEEK_B: Q(-139, 3780)}),
    2.0: ({10: Q(3, 5), 20: Q(1, 5), 30: Q(-1)}, {1: Q(1, 20), 2: Q(-3, 20), 3: Q(-13, 50), 4: Q(13, 30)},
          {1995: Q(521, 2400), 2001: Q(-159, 400)}, {WEEK_A: Q(19, 720), WEEK_B: Q(-623, 7200)}),
}
RMSE = {  # item; plus user; plus year; plus week
    0.0: (0.673575, 0.799305, 0.712642, 0.742104),
    1.0: (0.495349, 0.215315, 0.397928, 0.419492),
    2.0: (0.532291, 0.272506, 0.291194, 0.328797),
}


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


def _effects(model, term, index):
    return {r["key"]: r["eff"][index] for r in model.tables[term].collect()}


def test_grid_fit_matches_exact_fractions(frames):
    train, _ = frames
    model = fit(train, lambdas=[0.0, 1.0, 2.0])
    assert model.mu == pytest.approx(3.5)
    for i, lam in enumerate([0.0, 1.0, 2.0]):
        for term, want in zip(["movie", "user", "year", "week"], EXPECTED[lam]):
            got = _effects(model, term, i)
            assert set(got) == set(want)
            for k, v in want.items():
                assert got[k] == pytest.approx(float(v), abs=1e-12), (lam, term, k)


def test_single_fit_equals_grid_point(frames):
    train, _ = frames
    grid = fit(train, lambdas=lambda_grid())
    single = fit(train, lambdas=[2.5])
    i = grid.lambdas.index(2.5)
    for term in ["movie", "user", "year", "week"]:
        a, b = _effects(grid, term, i), _effects(single, term, 0)
        assert a.keys() == b.keys()
        for k in a:
            assert a[k] == pytest.approx(b[k], abs=1e-12)


def test_curves_for_nested_models(frames):
    train, test = frames
    model = fit(train, lambdas=[0.0, 1.0, 2.0])
    rows = score_curves(model, test, {1: 0, 2: 1, 3: 2, 5: 3, 6: 4}).collect()
    by = {(r["model_no"], r["lambda"]): r for r in rows}
    for lam, want in RMSE.items():
        for m, w in zip([2, 3, 5, 6], want):
            assert by[(m, lam)]["rmse"] == pytest.approx(w, abs=1e-6)
    assert by[(1, 0.0)]["rmse"] == pytest.approx(1.040833, abs=1e-6)
    best = {r["model_no"]: r["lambda"] for r in best_lambda(score_curves(model, test, {3: 2, 6: 4})).collect()}
    # Two terms are best at lambda 1, four at lambda 2: each model keeps its own.
    assert best == {3: 1.0, 6: 2.0}


def test_predictions_are_not_clipped(frames):
    train, test = frames
    model = fit(train, lambdas=[0.0])
    preds = sorted(r["pred"] for r in predict(model, test).collect())
    assert preds == pytest.approx([1.439815, 3.819444, 5.652778], abs=1e-6)


def test_unseen_week_gives_null_unless_zero(spark, frames):
    train, _ = frames
    model = fit(train, lambdas=[1.0])
    cold = spark.createDataFrame([(1, 10, 4.0, 1, 1995)], SCHEMA)
    assert predict(model, cold).first()["pred"] is None
    assert predict(model, cold, unseen="zero").first()["pred"] is not None
    curve = score_curves(model, cold, {6: 4}).first()
    assert curve["n_null"] == 1 and curve["rmse"] is None


def test_null_year_is_one_key(spark):
    rows = [(1, 10, 4.0, 5, None), (2, 20, 2.0, 5, None), (3, 30, 3.0, 5, 1999)]
    df = spark.createDataFrame(rows, SCHEMA)
    model = fit(df, lambdas=[0.0])
    years = {r["key"]: r["n"] for r in model.tables["year"].collect()}
    assert years == {None: 2, 1999: 1}
    test = spark.createDataFrame([(1, 20, 3.0, 5, None)], SCHEMA)
    assert predict(model, test).first()["pred"] is not None


def test_negative_lambda_is_an_error(frames):
    with pytest.raises(ValueError):
        fit(frames[0], lambdas=[-1.0])


def test_best_lambda_skips_nulls_and_breaks_ties_low(spark):
    curve = spark.createDataFrame(
        [(6, 0.0, None), (6, 1.0, 0.5), (6, 2.0, 0.5), (4, 0.0, None)], "model_no int, lambda double, rmse double"
    )
    got = {r["model_no"]: (r["lambda"], r["rmse"]) for r in best_lambda(curve).collect()}
    assert got == {6: (1.0, 0.5), 4: (None, None)}


def test_plan_has_no_python_udf(frames):
    train, test = frames
    model = fit(train, lambdas=lambda_grid())
    plan = score_curves(model, test, {6: 4})._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pairs_of_years_and_weeks_carry_only_their_count(spark, frames, tmp_path):
    store = TableStore(spark, str(tmp_path / "fit"))
    model = fit(frames[0], lambdas=lambda_grid(), store=store)
    assert len(store.read("effects_year_week_pairs").columns) == 3
    assert _effects(model, "week", 4)[WEEK_A] == pytest.approx(float(EXPECTED[1.0][3][WEEK_A]), abs=1e-12)
