"""Plan checks: pushdown and pruning reach the scan, and no Python runs per row."""

from __future__ import annotations


from ratecraft.operators.effects import fit, lambda_grid
from ratecraft.operators.evaluate import score_curves
from ratecraft.operators.facts import enrich
from ratecraft.operators.profile import counts_by
from ratecraft.operators.splits import Draw
from ratecraft.sources.tables import read_movies, read_ratings

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_is_pruned_and_filtered(spark, small_dir):
    facts = enrich(read_ratings(spark, small_dir), read_movies(spark, small_dir), check_catalogue_size=False)
    plan = _plan(counts_by(facts.select("movie_id", "rating"), "movie_id"))
    assert "PushedFilters: [IsNotNull(rating)]" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


def test_model_plans_stay_in_the_jvm(spark, small_dir):
    facts = enrich(read_ratings(spark, small_dir), read_movies(spark, small_dir))
    model = fit(facts, lambdas=lambda_grid())
    plans = [_plan(model.tables[t]) for t in model.terms]
    plans.append(_plan(score_curves(model, facts, {4: 2, 6: 4})))
    plans.append(_plan(Draw(facts, 0.1, 1).flagged()))
    for plan in plans:
        assert not any(node in plan for node in PYTHON_NODES)


def test_year_effects_are_broadcast(spark, small_dir):
    facts = enrich(read_ratings(spark, small_dir), read_movies(spark, small_dir))
    model = fit(facts, lambdas=[1.0])
    plan = _plan(model.tables["week"])
    assert "BroadcastHashJoin" in plan


def _jobs(spark, group, action):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_the_grid(spark, small_dir):
    facts = enrich(read_ratings(spark, small_dir), read_movies(spark, small_dir), check_catalogue_size=False)
    facts = facts.cache()
    facts.count()

    def run(grid):
        model = fit(facts, lambdas=grid)
        score_curves(model, facts, {4: 2, 5: 3, 6: 4}).collect()

    small = _jobs(spark, "grid-small", lambda: run([0.0, 1.0]))
    large = _jobs(spark, "grid-large", lambda: run(lambda_grid()))
    facts.unpersist()
    assert large == small
