"""Stratified draws and holdouts: exact sizes, reproducibility, cold-row rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratecraft.operators.facts import enrich
from ratecraft.operators.splits import Draw, draw_size, split_holdout, strata_breaks
from ratecraft.plans.store import TableStore
from ratecraft.sources.tables import read_movies, read_ratings

SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"


def test_draw_size_is_exact():
    assert draw_size(100, 0.07) == 7
    assert draw_size(10, 0.1) == 1
    assert draw_size(11, 0.1) == 2
    assert draw_size(0, 0.1) == 0


@pytest.fixture(scope="module")
def facts(spark, data_root):
    d = os.path.join(data_root, "odd")
    return enrich(read_ratings(spark, d), read_movies(spark, d)).cache()


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_each_stratum_draws_ceil_n_p(facts):
    draw = Draw(facts, 0.1, 1)
    sizes = {r["stratum"]: (r["n"], r["n_drawn"]) for r in draw.strata_sizes().collect()}
    got = {r["stratum"]: r["k"] for r in draw.flagged().where("drawn").groupBy("stratum").agg(F.count("*").alias("k")).collect()}
    assert sum(n for n, _ in sizes.values()) == facts.count()
    for s, (n, k) in sizes.items():
        assert k == draw_size(n, 0.1)
        assert got.get(s, 0) == k


def test_draw_ignores_partitioning_and_depends_on_seed(facts):
    cols = ["user_id", "movie_id", "rating", "ts"]
    a = _bag(Draw(facts, 0.1, 1).flagged().where("drawn"), cols)
    b = _bag(Draw(facts.repartition(13, "ts"), 0.1, 1).flagged().where("drawn"), cols)
    c = _bag(Draw(facts.coalesce(1), 0.1, 2).flagged().where("drawn"), cols)
    assert a == b
    assert a != c


def test_one_stratum_when_all_ratings_are_equal(spark):
    rows = [(i, i, 3.0, i) for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA)
    breaks, n = strata_breaks(df)
    assert breaks == [3.0] and n == 100
    draw = Draw(df, 0.07, 5)
    assert draw.flagged().where("drawn").count() == 7
    assert [tuple(r) for r in draw.strata_sizes().collect()] == [(1, 3.0, 3.0, 100, 7)]


def test_copies_are_separate_rows(spark):
    # Made-up ratings: two rows, each repeated fifty times.
    rows = [(1, 1, 4.0, 10)] * 50 + [(2, 2, 2.0, 20)] * 50
    df = spark.createDataFrame(rows, SCHEMA)
    flagged = Draw(df, 0.3, 1).flagged()
    assert flagged.count() == 100
    assert flagged.where("drawn").count() == 30


def test_validation_split_laws(facts):
    labelled = split_holdout(facts, 0.1, 1, cold="return", labels=("dev", "validation"))
    cols = ["user_id", "movie_id", "rating", "ts"]
    assert _bag(labelled, cols) == _bag(facts, cols)
    dev = labelled.where("split = 'dev'")
    val = labelled.where("split = 'validation'")
    assert val.join(dev, "movie_id", "left_anti").count() == 0
    assert val.join(dev, "user_id", "left_anti").count() == 0
    assert val.count() <= labelled.where("drawn").count()


def test_cold_rows_return_or_drop(spark):
    # Made-up ratings: movie 99 is rated once, so if drawn it is unseen elsewhere.
    rows = [(u, m, float(1 + (u + m) % 5), u * 1000 + m) for u in range(1, 21) for m in range(1, 6)]
    rows.append((1, 99, 3.0, 7))
    df = spark.createDataFrame(rows, SCHEMA)
    for seed in range(1, 40):
        flagged = Draw(df, 0.5, seed).flagged()
        if flagged.where("movie_id = 99 AND drawn").count():
            break
    else:
        pytest.skip("the single rating was never drawn")
    back = split_holdout(df, 0.5, seed, cold="return").where("movie_id = 99").first()["split"]
    dropped = split_holdout(df, 0.5, seed, cold="drop", labels=("train", "test")).where("movie_id = 99").first()["split"]
    assert back == "dev"
    assert dropped == "dropped"


def test_a_row_repeated_thousands_of_times_is_numbered_in_chunks(spark):
    from ratecraft.operators.splits import COPY_CHUNK, numbered_copies

    # Made-up ratings: one row repeated far beyond one chunk, one row once.
    rows = [(7, 8, 4.0, 100)] * (2 * COPY_CHUNK + 5) + [(1, 2, 3.0, 50)]
    df = spark.createDataFrame(rows, SCHEMA)
    numbered = numbered_copies(df, ["user_id", "movie_id", "rating", "ts"]).collect()
    hot = sorted(r["copy_no"] for r in numbered if r["user_id"] == 7)
    assert hot == list(range(2 * COPY_CHUNK + 5))
    assert [r["copy_no"] for r in numbered if r["user_id"] == 1] == [0]
    drawn = Draw(df, 0.5, 3).flagged().where("drawn").count()
    assert drawn == draw_size(len(rows), 0.5)


def test_drawn_rows_come_first_in_hash_order(spark):
    # Made-up ratings, some without a time and some repeated.
    rows = [(i % 40, i % 7, (i % 9 + 1) / 2, i % 5 or None) for i in range(3000)]
    draw = Draw(spark.createDataFrame(rows, SCHEMA), 0.1, 1)
    rows = draw.keyed.select("_stratum", draw._order().alias("at"), *draw.identity, "copy_no").collect()
    drawn = _bag(draw.flagged().where("drawn"), [*draw.identity, "copy_no"])
    strata = {}
    for r in rows:
        strata.setdefault(r["_stratum"], []).append(r)
    expected = Counter()
    for members in strata.values():
        members.sort(key=lambda r: [(x is not None, x) for x in r["at"]])
        expected.update(tuple(r)[2:] for r in members[: draw_size(len(members), 0.1)])
    assert drawn == expected


def test_labelling_leaves_the_rows_where_they_are(spark, facts, tmp_path):
    store = TableStore(spark, str(tmp_path / "split"))
    labelled = split_holdout(facts, 0.1, 1, cold="drop", store=store)
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning(user_id" not in plan
