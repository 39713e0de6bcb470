"""Profiles on small made-up facts: division by zero, ties, null keys."""

from __future__ import annotations

from ratecraft.operators import profile

FACTS = "user_id bigint, movie_id bigint, rating double, title string, release_year int, week bigint"


def test_rate_is_null_for_a_release_in_the_end_year(spark):
    # Made-up facts: one movie released in the end year, one before, one too early.
    rows = [(1, 10, 4.0, "A (2018)", 2018, 0), (2, 20, 3.0, "B (2008)", 2008, 0), (3, 30, 5.0, "C (1990)", 1990, 0)]
    df = spark.createDataFrame(rows, FACTS)
    got = {r["movie_id"]: r for r in profile.movie_rating_rate(df).collect()}
    assert set(got) == {10, 20}
    assert got[10]["years"] == 0 and got[10]["rate"] is None
    assert got[20]["years"] == 10 and got[20]["rate"] == 0.1


def test_equal_counts_rank_the_lower_movie_first(spark):
    rows = [(1, 7, 4.0, "X", None, 0), (2, 5, 3.0, "Y", None, 0), (3, 9, 2.0, None, None, 0), (4, 9, 1.0, None, None, 0)]
    df = spark.createDataFrame(rows, FACTS)
    ranked = {r["movie_id"]: (r["rank"], r["title"]) for r in profile.most_rated(df).collect()}
    assert ranked == {9: (1, None), 5: (2, "Y"), 7: (3, "X")}


def test_null_keys_form_one_group(spark):
    rows = [(1, 7, 4.0, "X", None, None), (2, 5, 3.0, "Y", None, None), (3, 9, 2.0, "Z", 1999, 5)]
    df = spark.createDataFrame(rows, FACTS)
    years = {r["release_year"]: r["n"] for r in profile.counts_by(df, "release_year").collect()}
    weeks = {r["week"]: (r["mean_rating"], r["n"]) for r in profile.mean_by(df, "week").collect()}
    assert years == {None: 2, 1999: 1}
    assert weeks == {None: (3.5, 2), 5: (2.0, 1)}
