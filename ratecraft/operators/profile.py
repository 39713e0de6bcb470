"""Profiles of the rating facts: shape, distinct counts, counts and means by key.

All are grouped aggregates with partial (map-side) aggregation, so a key that
holds a large share of the rows is combined inside each task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.ranking import global_rank

# Defaults of the rating-rate profile: releases from this year on, and the
# year up to which ratings are counted.
RATE_MIN_YEAR = 1993
RATE_END_YEAR = 2018


def _n() -> F.Column:
    return F.count(F.lit(1)).alias("n")


def table_shape(facts: DataFrame) -> DataFrame:
    """Row and column count."""
    return facts.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(facts.columns)).cast("int").alias("n_columns")
    )


def global_mean(facts: DataFrame, rating: str = "rating") -> DataFrame:
    """The mean rating and the row count, one row."""
    return facts.agg(F.avg(rating).alias("mu"), F.count(F.lit(1)).alias("n"))


def distinct_counts(facts: DataFrame, item: str = "movie_id", user: str = "user_id") -> DataFrame:
    """Rows, exact distinct items and users, grid size and fill density.

    Assumes item and user are never null, as rating facts promise.
    """
    agg = facts.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(item).alias("n_movies"),
        F.count_distinct(user).alias("n_users"),
    )
    cells = (F.col("n_movies") * F.col("n_users")).cast("bigint")
    return agg.select(
        "n_rows",
        "n_movies",
        "n_users",
        cells.alias("cells"),
        F.try_divide(F.col("n_rows").cast("double"), cells.cast("double")).alias("density"),
    )


def counts_by(facts: DataFrame, key: str) -> DataFrame:
    """Number of rows per value of ``key`` (a null key is one group)."""
    return facts.groupBy(key).agg(_n())


def mean_by(facts: DataFrame, key: str, value: str = "rating") -> DataFrame:
    """Mean of ``value`` and row count per value of ``key``."""
    return facts.groupBy(key).agg(F.avg(value).alias("mean_rating"), _n())


def movie_count_and_year(facts: DataFrame) -> DataFrame:
    """Per movie: its number of ratings and its release year as text."""
    return facts.groupBy("movie_id").agg(
        _n(), F.min("release_year").cast("string").alias("year")
    )


def movie_rating_rate(
    facts: DataFrame, min_year: int = RATE_MIN_YEAR, end_year: int = RATE_END_YEAR
) -> DataFrame:
    """For movies released from ``min_year``: ratings per year since release and mean rating.

    Title and release year are constant within a movie, so ``min`` picks them
    exactly. A release in ``end_year`` gives a null rate instead of an error.
    """
    kept = facts.where(F.col("release_year") >= F.lit(min_year))
    per_movie = kept.groupBy("movie_id").agg(
        F.min("title").alias("title"),
        _n(),
        F.min("release_year").alias("release_year"),
        F.avg("rating").alias("mean_rating"),
    )
    years = (F.lit(end_year) - F.col("release_year")).cast("int")
    return per_movie.select(
        "movie_id",
        "title",
        "n",
        "release_year",
        years.alias("years"),
        "mean_rating",
        F.try_divide(F.col("n").cast("double"), years.cast("double")).alias("rate"),
    )


def most_rated(facts: DataFrame) -> DataFrame:
    """Movies ranked by number of ratings, ties to the lower movie_id."""
    per_movie = facts.groupBy("movie_id", "title").agg(F.count(F.lit(1)).alias("n_ratings"))
    ranked = global_rank(per_movie, [F.col("n_ratings").desc(), F.col("movie_id").asc()])
    return ranked.select("movie_id", "title", "n_ratings", "rank")


def preview(facts: DataFrame, n: int = 5) -> DataFrame:
    """A quick look at ``n`` rows; which rows is not fixed."""
    return facts.limit(n)


def genre_names(genres: Column | str) -> Column:
    """The different names in a ``|``-separated text, trimmed and lower-cased; null for a null text."""
    trimmed = F.transform(F.split(genres, r"\|"), lambda g: F.lower(F.regexp_replace(g, r"(?U)^\s+|\s+$", "")))
    return F.array_distinct(F.filter(trimmed, lambda g: g != ""))


def genre_counts(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``genre, n, mean_rating``: names are trimmed and lower-cased, and count once per rating.

    Ratings are summed per movie before genres are looked up, so a movie with
    very many ratings is one row in the join.
    """
    movies = ratings.groupBy("movie_id").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    return (
        movies.join(catalogue.select("movie_id", genre_names("genres").alias("names")), "movie_id", "left")
        .select(F.explode_outer("names").alias("genre"), "n", "total")
        .groupBy("genre")
        .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
    )
