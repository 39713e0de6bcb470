"""Jobs over the rating facts of a data folder: the facts themselves and their profiles.

Each job takes a Spark session and the folder holding the rating tables and
returns a DataFrame. The facts are written once per workspace and read back,
so every profile starts from a Parquet scan with column pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators import profile
from ratecraft.operators.facts import choose_titles, latest_ratings
from ratecraft.operators.facts import movie_release_years as release_years_of
from ratecraft.plans.facts_sql import CATALOGUE_SQL, RELEASE_YEAR_SQL, with_facts
from ratecraft.plans.workspace import workspace


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating facts: ratings with catalogue columns, release year, time and week."""
    return workspace(spark, data_dir).facts()


ENRICH_RATINGS_SQL = with_facts("SELECT * FROM facts")


def movie_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of every catalogue movie, read from the end of its title."""
    return release_years_of(workspace(spark, data_dir).table("movies"))


MOVIE_RELEASE_YEARS_SQL = (
    "WITH "
    + CATALOGUE_SQL
    + "\nSELECT movie_id, title, "
    + RELEASE_YEAR_SQL.format(t="title")
    + " AS release_year FROM catalogue"
)


def facts_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the facts."""
    return profile.table_shape(workspace(spark, data_dir).facts())


FACTS_SHAPE_SQL = with_facts(
    "SELECT count(*)::BIGINT AS n_rows, 9::INTEGER AS n_columns FROM facts"
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the facts with all their columns."""
    return profile.preview(workspace(spark, data_dir).facts(), 5)


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall mean rating and the number of facts."""
    return profile.global_mean(workspace(spark, data_dir).rated())


GLOBAL_MEAN_RATING_SQL = with_facts("SELECT avg(rating) AS mu, count(*)::BIGINT AS n FROM facts")


def distinct_users_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct movies and users, the grid size and its density."""
    return profile.distinct_counts(workspace(spark, data_dir).rated())


DISTINCT_USERS_MOVIES_SQL = with_facts(
    """SELECT n_rows, n_movies, n_users, n_movies * n_users AS cells,
          n_rows::DOUBLE / (n_movies * n_users) AS density
   FROM (SELECT count(*)::BIGINT AS n_rows,
                count(DISTINCT movie_id)::BIGINT AS n_movies,
                count(DISTINCT user_id)::BIGINT AS n_users FROM facts)"""
)


def rating_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rating value was given."""
    return profile.counts_by(workspace(spark, data_dir).rated(), "rating")


RATING_FREQUENCY_SQL = with_facts(
    "SELECT rating, count(*)::BIGINT AS n FROM facts GROUP BY rating"
)


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings per movie."""
    return profile.counts_by(workspace(spark, data_dir).rated(), "movie_id")


MOVIE_RATING_COUNTS_SQL = with_facts(
    "SELECT movie_id, count(*)::BIGINT AS n FROM facts GROUP BY movie_id"
)


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings per user."""
    return profile.counts_by(workspace(spark, data_dir).rated(), "user_id")


USER_RATING_COUNTS_SQL = with_facts(
    "SELECT user_id, count(*)::BIGINT AS n FROM facts GROUP BY user_id"
)


def release_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings per release year (the year in the title)."""
    return profile.counts_by(workspace(spark, data_dir).facts(), "release_year")


RELEASE_YEAR_COUNTS_SQL = with_facts(
    "SELECT release_year, count(*)::BIGINT AS n FROM facts GROUP BY release_year"
)


def movie_count_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: number of ratings and release year as text."""
    return profile.movie_count_and_year(workspace(spark, data_dir).facts())


MOVIE_COUNT_AND_YEAR_SQL = with_facts(
    """SELECT movie_id, count(*)::BIGINT AS n, CAST(min(release_year) AS VARCHAR) AS year
   FROM facts GROUP BY movie_id"""
)


def movie_rating_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per year since release against mean rating, for releases from 1993."""
    return profile.movie_rating_rate(workspace(spark, data_dir).facts())


MOVIE_RATING_RATE_SQL = with_facts(
    """SELECT movie_id, title, n, release_year, years, mean_rating,
          CASE WHEN years = 0 THEN NULL ELSE n::DOUBLE / years END AS rate
   FROM (SELECT movie_id, min(title) AS title, count(*)::BIGINT AS n,
                min(release_year) AS release_year,
                (2018 - min(release_year))::INTEGER AS years,
                avg(rating) AS mean_rating
         FROM facts WHERE release_year >= 1993 GROUP BY movie_id)"""
)


def weekly_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per rating week."""
    return profile.mean_by(workspace(spark, data_dir).rated(), "week")


WEEKLY_MEAN_RATING_SQL = with_facts(
    "SELECT week, avg(rating) AS mean_rating, count(*)::BIGINT AS n FROM facts GROUP BY week"
)


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw mean rating per user."""
    return profile.mean_by(workspace(spark, data_dir).rated(), "user_id")


USER_MEAN_RATING_SQL = with_facts(
    "SELECT user_id, avg(rating) AS mean_rating, count(*)::BIGINT AS n FROM facts GROUP BY user_id"
)


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies ranked by number of ratings, with titles."""
    return profile.most_rated(workspace(spark, data_dir).facts())


MOST_RATED_TITLES_SQL = with_facts(
    """SELECT movie_id, title, n_ratings,
          row_number() OVER (ORDER BY n_ratings DESC, movie_id ASC)::BIGINT AS rank
   FROM (SELECT movie_id, title, count(*)::BIGINT AS n_ratings FROM facts GROUP BY movie_id, title)"""
)


def movie_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings and mean rating per genre; ratings without a genre form one row."""
    ws = workspace(spark, data_dir)
    return profile.genre_counts(ws.rated(), choose_titles(ws.table("movies")))


MOVIE_GENRE_COUNTS_SQL = with_facts(
    """, named AS (
  SELECT rating, list_distinct(list_filter(
    list_transform(string_split(genres, '|'), lambda g: lower(regexp_replace(g, '^\\s+|\\s+$', '', 'g'))), lambda g: g <> '')) AS names
  FROM facts)
SELECT genre, count(*)::BIGINT AS n, avg(rating) AS mean_rating
FROM (SELECT rating, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS genre FROM named)
GROUP BY genre"""
)


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each movie, with the number of ratings it stands for."""
    return latest_ratings(workspace(spark, data_dir).table("ratings"))


CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, n FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, movie_id)::BIGINT AS n,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS place
  FROM ratings WHERE rating IS NOT NULL) WHERE place = 1"""
