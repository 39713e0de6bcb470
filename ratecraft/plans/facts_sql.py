"""Reference SQL (DuckDB dialect) for the rating facts, used to test the Spark jobs.

The tables ``ratings`` and ``movies`` are expected as views. The statements
restate each job's definition in plain SQL over the whole tables; tests run
them in DuckDB and compare with the Spark result.
"""

# One catalogue row per movie: smallest title, nulls last, then smallest genres.
CATALOGUE_SQL = """
catalogue AS (
  SELECT movie_id, title, genres FROM (
    SELECT movie_id, title, genres,
           row_number() OVER (PARTITION BY movie_id
                              ORDER BY title ASC NULLS LAST, genres ASC NULLS LAST) AS pick
    FROM movies) WHERE pick = 1)"""

# Release year: the four characters before the title's last one, trimmed, if
# they are an optional sign and digits.
RELEASE_YEAR_SQL = """
CASE WHEN regexp_full_match(
            regexp_replace(substring({t}, greatest(length({t}) - 4, 1),
                                     length({t}) - greatest(length({t}) - 4, 1)),
                           '^\\s+|\\s+$', '', 'g'),
            '[+-]?[0-9]+')
     THEN TRY_CAST(regexp_replace(substring({t}, greatest(length({t}) - 4, 1),
                                            length({t}) - greatest(length({t}) - 4, 1)),
                                  '^\\s+|\\s+$', '', 'g') AS INTEGER)
END"""

# Nearest Sunday 00:00:00 UTC in epoch seconds; Wednesday noon goes later.
WEEK_SQL = "(({ts}) + 43200) - (((({ts}) + 43200) % 604800) + 604800) % 604800 + 259200"

FACTS_SQL = (
    "WITH "
    + CATALOGUE_SQL
    + """,
facts AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, c.title, c.genres,
         """
    + RELEASE_YEAR_SQL.format(t="c.title")
    + """ AS release_year,
         make_timestamp(r.ts * 1000000) AS rated_at,
         """
    + WEEK_SQL.format(ts="r.ts")
    + """ AS week
  FROM ratings r LEFT JOIN catalogue c ON r.movie_id = c.movie_id
  WHERE r.rating IS NOT NULL)
"""
)


def with_facts(select: str) -> str:
    """A statement over the ``facts`` (and ``catalogue``) views defined above."""
    return FACTS_SQL + select


def effects_sql(lam: float) -> str:
    """CTEs ``mu, bm, bu, byr, bw``: the mean and four effect tables of the facts at ``lam``."""
    return f""", mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM facts),
bm AS (SELECT movie_id, sum(rating - mu) / (count(*) + {lam}) AS b_m, count(*)::BIGINT AS n
       FROM facts, mu GROUP BY movie_id),
bu AS (SELECT user_id, sum(rating - mu - b_m) / (count(*) + {lam}) AS b_u, count(*)::BIGINT AS n
       FROM facts JOIN bm USING (movie_id), mu GROUP BY user_id),
byr AS (SELECT release_year, sum(rating - mu - b_m - b_u) / (count(*) + {lam}) AS b_y,
              count(*)::BIGINT AS n
       FROM facts JOIN bm USING (movie_id) JOIN bu USING (user_id), mu GROUP BY release_year),
bw AS (SELECT week, sum(rating - mu - b_m - b_u - b_y) / (count(*) + {lam}) AS b_w, count(*)::BIGINT AS n
       FROM facts f JOIN bm USING (movie_id) JOIN bu USING (user_id)
            JOIN byr ON f.release_year IS NOT DISTINCT FROM byr.release_year, mu
       GROUP BY week)
"""
