"""Jobs of the rating-model analysis: holdouts, effects, tuning, leaderboard, final score.

Each job takes a Spark session and the folder of rating tables and returns a
DataFrame. Jobs share one workspace per folder and session, so the facts, the
splits and the fitted grids are written once and read by every later job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.effects import fit, predict, user_drift
from ratecraft.operators.evaluate import score_curves
from ratecraft.operators.facts import movie_release_years
from ratecraft.operators.joins import measured_broadcast
from ratecraft.operators.joint import fit_jointly
from ratecraft.operators.recommend import first_unrated, rank_movies
from ratecraft.plans import analysis as A
from ratecraft.plans.facts_sql import effects_sql, with_facts
from ratecraft.plans.workspace import Workspace, workspace


# ---------------------------------------------------------------- holdouts


def holdout_strata(spark: SparkSession, data_dir: str, p: float = A.VALIDATION_P) -> DataFrame:
    """Rating strata of the validation draw and how many rows each gives to it."""
    return A.draw(workspace(spark, data_dir), p, A.VALIDATION_SEED).strata_sizes()


HOLDOUT_STRATA_SQL = with_facts(
    """, breaks AS (
  SELECT list_distinct(list_value(quantile_cont(rating, 0.0), quantile_cont(rating, 0.25),
                     quantile_cont(rating, 0.5), quantile_cont(rating, 0.75),
                     quantile_cont(rating, 1.0))) AS q FROM facts),
sorted AS (SELECT list_sort(q) AS q FROM breaks),
strata AS (
  SELECT CASE WHEN len(q) = 1 THEN 1 ELSE i END AS stratum,
         CASE WHEN len(q) = 1 THEN q[1] ELSE q[i] END AS lo,
         CASE WHEN len(q) = 1 THEN q[1] ELSE q[i + 1] END AS hi,
         i = 1 AS first
  FROM sorted, range(1, greatest(len(q), 2)) t(i))
SELECT stratum::INTEGER AS stratum, lo, hi, n, ceil(n * 0.1::DECIMAL(18, 6))::BIGINT AS n_drawn
FROM (SELECT s.stratum, s.lo, s.hi,
             (SELECT count(*) FROM facts f
              WHERE (f.rating > s.lo OR (s.first AND f.rating >= s.lo)) AND f.rating <= s.hi)::BIGINT AS n
      FROM strata s)"""
)


def stratified_sample(spark: SparkSession, data_dir: str, p: float = A.VALIDATION_P, seed: int = A.VALIDATION_SEED) -> DataFrame:
    """A seeded stratified sample of the facts: exactly ceil(n * p) rows per stratum."""
    flagged = A.draw(workspace(spark, data_dir), p, seed).flagged()
    return flagged.where(F.col("drawn")).select("user_id", "movie_id", "rating", "ts", "stratum")


def split_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact labelled 'dev' or 'validation' (10% holdout, seed 1, cold rows returned)."""
    s = A.validation_split(workspace(spark, data_dir))
    return s.labelled.select("user_id", "movie_id", "rating", "ts", "split")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dev row labelled 'train', 'test' or 'dropped' (20% holdout, seed 2)."""
    s = A.train_test_split(workspace(spark, data_dir))
    return s.labelled.select("user_id", "movie_id", "rating", "ts", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holdout and rating stratum: rows, drawn rows, and how many were held out, returned or dropped."""
    return A.strata_report(workspace(spark, data_dir))


# ---------------------------------------------------------------- effects on all facts


def _effects(spark, data_dir, lam, term, key):
    model = A.facts_model(workspace(spark, data_dir), lam)
    return model.effect_table(term).select(key, "effect", "n")


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshrunk movie effect: each movie's mean deviation from the overall mean."""
    return _effects(spark, data_dir, 0.0, "movie", "movie_id")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshrunk user effect after the mean and the movie effect."""
    return _effects(spark, data_dir, 0.0, "user", "user_id")


def movie_effects_reg(spark: SparkSession, data_dir: str, lam: float = A.DEFAULT_LAMBDA) -> DataFrame:
    """Shrunk movie effect at ``lam``."""
    return _effects(spark, data_dir, lam, "movie", "movie_id")


def user_effects_reg(spark: SparkSession, data_dir: str, lam: float = A.DEFAULT_LAMBDA) -> DataFrame:
    """Shrunk user effect on what the shrunk movie effect leaves, at ``lam``."""
    return _effects(spark, data_dir, lam, "user", "user_id")


def year_effects_reg(spark: SparkSession, data_dir: str, lam: float = A.DEFAULT_LAMBDA) -> DataFrame:
    """Shrunk release-year effect after movie and user effects, at ``lam``."""
    return _effects(spark, data_dir, lam, "year", "release_year")


def week_effects_reg(spark: SparkSession, data_dir: str, lam: float = A.DEFAULT_LAMBDA) -> DataFrame:
    """Shrunk rating-week effect after movie, user and year effects, at ``lam``."""
    return _effects(spark, data_dir, lam, "week", "week")


def fit_effects_model(spark: SparkSession, data_dir: str, lam: float = A.DEFAULT_LAMBDA) -> DataFrame:
    """The four-term model on all facts at ``lam`` as ``(term, key, effect, n)``; written."""
    ws = workspace(spark, data_dir)

    def build():
        model = A.facts_model(ws, lam)
        rows = model.long_form(spark).withColumn("lambda", F.lit(float(lam)))
        return ws.store.write(rows, f"model_{A._tag(lam)}")

    return ws.memo(("fit_effects_model", float(lam)), build).select("term", "key", "effect", "n")


MOVIE_EFFECTS_SQL = with_facts(effects_sql(0.0) + "SELECT movie_id, b_m AS effect, n FROM bm")
USER_EFFECTS_SQL = with_facts(effects_sql(0.0) + "SELECT user_id, b_u AS effect, n FROM bu")
MOVIE_EFFECTS_REG_SQL = with_facts(
    effects_sql(A.DEFAULT_LAMBDA) + "SELECT movie_id, b_m AS effect, n FROM bm"
)
USER_EFFECTS_REG_SQL = with_facts(
    effects_sql(A.DEFAULT_LAMBDA) + "SELECT user_id, b_u AS effect, n FROM bu"
)
YEAR_EFFECTS_REG_SQL = with_facts(
    effects_sql(A.DEFAULT_LAMBDA) + "SELECT release_year, b_y AS effect, n FROM byr"
)
WEEK_EFFECTS_REG_SQL = with_facts(
    effects_sql(A.DEFAULT_LAMBDA) + "SELECT week, b_w AS effect, n FROM bw"
)
FIT_EFFECTS_MODEL_SQL = with_facts(
    effects_sql(A.DEFAULT_LAMBDA)
    + """SELECT 'mu' AS term, NULL::BIGINT AS key, mu AS effect, n::BIGINT AS n FROM mu
UNION ALL SELECT 'movie', movie_id, b_m, n FROM bm
UNION ALL SELECT 'user', user_id, b_u, n FROM bu
UNION ALL SELECT 'year', release_year::BIGINT, b_y, n FROM byr
UNION ALL SELECT 'week', week, b_w, n FROM bw"""
)


def user_time_effect(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """How each user's ratings drift over the weeks once the four terms are removed."""
    ws = workspace(spark, data_dir)
    scored = predict(A.facts_model(ws, lam), ws.stored_facts(), keep=["user_id", "week", "rating"])
    return user_drift(scored.withColumn("residual", F.col("rating") - F.col("pred")), lam)


USER_TIME_EFFECT_SQL = with_facts(
    effects_sql(0.0)
    + """, residuals AS (
  SELECT f.user_id, f.week, f.rating - mu.mu - b_m - b_u - b_y - b_w AS r
  FROM facts f JOIN bm USING (movie_id) JOIN bu USING (user_id)
       JOIN byr ON f.release_year IS NOT DISTINCT FROM byr.release_year
       JOIN bw ON f.week IS NOT DISTINCT FROM bw.week, mu),
centers AS (SELECT user_id, avg(week) AS center, count(week) AS n, count(DISTINCT week) AS weeks
            FROM residuals GROUP BY user_id),
shifted AS (SELECT user_id, (week - center) / 604800 AS x, r FROM residuals JOIN centers USING (user_id)),
slopes AS (SELECT user_id, sum(x * r) / nullif(sum(x * x), 0) AS slope FROM shifted GROUP BY user_id)
SELECT user_id, center, CASE WHEN weeks < 2 THEN 0 ELSE slope END AS drift, n
FROM centers JOIN slopes USING (user_id)"""
)


def recommend_movies(spark: SparkSession, data_dir: str, lam: float = 5.0, k: int = 10) -> DataFrame:
    """The ``k`` movies that each user has not rated and that the model expects them to like best.

    The prediction is the mean plus the movie, user and release-year effects.
    Movies whose scores agree to 9 decimals are offered in order of their ids.
    """
    return recommended(workspace(spark, data_dir), lam, k)


def recommended(ws: Workspace, lam: float, k: int) -> DataFrame:
    """The recommendations from the tables of ``ws``; see ``recommend_movies``."""
    model = A.facts_model(ws, lam)
    titles = movie_release_years(ws.table("movies"))
    years = model.effect_table("year").select("release_year", F.col("effect").alias("year_effect"))
    movies = model.effect_table("movie").join(titles, "movie_id", "left")
    movies = movies.join(F.broadcast(years), movies["release_year"].eqNullSafe(years["release_year"])).select(
        "movie_id", "title", (F.col("effect") + F.col("year_effect")).alias("score")
    )
    ranked = ws.memo(
        ("ranked_movies", float(lam)), lambda: ws.store.write(rank_movies(movies), f"ranked_movies_{A._tag(lam)}")
    )
    places, _ = measured_broadcast(ranked.select("movie_id", "place"))
    rated = ws.stored_facts().select("user_id", "movie_id").distinct().join(places, "movie_id")
    chosen = first_unrated(rated.select("user_id", "place"), ranked.count(), k)
    users = model.effect_table("user").select("user_id", F.col("effect").alias("user_effect"))
    offered, _ = measured_broadcast(ranked)
    return (
        chosen.join(users, "user_id")
        .join(offered, "place")
        .select("user_id", "rank", "movie_id", "title", (F.lit(model.mu) + F.col("user_effect") + F.col("score")).alias("pred"))
    )


# Pairs every user with every movie, so it suits small tables only.
RECOMMEND_MOVIES_SQL = with_facts(
    effects_sql(5.0)
    + """, candidates AS (
  SELECT bu.user_id, m.movie_id, m.title, mu.mu + m.b_m + bu.b_u + m.b_y AS pred
  FROM bu, mu, (SELECT DISTINCT movie_id, title, b_m, b_y
                FROM facts JOIN bm USING (movie_id)
                     JOIN byr ON facts.release_year IS NOT DISTINCT FROM byr.release_year) m
  WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.user_id = bu.user_id AND f.movie_id = m.movie_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(pred, 9) DESC, movie_id) AS rank
           FROM candidates)
SELECT user_id, rank::INTEGER AS rank, movie_id, title, pred FROM ranked WHERE rank <= 10"""
)


# ---------------------------------------------------------------- models on train and test


def _single_model(spark, data_dir, model_no: int) -> DataFrame:
    ws = workspace(spark, data_dir)
    split = A.train_test_split(ws)
    k = A.MODEL_TERMS[model_no]
    terms = ["movie", "user", "year", "week"][:k]
    model = ws.memo(
        ("single_model", model_no),
        lambda: fit(split.kept, terms, [0.0], store=ws.store, prefix=f"model{model_no}"),
    )
    curve = score_curves(model, split.held, {model_no: k})
    return curve.select(F.lit(A.MODEL_NAMES[model_no]).alias("model"), "n", "n_null", "rmse")


def model_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of predicting every rating by the mean training rating."""
    return _single_model(spark, data_dir, 1)


def model_movie_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the mean plus the unshrunk movie effect."""
    return _single_model(spark, data_dir, 2)


def model_movie_user_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the mean plus unshrunk movie and user effects."""
    return _single_model(spark, data_dir, 3)


def _sweep(spark, data_dir, model_no: int) -> DataFrame:
    curves = A.tuning_curves(workspace(spark, data_dir))
    return curves.where(F.col("model_no") == model_no).select("lambda", "rmse")


def sweep_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error across the lambda grid for shrunk movie and user effects."""
    return _sweep(spark, data_dir, 4)


def sweep_movie_user_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error across the lambda grid, adding the release-year effect."""
    return _sweep(spark, data_dir, 5)


def sweep_movie_user_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error across the lambda grid, adding the week effect."""
    return _sweep(spark, data_dir, 6)


def tuning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three tuning curves (models 4 to 6) from one shared fit; written."""
    return A.tuning_curves(workspace(spark, data_dir))


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tuned model's own best lambda and its rmse."""
    return A.best_lambdas(workspace(spark, data_dir))


def models_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models 4 to 6 refitted at their own best lambda and scored on test."""
    return A.models_tuned(workspace(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six models compared by test error, in fitting order; written."""
    return A.leaderboard(workspace(spark, data_dir))


def final_model_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model refitted on dev at model 6's lambda; written with its lambda."""
    return A.final_model_table(workspace(spark, data_dir)).select("term", "key", "effect", "n")


def final_validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model's one score on the untouched validation rows."""
    return A.final_validation_score(workspace(spark, data_dir))


def predict_validation_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row predictions of the final model on the validation rows."""
    return A.final_predictions(workspace(spark, data_dir))


def ratings_to_final_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis: facts, splits, tuning, leaderboard and the final validation score."""
    return A.ratings_to_final_score(workspace(spark, data_dir))


def joint_effects(spark: SparkSession, data_dir: str, lam: float = 5.0) -> DataFrame:
    """The four effects fitted together, so that their order does not matter; written."""
    ws = workspace(spark, data_dir)

    def build():
        name = f"joint_{A._tag(lam)}"
        model = fit_jointly(ws.stored_facts(), lam, ws.store, name)
        return ws.store.write(model.withColumn("lambda", F.lit(float(lam))), name)

    return ws.memo(("joint_effects", float(lam)), build).select("term", "key", "effect", "n")
