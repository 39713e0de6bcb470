"""Scoring fitted models: RMSE over a lambda grid for nested models, best lambda.

All models of a grid are scored in one aggregate over the held-out rows: one
squared-error sum per (model, lambda) and one null count per model. The
resulting single row is unpivoted into a curve, so the number of jobs does not
grow with the grid or the number of models.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.effects import TERM_KEYS, EffectsModel, attach_sums, with_effects

# RMSE values are compared after rounding to this many places, so that two
# runs summing in a different order still pick the same lambda.
ARGMIN_DIGITS = 12


def score_curves(
    model: EffectsModel,
    rows: DataFrame,
    models: dict[int, int],
    rating: str = "rating",
    unseen: str = "null",
) -> DataFrame:
    """Test error of nested models at every lambda of ``model``'s grid.

    ``models`` maps a model number to how many leading terms it uses (0 for the
    mean alone). Returns ``(model_no, lambda, n, n_null, rmse)``; rmse is null
    when any prediction of that model is null, or when there are no rows.
    Rows with a key that training lacks have a null prediction; with
    ``unseen='zero'`` the missing effect counts as 0, with ``'skip'`` such rows
    are not scored.
    """
    if unseen not in ("null", "zero", "skip"):
        raise ValueError("unseen must be 'null', 'zero' or 'skip'")
    upto = max(models.values()) if models else 0
    keys = sorted({TERM_KEYS[t] for t in model.terms[:upto]})
    base = rows.select(*keys, F.col(rating).alias("_y"))
    effects = []
    attached, names = with_effects(model, base, upto, start=1)
    if upto:
        # The first term rides along as two numbers, not as an array over the grid.
        attached = attach_sums(attached, model.sums, TERM_KEYS[model.terms[0]])
        effects.append((F.col("_s0") - F.col("_n0") * F.lit(model.mu)) / (F.col("_n0") + F.col("lambda")))
    effects += [F.element_at(F.col(name), F.col("_li") + 1) for name in names]
    known = ["_n0", *names][:upto]
    if unseen == "skip":
        attached = attached.dropna(subset=known) if known else attached
    # One row per (held-out row, grid position), generated inside the same
    # code-generated stage; a partial aggregate per task then folds them into
    # one row per grid position, so nothing grid-sized is shuffled.
    grid = F.array(*[F.lit(float(x)) for x in model.lambdas])
    expanded = attached.select("*", F.posexplode(grid).alias("_li", "lambda"))
    aggs = [F.count(F.lit(1)).alias("n")]
    for m, k in models.items():
        used = known[:k]
        if used and unseen == "null":
            missing = F.lit(False)
            for name in used:
                missing = missing | F.col(name).isNull()
            aggs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias(f"nn{m}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nn{m}"))
        err = F.col("_y") - _prediction(model, effects[:k], unseen)
        aggs.append(F.sum(err * err).alias(f"sse{m}"))
    totals = expanded.groupBy("_li", "lambda").agg(*aggs)
    entries = [
        F.struct(
            F.lit(m).cast("int").alias("model_no"),
            F.col(f"nn{m}").alias("n_null"),
            F.col(f"sse{m}").alias("sse"),
        )
        for m in models
    ]
    curve = totals.select("lambda", "n", F.explode(F.array(*entries)).alias("c")).select(
        "c.model_no", "lambda", "n", "c.n_null", "c.sse"
    )
    rmse = F.when((F.col("n_null") > 0) | (F.col("n") == 0), F.lit(None)).otherwise(
        F.sqrt(F.col("sse") / F.col("n"))
    )
    return curve.select(
        "model_no", "lambda", F.col("n").cast("bigint").alias("n"), "n_null", rmse.cast("double").alias("rmse")
    )


def with_residual(model: EffectsModel, rows: DataFrame) -> tuple[DataFrame, Callable[..., Column]]:
    """``rows`` with the model's effects, and what the first ``upto`` terms leave of the rating (by default all).

    The second result takes a position in the grid, its lambda and ``upto``.
    """
    attached, names = with_effects(model, rows, start=1)
    attached = attach_sums(attached, model.sums, TERM_KEYS[model.terms[0]])
    mu = F.lit(model.mu).cast("double")

    def residual(position: Column, lam: Column, upto: int | None = None) -> Column:
        effects = [(F.col("_s0") - F.col("_n0") * mu) / (F.col("_n0") + lam)]
        effects += [F.get(name, position) for name in names]
        left = F.col("rating") - mu
        for effect in effects[:upto]:
            left = left - effect
        return left

    return attached, residual


def _prediction(model: EffectsModel, effects: list[Column], unseen: str) -> Column:
    pred = F.lit(model.mu).cast("double")
    for e in effects:
        pred = pred + (F.coalesce(e, F.lit(0.0)) if unseen == "zero" else e)
    return pred


def best_lambda(curves: DataFrame, group: str = "model_no") -> DataFrame:
    """Per curve, the lambda with the least rmse; nulls skipped, ties to the smaller lambda.

    A curve whose rmse is null everywhere gives null lambda and rmse.
    """
    candidate = F.when(
        F.col("rmse").isNotNull(),
        F.struct(
            F.round("rmse", ARGMIN_DIGITS).alias("r"),
            F.col("lambda").alias("lambda"),
            F.col("rmse").alias("rmse"),
        ),
    )
    best = curves.groupBy(group).agg(F.min(candidate).alias("best"))
    return best.select(
        group, F.col("best.lambda").alias("lambda"), F.col("best.rmse").alias("rmse")
    )


def rmse_of(rows: DataFrame, actual: str = "rating", predicted: str = "pred") -> DataFrame:
    """``(n, n_null, rmse)`` of a prediction column; null rmse if any prediction is null."""
    err = F.col(actual) - F.col(predicted)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col(predicted).isNull(), 1).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(err * err).alias("sse"),
    )
    rmse = F.when((F.col("n_null") > 0) | (F.col("n") == 0), F.lit(None)).otherwise(
        F.sqrt(F.col("sse") / F.col("n"))
    )
    return agg.select(F.col("n").cast("bigint").alias("n"), "n_null", rmse.cast("double").alias("rmse"))


def first_best(curve: DataFrame) -> DataFrame:
    """Marks the best row of one curve (least rmse, then smallest lambda).

    The curve has one row per grid value, so ordering it in one task is cheap.
    """
    w = Window.orderBy(
        F.col("rmse").isNull(), F.round("rmse", ARGMIN_DIGITS), F.col("lambda")
    )
    return curve.withColumn("best", F.row_number().over(w) == 1)
