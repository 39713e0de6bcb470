"""The rating-model analysis as a chain of written tables.

facts -> (dev, validation) -> (train, test) -> tuning curves -> leaderboard
      -> final model refitted on dev -> validation score

Each step writes its result through the workspace's table store and later
steps read the written tables, so a rerun with the same seeds reproduces every
table and a lost executor never replays more than one step.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.effects import ALL_TERMS, EffectsModel, fit, lambda_grid, predict
from ratecraft.operators.evaluate import best_lambda, score_curves
from ratecraft.operators.facts import FACT_COLUMNS, FACT_IDENTITY
from ratecraft.operators.splits import COPY_COLUMN, Draw, split_holdout
from ratecraft.plans.workspace import Workspace

LOG = logging.getLogger(__name__)

# Validation holdout: 10% of the facts, seed 1. Test holdout: 20% of dev, seed 2.
VALIDATION_P, VALIDATION_SEED = 0.1, 1
TEST_P, TEST_SEED = 0.2, 2

# Lambda used by the single-fit jobs when none is given.
DEFAULT_LAMBDA = 2.0

# The six compared models: number, name, and how many leading terms of
# (movie, user, year, week) each uses.
MODEL_NAMES = {
    1: "Average",
    2: "Movie Effect",
    3: "Movie and User Effect",
    4: "Regularized Movie and User Effect",
    5: "Regularized Movie, User and Year Effect",
    6: "Regularized Movie, User, Year and Date Effect",
}
MODEL_TERMS = {1: 0, 2: 1, 3: 2, 4: 2, 5: 3, 6: 4}
TUNED_MODELS = (4, 5, 6)
FINAL_MODEL = 6


@dataclass
class Split:
    """A labelled split written as one table."""

    labelled: DataFrame
    kept_label: str
    held_label: str
    strata: list[int]

    def part(self, label: str) -> DataFrame:
        return self.labelled.where(F.col("split") == label).select(*FACT_COLUMNS)

    def numbered_part(self, label: str) -> DataFrame:
        """The part with each row's copy number, ready for a further draw."""
        return self.labelled.where(F.col("split") == label).select(*FACT_COLUMNS, COPY_COLUMN)

    @property
    def kept(self) -> DataFrame:
        return self.part(self.kept_label)

    @property
    def held(self) -> DataFrame:
        return self.part(self.held_label)


def _split(ws: Workspace, source: DataFrame, p, seed, cold, labels, name, made=None) -> Split:
    made = made or Draw(source, p, seed, store=ws.store, name=name, identity=FACT_IDENTITY)
    labelled = split_holdout(
        source, p, seed, cold=cold, labels=labels, store=ws.store, name=name, identity=FACT_IDENTITY,
        draw=made,
    )
    written = ws.store.write(labelled, f"{name}_split")
    split = Split(written, labels[0], labels[1], [s for s, _, _ in made.strata])
    # The drawn total is known from the strata; the held-out count reads one
    # column of the written table.
    n_drawn = made.drawn_total()
    n_held = written.where(F.col("split") == labels[1]).count()
    report = ws.spark.createDataFrame(
        [(n_drawn, n_held, n_drawn - n_held)], "n_drawn bigint, n_held_out bigint, n_cold bigint"
    )
    ws.store.write(report, f"{name}_report")
    LOG.info(
        "%s split: %s rows drawn, %s held out, %s drawn rows %s",
        name, n_drawn, n_held, n_drawn - n_held, "returned" if cold == "return" else "dropped",
    )
    return split


def split_report(split: Split) -> DataFrame:
    """Drawn rows, rows held out, and drawn rows whose movie or user was unseen
    (returned to the kept side or dropped), one row, counted from the labels."""
    s = split.labelled
    drawn = F.col("drawn")
    return s.agg(
        F.sum(drawn.cast("int")).cast("bigint").alias("n_drawn"),
        F.sum((F.col("split") == split.held_label).cast("int")).cast("bigint").alias("n_held_out"),
        F.sum((drawn & (F.col("split") != split.held_label)).cast("int")).cast("bigint").alias("n_cold"),
    )


def strata_report(ws: Workspace) -> DataFrame:
    """Per holdout and rating stratum: rows, and what became of the drawn ones, counted in the written sets."""

    def report(name: str, split: Split) -> DataFrame:
        strata = ws.spark.createDataFrame([(name, s) for s in split.strata], "holdout string, stratum int")
        drawn = lambda label: F.count_if(F.col("drawn") & (F.col("split") == label))
        counts = split.labelled.groupBy("stratum").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("drawn").alias("n_drawn"),
            drawn(split.held_label).alias("n_held"),
            drawn(split.kept_label).alias("n_returned"),
            drawn("dropped").alias("n_dropped"),
        )
        return strata.join(counts, "stratum", "left").select("holdout", "stratum", *counts.columns[1:]).fillna(0)

    return report("validation", validation_split(ws)).unionByName(report("test", train_test_split(ws)))


def _split_name(kind: str, p: float, seed: int) -> str:
    return f"{kind}_{_tag(p)}_{seed}"


def validation_split(ws: Workspace, p: float = VALIDATION_P, seed: int = VALIDATION_SEED) -> Split:
    """Dev and validation: drawn rows whose movie or user is unseen go back to dev."""
    return ws.memo(
        ("validation", p, seed),
        lambda: _split(
            ws, ws.numbered_facts(), p, seed, "return", ("dev", "validation"),
            _split_name("validation", p, seed), draw(ws, p, seed),
        ),
    )


def validation_report(ws: Workspace, p: float = VALIDATION_P, seed: int = VALIDATION_SEED) -> DataFrame:
    """How many rows the validation draw took and how many went back to dev."""
    validation_split(ws, p, seed)
    return ws.store.read(f"{_split_name('validation', p, seed)}_report")


def train_test_split(ws: Workspace, p: float = TEST_P, seed: int = TEST_SEED) -> Split:
    """Train and test from dev: drawn rows whose movie or user is unseen are dropped."""
    dev = validation_split(ws).numbered_part("dev")
    return ws.memo(
        ("train_test", p, seed),
        lambda: _split(ws, dev, p, seed, "drop", ("train", "test"), _split_name("train_test", p, seed)),
    )


def draw(ws: Workspace, p: float = VALIDATION_P, seed: int = VALIDATION_SEED) -> Draw:
    """The stratified draw over the facts (shared with the validation split)."""
    return ws.memo(
        ("draw", p, seed),
        lambda: Draw(
            ws.numbered_facts(), p, seed, store=ws.store, name=_split_name("draw", p, seed), identity=FACT_IDENTITY
        ),
    )


def facts_model(ws: Workspace, lam: float) -> EffectsModel:
    """The four-term model fitted on all facts at ``lam``, with its tables written."""
    return ws.memo(
        ("facts_model", float(lam)),
        lambda: fit(ws.stored_facts(), ALL_TERMS, [lam], store=ws.store, prefix=f"facts_model_{_tag(lam)}"),
    )


def _tag(lam: float) -> str:
    return str(float(lam)).replace(".", "_").replace("-", "m")


def grid_model(ws: Workspace) -> EffectsModel:
    """The four terms fitted on train at every lambda of the grid, in one pass per term."""
    return ws.memo(
        ("grid_model",),
        lambda: fit(train_test_split(ws).kept, ALL_TERMS, lambda_grid(), store=ws.store, prefix="grid"),
    )


def all_curves(ws: Workspace) -> DataFrame:
    """Test error of the models at every grid lambda, scored in one pass, written.

    Model 3 is model 4 at lambda 0, so it has no curve of its own.
    """

    def build():
        model = grid_model(ws)
        curves = score_curves(model, train_test_split(ws).held, {m: k for m, k in MODEL_TERMS.items() if m != 3})
        return ws.store.write(curves, "all_curves")

    return ws.memo(("all_curves",), build)


def tuning_curves(ws: Workspace) -> DataFrame:
    """The curves of the tuned models (4, 5, 6): ``(model_no, lambda, rmse)``, written."""

    def build():
        curves = all_curves(ws).where(F.col("model_no").isin(*TUNED_MODELS))
        return ws.store.write(curves.select("model_no", "lambda", "rmse"), "tuning_curves")

    return ws.memo(("tuning_curves",), build)


def best_lambdas(ws: Workspace) -> DataFrame:
    """Per tuned model, its own best lambda and that rmse."""
    curves = tuning_curves(ws)
    models = curves.sparkSession.createDataFrame([(m,) for m in TUNED_MODELS], "model_no int")
    best = best_lambda(curves)
    return models.join(best, "model_no", "left").select("model_no", "lambda", "rmse")


def final_lambda(ws: Workspace) -> float | None:
    """Model 6's best lambda (the final model is model 6 by rule)."""

    def build():
        row = best_lambdas(ws).where(F.col("model_no") == FINAL_MODEL).first()
        return None if row is None else row["lambda"]

    return ws.memo(("final_lambda",), build)


def models_tuned(ws: Workspace) -> DataFrame:
    """Models 4 to 6 at their own best lambda, with the test rmse there."""
    best = best_lambdas(ws)
    names = best.sparkSession.createDataFrame(
        [(m, MODEL_NAMES[m]) for m in TUNED_MODELS], "model_no int, model string"
    )
    return names.join(best, "model_no").select("model_no", "model", "lambda", "rmse")


def leaderboard(ws: Workspace) -> DataFrame:
    """Six models in fitting order with lambda and test rmse, written."""

    def build():
        spark = ws.spark
        curves = all_curves(ws)
        untuned = curves.where(F.col("model_no").isin(1, 2, 4) & (F.col("lambda") == 0.0)).select(
            F.when(F.col("model_no") == 4, 3).otherwise(F.col("model_no")).cast("int").alias("model_no"),
            F.when(F.col("model_no") == 1, F.lit(None).cast("double")).otherwise(F.lit(0.0)).alias("lambda"),
            "rmse",
        )
        tuned = best_lambdas(ws).select("model_no", "lambda", "rmse")
        names = spark.createDataFrame(list(MODEL_NAMES.items()), "model_no int, model string")
        board = names.join(untuned.unionByName(tuned), "model_no", "left").select(
            "model_no", "model", "lambda", "rmse"
        )
        return ws.store.write(board, "leaderboard")

    return ws.memo(("leaderboard",), build)


def final_model(ws: Workspace) -> EffectsModel | None:
    """Mean and four effects refitted on all of dev at model 6's lambda.

    None when model 6 has no best lambda (its whole curve is null, as when a
    test week never occurs in train): there is then no final model to fit.
    """

    def build():
        lam = final_lambda(ws)
        if lam is None:
            return None
        return fit(validation_split(ws).kept, ALL_TERMS, [lam], store=ws.store, prefix="final")

    return ws.memo(("final_model",), build)


FINAL_TABLE_SCHEMA = "term string, key bigint, effect double, n bigint, lambda double"


def final_model_table(ws: Workspace) -> DataFrame:
    """The final model as ``(term, key, effect, n)`` rows, written with its lambda."""

    def build():
        model = final_model(ws)
        if model is None:
            rows = ws.spark.createDataFrame([], FINAL_TABLE_SCHEMA)
        else:
            rows = model.long_form(ws.spark).withColumn("lambda", F.lit(model.lambdas[0]))
        return ws.store.write(rows, "final_model")

    return ws.memo(("final_model_table",), build)


def final_validation_score(ws: Workspace) -> DataFrame:
    """``(lambda, n, n_null, rmse)`` of the final model on the validation rows."""
    model = final_model(ws)
    held = validation_split(ws).held
    if model is None:
        return held.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(None).cast("double").alias("lambda"),
            F.col("n").cast("bigint").alias("n"),
            F.col("n").cast("bigint").alias("n_null"),
            F.lit(None).cast("double").alias("rmse"),
        )
    curve = score_curves(model, held, {FINAL_MODEL: 4})
    return curve.select("lambda", "n", "n_null", "rmse")


def final_predictions(ws: Workspace) -> DataFrame:
    """Validation rows with the final model's prediction (null without a final model)."""
    model = final_model(ws)
    held = validation_split(ws).held
    keep = ["user_id", "movie_id", "rating", "ts"]
    if model is None:
        return held.select(*keep, F.lit(None).cast("double").alias("pred"))
    return predict(model, held, keep=keep)


def ratings_to_final_score(ws: Workspace) -> DataFrame:
    """The six-model leaderboard plus the final validation score as model 7."""
    final_model_table(ws)
    board = leaderboard(ws)
    final = final_validation_score(ws).select(
        F.lit(7).cast("int").alias("model_no"),
        F.lit("Final Validation").alias("model"),
        "lambda",
        "rmse",
    )
    return board.unionByName(final)
