"""A stored rating model that deliveries of ratings bring up to date.

Every update writes a new version into the model's folder: the ratings it
added, then the effects. The newest version with complete effects is the model,
so a run that stops halfway leaves the one before in force, and nothing
written is changed. The mean moves with every delivery, and with it every
effect, so an update fits all keys again, from the ratings of all versions.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.effects import ALL_TERMS, check_lambdas, fit
from ratecraft.plans.store import TableStore

RATING_COLUMNS = ["file", "line_no", "user_id", "movie_id", "rating", "release_year", "week"]


class StoredModel:
    """The four-term model at one lambda, in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, lam: float):
        self.spark, self.folder = spark, folder
        (self.lam,) = check_lambdas([lam])

    def versions(self) -> list[str]:
        """Folders of the complete versions, oldest first."""
        jvm = self.spark._jvm
        done = jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, "*", "effects", "_SUCCESS"))
        found = done.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(done)
        return sorted(status.getPath().getParent().getParent().toString() for status in found or [])

    def effects(self) -> DataFrame:
        """``term, key, effect, n, old_effect, old_n``: the model, beside the version before it."""
        return self.spark.read.parquet(f"{self.versions()[-1]}/effects")

    def _ratings(self, versions: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{v}/ratings" for v in versions])

    def start(self, facts: DataFrame) -> None:
        """Fits the first version on rating facts, unless there is one already."""
        if not self.versions():
            place = {"file": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")}
            self._add(facts.withColumns(place), [])

    def update(self, delivered: DataFrame) -> None:
        """Adds delivered ratings (``file, line_no`` and the columns of facts) and fits the next version.

        A line counts once, however often it is delivered; without a new line the model stays as it is.
        """
        versions = self.versions()
        known = self._ratings(versions).select("file", "line_no").where("file is not null")
        new = delivered.dropDuplicates(["file", "line_no"]).join(known, ["file", "line_no"], "left_anti")
        if not new.isEmpty():
            self._add(new, versions)

    def _add(self, ratings: DataFrame, versions: list[str]) -> None:
        # Versions sort by number; a folder that a stopped run left behind is never used again.
        store = TableStore(self.spark, os.path.join(self.folder, f"{len(versions):06d}-{uuid.uuid4().hex[:8]}"))
        store.write(ratings.select(*RATING_COLUMNS), "ratings")
        model = fit(self._ratings([*versions, store.folder]), ALL_TERMS, [self.lam], store=store, prefix="fit")
        new = model.long_form(self.spark)
        if versions:
            old = self.effects().select(F.col("term").alias("_t"), F.col("key").alias("_k"), F.col("effect").alias("old_effect"), F.col("n").alias("old_n"))
            new = new.join(old, (F.col("term") == F.col("_t")) & F.col("key").eqNullSafe(F.col("_k")), "left").drop("_t", "_k")
        else:
            new = new.withColumns({"old_effect": F.lit(None).cast("double"), "old_n": F.lit(None).cast("bigint")})
        store.write(new.fillna(0, "old_n"), "effects")
