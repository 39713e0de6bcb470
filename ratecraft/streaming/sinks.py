"""Restart-safe sinks for streaming aggregates.

``KeyedUpdateLog`` appends each micro-batch's updated rows, tagged with the
batch id, to a Parquet log. The current value of a key is its row from the
latest batch. A batch replayed after a failure carries the same id and the
same values, so a replay never changes what readers see: together with the
query's checkpoint (offsets and aggregation state) no row is lost and none is
counted twice.

For long runs, ``snapshot()`` writes the current values as of the newest
logged batch into a new partition of a snapshot table; readers then combine
the newest snapshot with only the log rows of later batches, which Parquet
statistics let the scan skip to. Nothing already written is changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "_batch"
SNAPSHOT_COLUMN = "upto"


class KeyedUpdateLog:
    """An append-only log of per-key updates, read back as the latest value per key."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path
        self.log_path = os.path.join(path, "log")
        self.snapshot_path = os.path.join(path, "snapshots")
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long")).write.mode("append").parquet(self.log_path)

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def current(self) -> DataFrame:
        """The latest row of every key (one shuffle on the key)."""
        log = self.spark.read.parquet(self.log_path)
        snaps = self._read(self.snapshot_path)
        if snaps is not None:
            upto = snaps.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
            base = snaps.where(F.col(SNAPSHOT_COLUMN) == upto).drop(SNAPSHOT_COLUMN)
            log = base.unionByName(log.where(F.col(BATCH_COLUMN) > upto))
        values = [c for c in log.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def snapshot(self) -> int | None:
        """Writes the current values as of the newest logged batch; returns that batch."""
        log = self._read(self.log_path)
        if log is None:
            return None
        upto = log.agg(F.max(BATCH_COLUMN)).first()[0]
        snaps = self._read(self.snapshot_path)
        if snaps is not None and snaps.where(F.col(SNAPSHOT_COLUMN) == upto).limit(1).count():
            return upto
        state = self.current().withColumn(BATCH_COLUMN, F.lit(int(upto)).cast("long"))
        state.withColumn(SNAPSHOT_COLUMN, F.lit(int(upto))).write.mode("append").partitionBy(
            SNAPSHOT_COLUMN
        ).parquet(self.snapshot_path)
        return upto
