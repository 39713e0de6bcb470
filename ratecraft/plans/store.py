"""Writing intermediate and result tables.

Long plans (facts feed splits, splits feed every fitted term) are cut by
writing a table and reading it back. The reread plan starts at a Parquet scan,
so a lost executor recomputes one stage, not the whole history, and later
jobs get column pruning and filter pushdown on the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ratecraft.session import new_run_folder


# Attempts at writing one table before giving up.
MAX_ATTEMPTS = 5


class TableStore:
    """A folder of Parquet tables written by one run.

    Every table goes to a new sub folder, so nothing already on disk is ever
    replaced or removed.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, label: str = "run"):
        self.spark = spark
        self.folder = folder or new_run_folder(spark, label)
        self.written: dict[str, str] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Writes ``df`` as table ``name`` and returns the table read back.

        If an earlier attempt of this write failed and left its folder behind,
        the table goes to a new attempt folder; the old one is left untouched.
        """
        if name in self.written:
            raise ValueError(f"table {name!r} was already written in {self.folder}")
        for attempt in range(MAX_ATTEMPTS):
            path = self.path(name if attempt == 0 else f"{name}.attempt{attempt}")
            writer = df.write.mode("errorifexists").format("parquet").option("compression", "zstd")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            try:
                writer.save(path)
            except AnalysisException as err:
                if "PATH_ALREADY_EXISTS" in str(err) or "already exists" in str(err):
                    continue
                raise
            self.written[name] = path
            return self.read(name)
        raise RuntimeError(f"could not write table {name!r} in {self.folder}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.written.get(name, self.path(name)))
