"""Tables that a job writes once and reads several times.

A result that costs a pass over all texts is written as Parquet below the
session's shared checkpoint folder and read back, so later steps, and tasks
that are repeated after an executor is lost, start from the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratecraft.session import new_run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new shared folder and read back."""
    path = f"{new_run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
