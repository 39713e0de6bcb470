"""Global ranks computed per partition agree with a single sorted pass."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ratecraft.operators.ranking import global_rank


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        F.col("id"), (F.col("id") * 7919 % 101).alias("n")
    ).repartition(9)
    order = [F.col("n").desc(), F.col("id").asc()]
    got = {r["id"]: r["rank"] for r in global_rank(df, order).collect()}
    want = {r["id"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
