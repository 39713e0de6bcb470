"""Bounded-memory estimates for very large inputs: distinct counts and heavy hitters.

Both use mergeable sketches built into Spark. Each task folds its rows into a
fixed-size sketch; sketches are merged in groups first, so that no task merges
those of the whole input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog with 2^16 registers: relative standard error about 0.4%, and
# exact counting while a column has few distinct values.
HLL_LG_K = 16
# Groups in which the tasks' sketches are merged first.
MERGE_GROUPS = 256
# Spark's limit for the items that a frequent-items sketch tracks.
MAX_TRACKED = 1_000_000


def _by_group(df: DataFrame, *aggregates: Column) -> DataFrame:
    group = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    return df.groupBy(group.alias("merge_group")).agg(F.count(F.lit(1)).alias("n"), *aggregates)


def approx_distinct(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Exact row count plus a distinct-count estimate for each ``{alias: column}``."""
    parts = _by_group(df, *(F.hll_sketch_agg(F.col(c), HLL_LG_K).alias(a) for a, c in columns.items()))
    estimates = [F.hll_sketch_estimate(F.hll_union_agg(a)).cast("double").alias(a) for a in columns]
    return parts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), *estimates)


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, floor_share: float | None = None) -> DataFrame:
    """Values holding at least ``min_share`` of the rows, with estimated counts, in one pass.

    Every value at ``min_share`` or more is reported and none below
    ``floor_share`` (nine tenths of it by default): the cut lies between them,
    and the sketch tracks so many items that its error stays below half the
    margin.
    """
    floor_share = 0.9 * min_share if floor_share is None else floor_share
    if not 0 < floor_share < min_share <= 1:
        raise ValueError("need 0 < floor_share < min_share <= 1")
    tracked = math.ceil(20 / (min_share - floor_share))
    if tracked > MAX_TRACKED:
        raise ValueError("floor_share is too close to min_share for a sketch to tell them apart")
    most = math.ceil(1 / floor_share) + 1
    top = _by_group(df, F.expr(f"approx_top_k_accumulate({column}, {tracked})").alias("items")).agg(
        F.sum("n").alias("n"), F.expr(f"approx_top_k_estimate(approx_top_k_combine(items, {tracked}), {min(most, tracked)})").alias("top")
    )
    share = F.col("t.count") / F.col("n")
    return (
        top.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").alias(column), F.col("t.count").cast("double").alias("n_est"), share.alias("share_est"))
        .where(F.col("share_est") >= F.lit((min_share + floor_share) / 2))
    )
