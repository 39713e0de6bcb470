"""Exact global ranks without pulling a table into one task.

A window with no partition key sorts every row in a single task. Instead the
table is range-partitioned and sorted by Spark, the sorted result is
checkpointed so its partitions stay fixed, each partition numbers its own rows,
and a small table of per-partition counts (one row per partition) turns the
local numbers into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.session import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Adds a 1-based ``rank_col`` following ``order``, which must be a total order."""
    checkpoint_root(df.sparkSession)
    part = "_rank_part"
    sorted_rows = df.orderBy(*order).withColumn(part, F.spark_partition_id()).checkpoint(eager=True)
    sizes = sorted_rows.groupBy(part).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition of the sorted table: bounded by the partition count.
    offsets = sizes.select(
        part,
        (F.sum("_size").over(Window.orderBy(part)) - F.col("_size")).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy(part).orderBy(*order))
    ranked = sorted_rows.withColumn("_local", local).join(F.broadcast(offsets), part)
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        part, "_local", "_offset"
    )
