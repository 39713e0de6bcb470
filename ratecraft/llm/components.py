"""Connected components of a graph too large for one machine.

Links are rewired until every vertex points at the smallest vertex of its
component. Each round has two steps: first every vertex sends its larger
neighbours to its smallest one, then its smaller neighbours. The number of
rounds grows with the logarithm of the graph, not with the length of its
longest path. A vertex with very many links is never gathered: its smallest
neighbour is a minimum, which Spark combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.storage import saved


def _rewired(links: DataFrame, larger: bool) -> DataFrame:
    """One step: links (a, b) with a > b in, links (vertex, smaller vertex) out."""
    down = links.select(F.col("a").alias("v"), F.col("b").alias("w"))
    around = down.unionByName(links.select(F.col("b").alias("v"), F.col("a").alias("w"))) if larger else down
    least = around.groupBy("v").agg(F.min("w").alias("least")).withColumn("least", F.least("v", "least"))
    moved = around.join(least, "v")
    if larger:
        moved = moved.where("w > v").select(F.col("w").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("w").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("v").alias("a"), F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``vertex, component`` for every vertex with a link to another one.

    ``links`` are pairs in either direction, repeats and self-links included;
    pairs with a null are ignored. ``component`` is the smallest vertex that
    can be reached. Vertices without links have no row.
    """
    pairs = links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")
    )
    now = saved(pairs.distinct(), "links")
    state = None
    while True:
        # The same number of links with the same sum of hashes: nothing moved any more.
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
            )
        state = seen
        now = saved(_rewired(_rewired(now, larger=True), larger=False), "links")
