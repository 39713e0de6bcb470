"""Recommendations from the additive rating model.

The model adds the same user effect to every movie, so all users share one
ranking of movies, and a user's best movies are the first ones of it that they
have not rated. Those lie in the gaps between the ranks of their rated movies,
so no user is ever paired with the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.ranking import global_rank


def rank_movies(movies: DataFrame) -> DataFrame:
    """Adds ``place``, 1 for the highest ``score``; equal scores (to 9 decimals) by ``movie_id``."""
    return global_rank(movies, [F.round("score", 9).desc(), F.col("movie_id")], "place")


def first_unrated(rated: DataFrame, n_movies: int, k: int) -> DataFrame:
    """``user_id, rank, place``: each user's first ``k`` places that are not among their rated ones.

    ``rated`` has one row ``user_id, place`` per user and rated movie.
    """
    # A place after the last one closes each user's last gap.
    ends = rated.select("user_id").distinct().withColumn("place", F.lit(n_movies + 1).cast("bigint"))
    by_place = Window.partitionBy("user_id").orderBy("place")
    gaps = rated.unionByName(ends).select(
        "user_id",
        "place",
        F.lag("place", 1, 0).over(by_place).alias("previous"),
        F.row_number().over(by_place).alias("nth"),
    )
    # Unrated places before the gap: all places up to it, less the rated ones.
    before = F.col("previous") - F.col("nth") + 1
    last = F.least(F.col("place") - 1, F.col("previous") + k - before)
    return (
        gaps.withColumn("before", before)
        .where((F.col("place") > F.col("previous") + 1) & (F.col("before") < k))
        .select("user_id", "before", "previous", F.explode(F.sequence(F.col("previous") + 1, last)).alias("place"))
        .select("user_id", (F.col("before") + F.col("place") - F.col("previous")).cast("int").alias("rank"), "place")
    )
