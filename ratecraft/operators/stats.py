"""Distribution statistics: histograms and box-plot statistics.

Histograms bin one value per group (a movie's rating count, a user's mean)
into right-closed bins of equal width whose edges are derived from the least
and greatest value. Only those two scalars reach the driver; counting is a
grouped aggregate with one row per bin.

Box statistics per group use exact linear-interpolation quartiles; the
approximate variant keeps memory bounded per group for very large groups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values within this fraction of a bin width above an edge still count as on
# the edge, so an exact multiple is not pushed up by rounding.
EDGE_FUZZ = 1e-8
# Quartile probabilities of the box statistics.
QUARTILES = [0.25, 0.5, 0.75]
# Ranks kept of each group for approximate quartiles, and the sketch's accuracy
# (rank error at most 1 / accuracy).
SKETCH_POINTS = 1000
SKETCH_ACCURACY = 10000


def bin_layout(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """``(width, origin)`` of the bins for values from ``lo`` to ``hi``."""
    if bins < 2:
        raise ValueError("bins must be at least 2")
    width = (hi - lo) / (bins - 1)
    if width == 0:
        return 0.0, lo
    origin = width / 2 + math.floor((lo - width / 2) / width) * width
    return width, origin


def bin_index(x: Column, width: float, origin: float) -> Column:
    """Bin of ``x``: bin k covers (origin + k w, origin + (k + 1) w]; origin itself is bin 0."""
    if width == 0:
        return F.lit(0)
    raw = F.ceil((x - F.lit(origin)) / F.lit(width) - F.lit(EDGE_FUZZ)) - 1
    return F.greatest(raw, F.lit(0)).cast("int")


def histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """``(bin, lower, upper, n)`` from bin 0 to the bin holding the greatest value,
    empty bins included. Null values are ignored."""
    spark = values.sparkSession
    x = F.col(column)
    kept = values.where(x.isNotNull())
    stats = kept.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if stats["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width, origin = bin_layout(lo, hi, bins)
    counts = kept.groupBy(bin_index(x, width, origin).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    if width == 0:
        top = 0
    else:
        top = max(int(math.ceil((hi - origin) / width - EDGE_FUZZ)) - 1, 0)
    # One row per bin: bounded by the bin count, not by the data.
    all_bins = spark.range(0, top + 1).select(F.col("id").cast("int").alias("bin"))
    lower = F.lit(origin) + F.col("bin") * F.lit(width) if width else F.lit(lo)
    upper = F.lit(origin) + (F.col("bin") + 1) * F.lit(width) if width else F.lit(hi)
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            lower.cast("double").alias("lower"),
            upper.cast("double").alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def box_stats(values: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, exact quartiles (linear interpolation), whiskers and outliers.

    Whiskers end at the last value within 1.5 IQR of the quartiles. The exact
    quartile aggregate keeps one counter per distinct value of a group.
    """
    v = F.col(value)
    q = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_movies"), F.percentile(v, QUARTILES).alias("_q")
    )
    q = q.select(
        group,
        "n_movies",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    return _whiskers(values, q, group, value)


def approx_box_stats(values: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n and approximate quartiles within 1% in rank.

    A sketch of bounded size gives each group's values at ``SKETCH_POINTS``
    evenly spread ranks. Quartiles are interpolated between the neighbours in
    the order of all m values, read from the points nearest to them; in a group
    with fewer values than points that is every value itself.
    """
    points = [(j + 0.5) / SKETCH_POINTS for j in range(SKETCH_POINTS)]
    q = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count(value).alias("_m"),
        F.percentile_approx(value, points, SKETCH_ACCURACY).alias("_points"),
    )

    def at(rank: Column) -> Column:
        return F.get("_points", F.floor((rank + 0.5) / F.col("_m") * SKETCH_POINTS).cast("int")).cast("double")

    def quartile(p: float) -> Column:
        place = (F.col("_m") - 1) * F.lit(p)
        low = F.floor(place)
        high = F.least(low + 1, F.col("_m") - 1)
        return at(low) + (at(high) - at(low)) * (place - low)

    names = zip(("q1", "median", "q3"), QUARTILES)
    return q.select(group, F.col("n_movies").cast("bigint").alias("n_movies"), *(quartile(p).alias(c) for c, p in names))


def _whiskers(values: DataFrame, q: DataFrame, group: str, value: str) -> DataFrame:
    v = F.col(value)
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    # One row per group (a handful of years): broadcast to the per-movie values.
    qq = q.withColumnRenamed(group, "_g")
    joined = values.join(F.broadcast(qq), values[group].eqNullSafe(qq["_g"]), "inner")
    inside = (v >= low_fence) & (v <= high_fence)
    agg = joined.groupBy("_g", "n_movies", "q1", "median", "q3").agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("bigint").alias("n_outliers"),
    )
    return agg.select(
        F.col("_g").alias(group),
        F.col("n_movies").cast("bigint").alias("n_movies"),
        "q1",
        "median",
        "q3",
        F.col("lower_whisker").cast("bigint").alias("lower_whisker"),
        F.col("upper_whisker").cast("bigint").alias("upper_whisker"),
        "n_outliers",
    )
