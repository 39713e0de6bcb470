"""Smooth trend curves with a 95% band, fitted from sums Spark computes.

Two smoothers, as a plotting library would pick by the number of points:

* ``loess`` -- local quadratic regression with tricube weights over the
  ``floor(span * n)`` nearest points (Cleveland 1979). The fits at the 80 grid
  points and at the points themselves are spread over tasks. The residual
  variance is the residuals' sum of squares over its expectation in units of
  the variance, ``trace((I - L)(I - L)')`` with ``L`` the fit as a matrix.
* ``spline`` -- a penalised cubic regression spline (Eilers and Marx 1996):
  ten cubic B-spline columns with a second-difference penalty whose weight is
  chosen by generalised cross-validation. Spark sums X'X, X'y and y'y in one
  aggregate over all points.

For the spline only one 10 x 10 matrix of sums reaches the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID_POINTS = 80
SPAN = 0.75
Z95 = 1.96
SPLINE_BASIS = 10
DEGREE = 2
# Penalty weights searched by generalised cross-validation (log scale).
GCV_GRID = [10.0**e for e in np.linspace(-6, 6, 49)]

OUTPUT_SCHEMA = "x double, fit double, se double, lo double, hi double"


def _band(fit: np.ndarray, se: np.ndarray, xs: np.ndarray) -> list[tuple]:
    rows = []
    for x, f, s in zip(xs, fit, se):
        f = None if not np.isfinite(f) else float(f)
        s = None if not np.isfinite(s) else float(s)
        lo = None if f is None or s is None else f - Z95 * s
        hi = None if f is None or s is None else f + Z95 * s
        rows.append((float(x), f, s, lo, hi))
    return rows


def loess(points: DataFrame, x: str, y: str, span: float = SPAN, grid_points: int = GRID_POINTS) -> DataFrame:
    """Local quadratic fit with tricube weights at ``grid_points`` evenly spaced x values.

    Every task gets all points, so they should be few, as weekly means are:
    this smoother is meant for fewer than 1,000.
    """
    spark = points.sparkSession
    known = points.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna()
    pts = known.orderBy("x", "y").toPandas()
    n = len(pts)
    if n == 0:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    xs, ys = pts["x"].to_numpy(), pts["y"].to_numpy()
    nearest = max(math.floor(span * n), 1)
    places = spark.range(grid_points + n).select("id", (F.col("id") - grid_points).alias("point"))
    grid = np.linspace(xs[0], xs[-1], grid_points)

    def fits(batches):
        for batch in batches:
            rows = []
            for point in batch["point"]:
                at = xs[point] if point >= 0 else grid[point + grid_points]
                weights = local_weights(xs, at, nearest)
                value, spread = weights @ ys, weights @ weights
                own = weights[point] if point >= 0 else None
                rest = None if own is None else 1 - 2 * own + spread
                rows.append((point >= 0, at, value, spread, None if own is None else (ys[point] - value) ** 2, rest))
            yield pd.DataFrame(rows, columns=["is_point", "x", "fit", "spread", "squared", "freedom"])

    schema = "is_point boolean, x double, fit double, spread double, squared double, freedom double"
    fitted = places.mapInPandas(fits, schema).toPandas()
    own, curve = fitted[fitted["is_point"]], fitted[~fitted["is_point"]].sort_values("x")
    freedom = own["freedom"].sum()
    sigma = math.sqrt(own["squared"].sum() / freedom) if freedom > 1e-9 * n else float("nan")
    se = sigma * np.sqrt(curve["spread"].to_numpy())
    return spark.createDataFrame(_band(curve["fit"].to_numpy(), se, curve["x"].to_numpy()), OUTPUT_SCHEMA)


def local_weights(xs: np.ndarray, at: float, nearest: int) -> np.ndarray:
    """What each point's y counts for in the local quadratic fit at ``at``."""
    distance = np.abs(xs - at)
    radius = np.partition(distance, nearest - 1)[nearest - 1]
    if radius == 0:
        tricube, u = (distance == 0).astype(float), np.zeros_like(xs)
    else:
        u = (xs - at) / radius
        tricube = np.clip(1 - np.abs(u) ** 3, 0, None) ** 3
    root = np.sqrt(tricube)
    design = np.stack([u**k for k in range(DEGREE + 1)], axis=1) * root[:, None]
    return np.linalg.pinv(design)[0] * root


def _cardinal_cubic(u):
    """The uniform cubic B-spline on [0, 4) as a Spark column expression."""
    return (
        F.when((u >= 0) & (u < 1), F.pow(u, 3) / 6)
        .when((u >= 1) & (u < 2), (-3 * F.pow(u, 3) + 12 * F.pow(u, 2) - 12 * u + 4) / 6)
        .when((u >= 2) & (u < 3), (3 * F.pow(u, 3) - 24 * F.pow(u, 2) + 60 * u - 44) / 6)
        .when((u >= 3) & (u <= 4), F.pow(4 - u, 3) / 6)
        .otherwise(0.0)
    )


def _cardinal_cubic_np(u: np.ndarray) -> np.ndarray:
    out = np.zeros_like(u)
    a = (u >= 0) & (u < 1)
    b = (u >= 1) & (u < 2)
    c = (u >= 2) & (u < 3)
    d = (u >= 3) & (u <= 4)
    out[a] = u[a] ** 3 / 6
    out[b] = (-3 * u[b] ** 3 + 12 * u[b] ** 2 - 12 * u[b] + 4) / 6
    out[c] = (3 * u[c] ** 3 - 24 * u[c] ** 2 + 60 * u[c] - 44) / 6
    out[d] = (4 - u[d]) ** 3 / 6
    return out


def spline(points: DataFrame, x: str, y: str, basis: int = SPLINE_BASIS, grid_points: int = GRID_POINTS) -> DataFrame:
    """Penalised cubic regression spline with a GCV-chosen penalty and a 95% band."""
    spark = points.sparkSession
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    stats = pts.agg(F.count(F.lit(1)).alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    n = int(stats["n"])
    if n == 0:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    h = (hi - lo) / (basis - 3) if hi > lo else 1.0
    cols = [_cardinal_cubic((F.col("_x") - F.lit(lo)) / F.lit(h) + F.lit(3.0 - j)).alias(f"_b{j}") for j in range(basis)]
    design = pts.select("_y", *cols)
    sums = [F.count(F.lit(1)).alias("n"), F.sum(F.col("_y") * F.col("_y")).alias("yy")]
    for i in range(basis):
        sums.append(F.sum(F.col(f"_b{i}") * F.col("_y")).alias(f"xy{i}"))
        for j in range(i, basis):
            sums.append(F.sum(F.col(f"_b{i}") * F.col(f"_b{j}")).alias(f"xx{i}_{j}"))
    row = design.agg(*sums).first()
    xtx = np.zeros((basis, basis))
    for i in range(basis):
        for j in range(i, basis):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"]
    xty = np.array([row[f"xy{i}"] for i in range(basis)])
    yy = float(row["yy"])
    diff = np.diff(np.eye(basis), n=2, axis=0)
    penalty = diff.T @ diff
    best = None
    for lam in GCV_GRID:
        a = xtx + lam * penalty
        inv = np.linalg.pinv(a)
        beta = inv @ xty
        rss = max(yy - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
        edf = float(np.trace(inv @ xtx))
        if n - edf <= 0:
            continue
        gcv = n * rss / (n - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, beta, inv, rss, edf)
    xs = np.linspace(lo, hi, grid_points) if grid_points > 1 else np.array([lo])
    if best is None:
        nan = np.full(len(xs), np.nan)
        return spark.createDataFrame(_band(nan, nan, xs), OUTPUT_SCHEMA)
    _, beta, inv, rss, edf = best
    sigma2 = rss / (n - edf)
    b = np.stack([_cardinal_cubic_np((xs - lo) / h + 3.0 - j) for j in range(basis)], axis=1)
    fit = b @ beta
    se = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", b, inv * sigma2, b), 0.0))
    return spark.createDataFrame(_band(fit, se, xs), OUTPUT_SCHEMA)
