"""Join helper: size-checked broadcasts.

A side is broadcast only when its size is known to be small, either by
construction (a bounded key domain) or by a measured row and byte count.
Everything else is left to a shuffle join, where adaptive execution can still
split a skewed key or switch to a broadcast at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound for a side that is broadcast after measuring it.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
BROADCAST_MAX_ROWS = 2_000_000


def estimated_bytes(df: DataFrame) -> Column:
    """A per-row byte estimate: text length for strings, eight bytes otherwise."""
    parts = []
    for field in df.schema.fields:
        name = field.name
        if field.dataType.typeName() == "string":
            parts.append(F.coalesce(F.octet_length(F.col(name)), F.lit(0)) + F.lit(8))
        elif field.dataType.typeName() == "array":
            parts.append(F.coalesce(F.size(F.col(name)), F.lit(0)) * F.lit(8) + F.lit(16))
        else:
            parts.append(F.lit(8))
    return reduce(lambda a, b: a + b, parts, F.lit(16)).cast("long")


def measured_broadcast(
    df: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> tuple[DataFrame, bool]:
    """Marks ``df`` for broadcast when a measurement shows it is small.

    Runs one aggregate over ``df`` (call it on a small or materialised side).
    Returns the frame, hinted or not, and whether the hint was applied.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(estimated_bytes(df)).alias("b")).first()
    n, b = int(row["n"]), int(row["b"] or 0)
    if n <= max_rows and b <= max_bytes:
        return F.broadcast(df), True
    return df, False
