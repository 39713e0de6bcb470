"""Audit of delivered rating files: what parses, what is missing, what was known or sent before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.facts import FACT_IDENTITY
from ratecraft.operators.joins import measured_broadcast
from ratecraft.plans.store import TableStore
from ratecraft.sources.lines import STATUS_PARSED, check_rating_lines, distinct_lines


def audit_files(lines: DataFrame, ratings: DataFrame, store: TableStore, name: str = "audit") -> DataFrame:
    """One row per file of ``lines`` (``file, line_no, line, received_at``), before they are loaded into ``ratings``.

    Files are ordered by arrival, then by name. ``n_known`` counts parsed lines
    that equal a loaded rating or a line of an earlier file; ``resent_of`` is
    the first earlier file with the same text under the same line numbers.
    Contents are compared by two independent 64-bit hashes summed over a file's
    lines, so no file is ever gathered in one place.
    """
    taken = store.write(distinct_lines(lines, ["received_at"]), f"{name}_lines")
    total = lambda h: F.sum(h.cast("decimal(20,0)"))
    files = taken.groupBy("file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("n_lines"),
        (F.greatest(F.max("line_no"), F.lit(0)) - F.count_if(F.col("line_no") >= 1)).alias("n_missing"),
        F.struct(
            F.count(F.lit(1)), total(F.xxhash64("line_no", "line")), total(F.xxhash64("line", "line_no"))
        ).alias("content"),
    )
    files = store.write(files, f"{name}_files")

    # Equal ratings of a file are counted first: all that follows works on different ones.
    parsed = F.col("status") == STATUS_PARSED
    checked = check_rating_lines(taken, deduplicate=False)
    values = [F.when(parsed, F.col(c)).alias(c) for c in FACT_IDENTITY]
    counts = checked.select("file", parsed.alias("parsed"), *values).groupBy("file", "parsed", *FACT_IDENTITY).count()
    counts = store.write(counts, f"{name}_ratings")

    order = F.struct("received_at", "file")
    arrivals, _ = measured_broadcast(files.select("file", "received_at"))
    delivered = counts.where("parsed").join(arrivals, "file").withColumn("sent", order)
    firsts = delivered.groupBy(*FACT_IDENTITY).agg(F.min("sent").alias("first_sent"))
    wanted, _ = measured_broadcast(counts.where("parsed").select(*FACT_IDENTITY).distinct())
    loaded = ratings.select(*FACT_IDENTITY).join(wanted, FACT_IDENTITY, "left_semi").distinct()
    known = F.col("loaded").isNotNull() | (F.col("first_sent") < F.col("sent"))
    n_known = (
        delivered.join(firsts, FACT_IDENTITY)
        .join(loaded.withColumn("loaded", F.lit(True)), FACT_IDENTITY, "left")
        .groupBy("file")
        .agg(F.sum(F.when(known, F.col("count")).otherwise(0)).alias("n_known"))
    )
    outcomes = counts.groupBy("file").agg(
        F.sum(F.when(F.col("parsed"), F.col("count")).otherwise(0)).alias("n_loaded"),
        F.sum(F.when(F.col("parsed"), 0).otherwise(F.col("count"))).alias("n_bad"),
    )
    originals = files.groupBy("content").agg(F.min(order).alias("original"))
    n = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (
        files.join(originals, "content")
        .join(outcomes, "file", "left")
        .join(n_known, "file", "left")
        .select(
            "file",
            "received_at",
            "n_lines",
            (F.col("n_lines") - n("n_loaded") - n("n_bad")).alias("n_blank"),
            n("n_loaded").alias("n_loaded"),
            n("n_bad").alias("n_bad"),
            "n_missing",
            n("n_known").alias("n_known"),
            F.when(F.col("original.file") != F.col("file"), F.col("original.file")).alias("resent_of"),
        )
    )
