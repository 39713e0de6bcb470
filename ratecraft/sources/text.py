"""Reading delivered ``::`` text files as numbered lines.

``read_lines`` turns a folder (or glob) of text files into ``file, line_no,
line`` rows, the shape the line parsers and loaders take. Files are read by
Spark's text source in splits; the line number is the line's position in its
split plus the number of lines in the file's earlier splits, counted from a
small table with one row per split. No file is ever read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` with its file and 1-based number."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        # Rows of one split are read in order and stay together in a task,
        # so ids grow by one along a split.
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = F.sum("_n").over(
        Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.withColumn("_offset", F.coalesce(earlier, F.lit(0)))
    # One row per file split: bounded by the input size over the split size.
    numbered = raw.join(F.broadcast(splits), ["file", "_block"])
    line_no = F.col("_offset") + F.col("_row") - F.col("_first") + 1
    return numbered.select("file", line_no.cast("bigint").alias("line_no"), "line")
