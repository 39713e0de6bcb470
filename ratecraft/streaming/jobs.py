"""Streaming jobs: keep rating aggregates and the line load current as data arrives.

Each job reads its source folder with Structured Streaming, keeps progress and
aggregation state in a checkpoint folder, and writes through an exactly-once
sink, so stopping and restarting a job neither loses nor repeats input. Run
with ``trigger(availableNow=True)`` to process what has arrived and stop, or
with a processing-time trigger to keep running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import nearest_week
from ratecraft.session import new_run_folder
from ratecraft.sources.loader import LineLoader
from ratecraft.sources.tables import RATING_LINES_SCHEMA, RATINGS_SCHEMA, table_path
from ratecraft.streaming.sinks import KeyedUpdateLog

def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of the Parquet files at ``path``, which may be a glob pattern."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


def table_pattern(data_dir: str, name: str) -> str:
    """A pattern that matches only this table, be it one file or a folder of part files.

    A stream reads folders; given a pattern it also takes a single file.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


class MovieCountsStream:
    """Number of ratings per movie (null ratings ignored), kept current."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.sink = KeyedUpdateLog(spark, os.path.join(folder, "counts"), ["movie_id"])
        self.checkpoint = os.path.join(folder, "checkpoint")

    def start(self, ratings: DataFrame, trigger_once: bool = True):
        counts = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("n")
        )
        q = counts.writeStream.outputMode("update").foreachBatch(self.sink.write_batch)
        return _run(q, self.checkpoint, trigger_once)

    def result(self) -> DataFrame:
        return self.sink.current().select("movie_id", F.col("n").cast("bigint").alias("n"))


class WeeklyMeanStream:
    """Mean rating per nearest-Sunday week, kept current; late rows update their week."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.sink = KeyedUpdateLog(spark, os.path.join(folder, "weekly"), ["week"])
        self.checkpoint = os.path.join(folder, "checkpoint")

    def start(self, ratings: DataFrame, trigger_once: bool = True):
        # No watermark: a week's state stays open, so a row arriving years late
        # still updates it. The state holds one row per week.
        weekly = (
            ratings.where(F.col("rating").isNotNull())
            .withColumn("week", nearest_week("ts"))
            .groupBy("week")
            .agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
        )
        q = weekly.writeStream.outputMode("update").foreachBatch(self.sink.write_batch)
        return _run(q, self.checkpoint, trigger_once)

    def result(self) -> DataFrame:
        cur = self.sink.current()
        return cur.select(
            "week", (F.col("total") / F.col("n")).alias("mean_rating"), F.col("n").cast("bigint").alias("n")
        )


class RatingLinesStream:
    """Continuous load of delivered rating lines into a parsed and a quarantine table.

    Each batch goes through the line loader, which appends only (file, line_no)
    keys it does not hold yet. So a line is taken once however often and however
    late it arrives, and a batch repeated after a failure adds nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.loader = LineLoader(spark, folder, "ratings")
        self.checkpoint = os.path.join(folder, "checkpoint")

    def start(self, lines: DataFrame, trigger_once: bool = True):
        return _run(lines.writeStream.foreachBatch(lambda batch, _: self.loader.load(batch)), self.checkpoint, trigger_once)

    def parsed(self) -> DataFrame:
        return self.loader.parsed()

    def rejected(self) -> DataFrame:
        return self.loader.rejected()


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie, kept by a streaming aggregate over the ratings table."""
    job = MovieCountsStream(spark, new_run_folder(spark, "stream-movie-counts"))
    _await(job.start(read_stream(spark, table_pattern(data_dir, "ratings"), RATINGS_SCHEMA)))
    return job.result()


def stream_weekly_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per week, kept by a streaming aggregate over the ratings table."""
    job = WeeklyMeanStream(spark, new_run_folder(spark, "stream-weekly-mean"))
    _await(job.start(read_stream(spark, table_pattern(data_dir, "ratings"), RATINGS_SCHEMA)))
    return job.result()


def stream_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines loaded continuously into parsed and quarantine tables."""
    job = RatingLinesStream(spark, new_run_folder(spark, "stream-rating-lines"))
    _await(job.start(read_stream(spark, table_pattern(data_dir, "rating_lines"), RATING_LINES_SCHEMA)))
    return job.parsed()
