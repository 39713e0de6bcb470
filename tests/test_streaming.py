"""Streaming jobs survive a stop and restart without losing or repeating input."""

from __future__ import annotations

import datetime as dt
from ratecraft.sources.tables import RATING_LINES_SCHEMA, RATINGS_SCHEMA
from ratecraft.streaming import jobs
from ratecraft.streaming.jobs import MovieCountsStream, RatingLinesStream, WeeklyMeanStream, read_stream


def _drop(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / name))


def _run(job, stream):
    queries = job.start(stream)
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def test_counts_and_means_across_a_restart(spark, tmp_path):
    incoming = tmp_path / "incoming"
    # Made-up ratings in two deliveries, with a null rating and a null time.
    first = [(1, 10, 4.0, 979128000), (2, 10, None, 979128000), (3, 20, 2.0, 0)]
    second = [(1, 10, 5.0, 979128000), (4, 20, 3.0, 0), (5, 30, 1.0, None)]
    _drop(spark, first, RATINGS_SCHEMA, incoming, "part1")
    counts = MovieCountsStream(spark, str(tmp_path / "counts"))
    weekly = WeeklyMeanStream(spark, str(tmp_path / "weekly"))
    _run(counts, read_stream(spark, str(incoming / "*"), RATINGS_SCHEMA))
    _run(weekly, read_stream(spark, str(incoming / "*"), RATINGS_SCHEMA))
    assert counts.sink.snapshot() is not None
    _drop(spark, second, RATINGS_SCHEMA, incoming, "part2")
    # Fresh job objects over the same folders: a restart from the checkpoints.
    counts = MovieCountsStream(spark, str(tmp_path / "counts"))
    weekly = WeeklyMeanStream(spark, str(tmp_path / "weekly"))
    _run(counts, read_stream(spark, str(incoming / "*"), RATINGS_SCHEMA))
    _run(weekly, read_stream(spark, str(incoming / "*"), RATINGS_SCHEMA))
    assert {r["movie_id"]: r["n"] for r in counts.result().collect()} == {10: 2, 20: 2, 30: 1}
    got = {r["week"]: (r["mean_rating"], r["n"]) for r in weekly.result().collect()}
    assert got == {979430400: (4.5, 2), 259200: (2.5, 2), None: (1.0, 1)}


def test_registered_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    for name in ("ratings", "rating_lines"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    # A neighbour whose name only begins alike must not be read.
    spark.range(3).write.parquet(str(tmp_path / "ratings.parquet_old"))
    for job in (jobs.stream_movie_rating_counts, jobs.stream_weekly_mean_rating, jobs.stream_rating_lines):
        bag = lambda df: sorted(tuple(map(str, r)) for r in df.collect())
        assert bag(job(spark, str(tmp_path))) == bag(job(spark, small_dir))


def test_a_late_line_is_loaded(spark, tmp_path):
    incoming = tmp_path / "lines"
    # Made-up delivered lines; the second delivery is five days older than the first.
    new, old = dt.datetime(2004, 3, 9), dt.datetime(2004, 3, 4)
    job = RatingLinesStream(spark, str(tmp_path / "load"))
    for i, rows in enumerate([[("a.dat", 1, "1::2::4::100", new)], [("b.dat", 1, "3::4::5::200", old)], [("b.dat", 1, "3::4::5::200", old)]]):
        _drop(spark, rows, RATING_LINES_SCHEMA, incoming, f"d{i}")
        _run(job, read_stream(spark, str(incoming / "*"), RATING_LINES_SCHEMA))
    assert sorted(r["file"] for r in job.parsed().collect()) == ["a.dat", "b.dat"]
