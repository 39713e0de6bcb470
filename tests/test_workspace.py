"""Jobs see changed inputs, and single-pass jobs leave no tables behind."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratecraft.plans import profile_jobs
from ratecraft.plans.workspace import Workspace, workspace
from ratecraft.sources.tables import RATINGS_SCHEMA


def test_rows_appended_behind_a_file_url_are_seen(spark, small_dir, tmp_path):
    for name in ("ratings", "movies"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    url = f"file://{tmp_path}"
    before = profile_jobs.facts_shape(spark, url).first()["n_rows"]
    workspace(spark, url).stored_facts()
    more = spark.createDataFrame([(1, 2, 3.0, 4)] * 5, RATINGS_SCHEMA)
    more.write.mode("append").parquet(str(tmp_path / "ratings.parquet"))
    assert profile_jobs.facts_shape(spark, url).first()["n_rows"] == before + 5


def test_single_pass_jobs_write_nothing(spark, small_dir):
    ws = workspace(spark, small_dir + "/.")
    for job in (profile_jobs.preview_rows, profile_jobs.global_mean_rating, profile_jobs.rating_frequency):
        assert job(spark, small_dir + "/.").count() > 0
    assert not ws.store.written and not os.path.exists(ws.store.folder)


def test_preview_shows_facts(spark, small_dir):
    rows = profile_jobs.preview_rows(spark, small_dir).collect()
    facts = {tuple(r) for r in profile_jobs.enrich_ratings(spark, small_dir).collect()}
    assert len(rows) == 5 and all(tuple(r) in facts for r in rows)


def test_facts_of_a_user_are_stored_together(spark, odd_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        facts = Workspace(spark, odd_dir).numbered_facts()
        files = facts.select("user_id", F.input_file_name().alias("file")).distinct()
        assert files.select("file").distinct().count() > 1
        assert files.count() == files.select("user_id").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
