"""Command line: list the jobs or run one over a data folder.

    python -m ratecraft list
    python -m ratecraft run ratings_to_final_score /data/ratings
    python -m ratecraft run most_rated_titles /data/ratings --out /data/reports/most_rated

Run through ``spark-submit`` on a cluster (the session comes from its
settings, including ``spark.checkpoint.dir``), or directly for a local run.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ratecraft.plans import lines_jobs, model_jobs, profile_jobs, stats_jobs, validation_jobs
from ratecraft.streaming import jobs as streaming_jobs

JOB_MODULES = (profile_jobs, model_jobs, validation_jobs, lines_jobs, stats_jobs, streaming_jobs)


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, data_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratecraft", description="Rating analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of rating tables")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ratecraft-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
