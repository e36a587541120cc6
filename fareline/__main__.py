"""Run one job from the command line and store its result.

    python -m fareline JOB TABLES_DIR OUT_PATH [--format parquet]
    python -m fareline load_landing LANDING_DIR OUT_PATH
    spark-submit --py-files fareline.zip fareline/__main__.py JOB TABLES_DIR OUT_PATH

``JOB`` is a function name of ``fareline.plans.jobs`` (``--list`` shows them),
``TABLES_DIR`` the folder of input tables and ``OUT_PATH`` where the result is
written, replacing what is there. ``load_landing`` runs the monthly load on a
folder of landing files instead: it writes the bronze, silver and gold layers
under ``OUT_PATH`` and prints the rows loaded per file and in total. Session settings come from the launcher
(spark-submit or the environment); Spark's web UI stays off unless ``--ui``
is given.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from fareline.plans import jobs, pipeline

# Input readers of the jobs module, not jobs themselves.
_HELPERS = {"trip_rows", "in_scope_rows", "bronze_rows", "silver_rows", "landing_inventory"}


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS
    )


def load_landing(spark: SparkSession, landing_dir: str, out_path: str) -> None:
    """Rebuild all layers from a landing folder and print what was loaded."""
    loaded = pipeline.load_landing(spark, landing_dir, out_path)
    # One row per landing file.
    for row in loaded.report.orderBy("source_file").collect():
        print(f"{row['source_file']}: {row['total_rows']} rows, {row['invalid_rows']} invalid")
    print("total: {total_rows} rows, {valid_rows} valid, {invalid_rows} invalid".format(**loaded.total))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fareline", description="Run a fareline job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder of input tables")
    parser.add_argument("out_path", nargs="?", help="where the result is written")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    args = parser.parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    jobs.LOG.setLevel(logging.INFO)
    if args.list:
        print("\n".join([*job_names(), "load_landing"]))
        return 0
    if not (args.job and args.tables_dir and args.out_path):
        parser.error("JOB, TABLES_DIR and OUT_PATH are required")
    if args.job not in [*job_names(), "load_landing"]:
        parser.error(f"unknown job {args.job!r}; see --list")
    if spark is None:
        builder = SparkSession.builder.appName(f"fareline-{args.job}")
        spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    if args.job == "load_landing":
        load_landing(spark, args.tables_dir, args.out_path)
        return 0
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    result.write.format(args.format).mode("overwrite").save(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
