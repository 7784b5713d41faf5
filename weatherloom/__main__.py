"""Run one job from the command line.

    python -m weatherloom --list
    python -m weatherloom city_report_24h /data/tables
    spark-submit --py-files weatherloom.zip weatherloom/__main__.py \
        city_report_24h /data/tables --output /data/reports/24h

Without ``--output`` the first rows are printed.  With it the result is
written as Parquet (``--mode`` overwrite by default).
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _job_names(jobs) -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    from weatherloom import jobs

    parser = argparse.ArgumentParser(prog="weatherloom", description="Run a weatherloom job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. city_report_24h")
    parser.add_argument("tables", nargs="?", help="folder holding weather_raw.parquet, city_seed.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--mode", default="overwrite", help="write mode for --output")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    names = _job_names(jobs)
    if args.list or not args.job:
        for name in names:
            summary = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in names or not args.tables:
        parser.error(f"unknown job or missing tables folder; choose from: {', '.join(names)}")

    from pyspark.sql import SparkSession

    from weatherloom import configure_session

    spark = configure_session(SparkSession.builder.appName(f"weatherloom-{args.job}").getOrCreate())
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        result.write.mode(args.mode).parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
