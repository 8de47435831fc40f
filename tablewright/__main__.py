"""Run one job from the command line.

    python -m tablewright bookings.cancel_by_segment /data/tables
    python -m tablewright housing.clean /data/tables --output /data/out/housing_clean

A job is ``<domain>.<name>`` with domain one of epidemic, bookings, housing,
staff. Without ``--output`` the first rows are shown; with it the result is
written there as Parquet. Jobs that store a table or a stream continue it in
the folder that ``--store`` names. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

DOMAINS = ["epidemic", "bookings", "housing", "staff"]


def job_names() -> list[str]:
    """Every ``<domain>.<name>`` job: a function of a session, a tables folder and, for some, a folder to store in."""
    out = []
    for d in DOMAINS:
        mod = importlib.import_module(f"tablewright.jobs.{d}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params in (["spark", "tables_dir"], ["spark", "tables_dir", "root"]):
                out.append(f"{d}.{name}")
    return sorted(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tablewright", description="Run one tablewright job.")
    parser.add_argument("job", nargs="?", help="<domain>.<name>, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--store", help="folder of the stored table or stream to start or to continue")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if not args.job or not args.tables_dir:
        parser.error("give a job and a tables folder")
    domain, _, name = args.job.partition(".")
    if f"{domain}.{name}" not in job_names():
        parser.error(f"unknown job {args.job}; see --list")
    job = getattr(importlib.import_module(f"tablewright.jobs.{domain}"), name)
    if args.store and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stores nothing to continue")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tablewright {args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **({"root": args.store} if args.store else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
