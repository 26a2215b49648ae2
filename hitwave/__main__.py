"""Run one job by name over a folder of input tables.

    python -m hitwave <job> <tables_dir> [--as-of DATE] [--market CODE] [--artist NAME]
                      [--seed N] [--store FOLDER] [--out PATH] [--show N]

``<job>`` is a job of :mod:`hitwave.plans.jobs` without its ``run_`` prefix, such as
``hourly_refresh`` or ``top_artists_global``; ``python -m hitwave --list`` lists them.
A job refuses options that it has no use for.  With ``--store`` a writing job changes the
tables of that folder in place instead of a copy.  With ``--out`` the result is written as Parquet, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from hitwave.plans import jobs


def job_names() -> list[str]:
    return sorted(name.removeprefix("run_") for name in dir(jobs) if name.startswith("run_"))


def job_options(job: str) -> list[str]:
    """The parameters of a job beyond the session and the folder of tables."""
    return list(inspect.signature(getattr(jobs, f"run_{job}")).parameters)[2:]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hitwave", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="report date, as YYYY-MM-DD")
    parser.add_argument("--market", help="market code")
    parser.add_argument("--artist", help="artist name, as stored")
    parser.add_argument("--seed", type=int, help="seed of the score jitter")
    parser.add_argument("--store", help="folder of the running system, changed in place")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; jobs: {', '.join(job_names())}")
    options = {
        name: getattr(args, name)
        for name in ("as_of", "market", "artist", "seed", "store")
        if getattr(args, name) is not None
    }
    if unused := sorted(options.keys() - set(job_options(args.job))):
        parser.error(f"{args.job} takes no {', '.join(unused)}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hitwave-{args.job}").getOrCreate()
    result = getattr(jobs, f"run_{args.job}")(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
