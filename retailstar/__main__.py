"""Run one job from the command line.

    python -m retailstar JOB FEED_FOLDER [--output PATH] [--show N]

With ``--output`` the result is written as Parquet (replacing PATH);
otherwise the first N rows are printed.  ``python -m retailstar --list``
lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from retailstar import jobs, session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m retailstar")
    parser.add_argument("job", nargs="?")
    parser.add_argument("feeds", nargs="?", help="folder holding the feed Parquet datasets")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.feeds:
        parser.error("give a job from --list and the feed folder")
    spark = session.builder(args.master).getOrCreate()
    result = getattr(jobs, args.job)(spark, args.feeds)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
