"""Run one job from the command line.

    python -m feedmart JOB FOLDER [--out PATH] [--show N] [--master local[*]]

JOB is a function of ``feedmart.jobs`` (``python -m feedmart --list`` prints them),
FOLDER holds the input tables as ``<name>.parquet``. The result is shown, or written
as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedmart import jobs
from feedmart.session import build_session


def available() -> dict:
    """The jobs that can be run, by name."""
    return {name: f for name, f in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and f.__module__ == jobs.__name__
            and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m feedmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.job:
        print("\n".join(sorted(names)))
        return 0
    if args.job not in names or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    spark = build_session(args.master)
    result = names[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
