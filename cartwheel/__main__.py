"""Run one job from the command line.

    python -m cartwheel JOB RAW_FOLDER [--output PATH] [--show N] [--master URL]

``JOB`` is any job of ``cartwheel.plans.queries`` (``--list`` prints them).
With ``--output`` the result is written there as Parquet; otherwise the
first rows are shown. Under spark-submit, leave ``--master`` out.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import queries
from .session import build_session


def jobs() -> dict:
    """Public functions of the query plans that take (spark, folder)."""
    found = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not callable(fn) or not inspect.isfunction(fn):
            continue
        if fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw_folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.raw_folder:
        parser.error(f"unknown job {args.job!r} or missing raw folder (see --list)")
    spark = build_session(args.master, f"cartwheel-{args.job}")
    result = available[args.job](spark, args.raw_folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
