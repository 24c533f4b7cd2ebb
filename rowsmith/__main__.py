"""Run one job from the command line.

    python -m rowsmith <job> <folder of tables> [--out PATH] [--format parquet] [--show N] [--master URL]

The job's result is written to ``--out`` in ``--format`` (default Parquet), or shown when no output
is given. ``python -m rowsmith --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from rowsmith.plans import (
    analysis, customers, documents, orders, products, reporting, requests, rides, territories, user_functions, warehouse,
)
from rowsmith.session import build_session
from rowsmith.streaming import request_streams, ride_streams

MODULES = [territories, orders, products, customers, requests, rides, documents, warehouse, reporting, analysis, user_functions,
           request_streams, ride_streams]


def jobs() -> dict:
    """Every job that runs with just a session and a folder of tables, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rowsmith", description="Run a rowsmith job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
