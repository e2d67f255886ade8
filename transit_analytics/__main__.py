"""Run one job from the command line and write its result as Parquet.

    python -m transit_analytics --list
    python -m transit_analytics live_board /data/network /out/board --now 380

Under ``spark-submit``, submit a driver file that calls :func:`main`; the
session is whatever ``SparkSession.builder.getOrCreate()`` returns there.
The result is written to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import maintenance, reports, screens, service
from .streaming import buses as bus_streams
from .streaming import passes as pass_streams
from .streaming import searches as search_streams


def jobs() -> dict:
    """Every job by name: functions of ``(spark, data_dir, ...)`` returning a DataFrame."""
    found = {}
    for module in (reports, screens, service, maintenance, pass_streams, bus_streams, search_streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            own = fn.__module__ == module.__name__ and not name.startswith(("_", "start_", "current_"))
            returns_rows = sig.return_annotation not in (None, "None")
            if own and returns_rows and params[:2] == ["spark", "data_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="transit_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--now", type=int, help="local minute of day for time-dependent jobs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            print(f"{name:28s} {(inspect.getdoc(table[name]) or '').splitlines()[0]}")
        return 0
    if args.job not in table or not args.data_dir or not args.out_dir:
        parser.error("give a known job, a data folder and an output folder")
    spark = SparkSession.builder.getOrCreate()
    kwargs = {}
    if args.now is not None and "now" in inspect.signature(table[args.job]).parameters:
        kwargs["now"] = args.now
    table[args.job](spark, args.data_dir, **kwargs).write.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
