"""Run one job over a folder of raw tables from the command line.

    python -m hidromet JOB FOLDER [--b N] [--limit N] [--nombre NAME] [--root PATH] [--force] [--output PATH] [--format parquet|json|csv]

Without ``--output`` the result is printed.  ``python -m hidromet --list``
names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hidromet.plans import analytics, arrivals, dashboard, loads, maps, quality, reports, streams

MODULES = (reports, dashboard, maps, loads, quality, analytics, arrivals, streams)


def jobs() -> dict:
    """Every job the plans modules export: functions of ``(spark, folder, ...)``."""
    return {name: getattr(mod, name) for mod in MODULES for name in mod.__all__ if callable(getattr(mod, name))}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hidromet", description="Run a consumption-weather job over raw tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--b", type=int, default=None, help="one bimester, 1..6 (0 or absent: every period)")
    parser.add_argument("--limit", type=int, default=None, help="row limit of the top-borough report")
    parser.add_argument("--nombre", default=None, help="borough name to look up")
    parser.add_argument("--root", default=None, help="folder of the warehouse to load")
    parser.add_argument("--force", action="store_true", default=None, help="load again even if a warehouse is published")
    parser.add_argument("--consumption-csv", default=None, help="load the consumption records from this CSV file")
    parser.add_argument("--weather-csv", default=None, help="load the weather readings from this CSV file")
    parser.add_argument("--output", default=None, help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hidromet-{args.job}").getOrCreate()
    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in vars(args).items() if v is not None and k in accepted and k != "folder"}
    result = fn(spark, args.folder, **kwargs)
    if args.output:
        getattr(result.write.mode("errorifexists"), args.format)(args.output)
    else:
        print(*result.columns, sep="\t")
        for row in result.toLocalIterator():
            print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
