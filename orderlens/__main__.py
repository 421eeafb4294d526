"""Command line: run a job over a folder of landed tables.

    python -m orderlens list
    python -m orderlens show discount_impact /data/landed
    python -m orderlens write regional_performance /data/landed /data/out/regional --format parquet
    python -m orderlens refresh /data/landed /data/out/run          # raw lines to clean lines, star, reports
    python -m orderlens refresh-csv /data/out/run export1.csv ...  # the same from the first existing CSV export

Run it under ``spark-submit`` (or with ``pyspark`` on the path); the session
is taken with ``getOrCreate``, so cluster settings passed to Spark apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderlens import tasks
from orderlens.plans import refresh
from orderlens.sources.files import read_orders_csv
from orderlens.sources.tables import read_order_lines


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(tasks, inspect.isfunction)
        if fn.__module__ == tasks.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    show = sub.add_parser("show", help="print a job's result")
    show.add_argument("job")
    show.add_argument("folder")
    show.add_argument("--rows", type=int, default=50)
    write = sub.add_parser("write", help="write a job's result as a dataset")
    write.add_argument("job")
    write.add_argument("folder")
    write.add_argument("target")
    write.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run = sub.add_parser("refresh", help="raw lines of a folder to clean lines, star tables and reports")
    run.add_argument("folder")
    run.add_argument("target")
    run_csv = sub.add_parser("refresh-csv", help="the same from the first existing CSV export")
    run_csv.add_argument("target")
    run_csv.add_argument("candidates", nargs="+")
    run_csv.add_argument("--encoding", default="ISO-8859-1")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name}  {doc}".rstrip())
        return 0
    spark = SparkSession.builder.appName("orderlens").getOrCreate()
    if args.command == "show":
        jobs[args.job](spark, args.folder).show(args.rows, truncate=False)
    elif args.command == "write":
        refresh.write_dataset(jobs[args.job](spark, args.folder), args.target, fmt=args.format)
    elif args.command == "refresh":
        refresh.refresh_raw_to_reports(spark, read_order_lines(spark, args.folder), args.target).show(truncate=False)
    elif args.command == "refresh-csv":
        raw = read_orders_csv(spark, args.candidates, encoding=args.encoding)
        refresh.refresh_raw_to_reports(spark, raw, args.target).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
