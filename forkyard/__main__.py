"""Command line: build the warehouse or run one query over a folder of feeds.

    python -m forkyard build  FEEDS_FOLDER [--quarantine]
    python -m forkyard query  NAME FEEDS_FOLDER [--out PARQUET_FOLDER]
    python -m forkyard list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from forkyard.plans import api_staging, balances, build, checks, expiry, order_reports, staging
from forkyard.plans import queries as tables
from forkyard.streaming import ingest, sales


def available_queries() -> dict:
    found = {}
    for module in (tables, staging, api_staging, checks, balances, order_reports, expiry, ingest, sales):
        for name in dir(module):
            fn = getattr(module, name)
            if name == "warehouse" or name.startswith("_"):
                continue
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "folder"):
                    found[name] = fn
    found["warehouse_build"] = build.warehouse_build
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forkyard")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="write staging, dimensions, facts and marts")
    b.add_argument("folder")
    b.add_argument("--quarantine", action="store_true", help="set failing rows aside instead of failing")
    q = sub.add_parser("query", help="run one query and show or save its rows")
    q.add_argument("name")
    q.add_argument("folder")
    q.add_argument("--out", help="write the result as parquet here instead of showing it")
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(available_queries())))
        return 0
    spark = SparkSession.builder.appName("forkyard").config("spark.sql.adaptive.enabled", "true").getOrCreate()
    if args.command == "build":
        from forkyard.sources.feeds import Feeds
        from forkyard.sources.tables import new_work_folder

        root = new_work_folder(spark, "warehouse")
        report = build.build_warehouse(spark, Feeds.from_folder(spark, args.folder), root,
                                       mode="quarantine" if args.quarantine else "fail")
        print(f"tables written under {root}")
        report.show(100, truncate=False)
        return 0
    df = available_queries()[args.name](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
