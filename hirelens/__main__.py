"""Command line: list the named queries, or run one over a folder of tables.

    python -m hirelens list
    python -m hirelens run top_skills /data/job-market --show 20
    python -m hirelens run analyze_postings /data/job-market --out /data/out/processed
    python -m hirelens run skills_for_title /data/job-market --explain --show 0

Run it through ``spark-submit`` (or with PySpark installed) so the session
picks up the cluster's configuration, including ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hirelens.plans import queries


def named_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hirelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("query")
    run.add_argument("tables", help="folder holding postings.parquet, posting_skills.parquet, ...")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="write the result here as Parquet (the folder must not exist)")
    run.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    args = parser.parse_args(argv)

    available = named_queries()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in available:
        parser.error(f"unknown query {args.query!r}; see 'python -m hirelens list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hirelens {args.query}").getOrCreate()
    result = available[args.query](spark, args.tables)
    if args.explain:
        result.explain("formatted")
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
