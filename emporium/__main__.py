"""Command line: load the warehouse, or run one job and print or store its answer.

    python -m emporium refresh <raw_dir> <warehouse_dir> [--csv]
    python -m emporium job <name> <raw_dir> [--warehouse <dir>] [--out <dir>]

`refresh` runs and publishes a full refresh; `job` runs any job of
`emporium.plans.jobs` (a table, check, question or load) and shows its first rows,
or writes them as Parquet to a new folder given by `--out`.
"""

from __future__ import annotations

import argparse
import sys

from emporium.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m emporium")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run and publish a full refresh")
    refresh.add_argument("raw_dir")
    refresh.add_argument("warehouse_dir")
    refresh.add_argument("--csv", action="store_true", help="the export is CSV files")
    job = sub.add_parser("job", help="run one job by name")
    job.add_argument("name")
    job.add_argument("raw_dir")
    job.add_argument("--warehouse", help="folder for stored tables and loads")
    job.add_argument("--out", help="write the answer as Parquet to this new folder")
    args = parser.parse_args(argv)

    extra = {}
    if getattr(args, "warehouse", None):
        extra["spark.emporium.warehouse.dir"] = args.warehouse
    spark = build_session(extra=extra)
    if args.command == "refresh":
        from emporium.plans.loads import full_refresh
        run_id, counts = full_refresh(spark, args.raw_dir, args.warehouse_dir,
                                      raw_format="csv" if args.csv else "parquet")
        print(f"published run {run_id}")
        counts.orderBy("layer", "table_name").show(100, truncate=False)
        return 0
    from emporium.plans import jobs
    if not hasattr(jobs, args.name) or args.name.startswith("_"):
        print(f"no job named {args.name!r}", file=sys.stderr)
        return 2
    answer = getattr(jobs, args.name)(spark, args.raw_dir)
    if args.out:
        answer.write.mode("errorifexists").parquet(args.out)
    else:
        answer.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
