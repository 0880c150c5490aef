"""Command line: run a job over a folder of extracts and print or save its result.

    python -m orderlake nightly /data/shop/extracts --as-of "2024-01-31 00:00:00"
    python -m orderlake job mart_sales_daily /data/shop/extracts --output /data/out/daily
    spark-submit --py-files orderlake.zip orderlake/__main__.py job null_violations /data/shop/extracts

``job`` runs any job of ``orderlake.plans`` that takes (spark, source_dir);
``--output`` writes its result as Parquet (replacing earlier output there),
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from orderlake.session import build_session

MODULES = ["marts", "reports", "quality", "refresh", "contracts", "estimates", "churn", "arrivals", "staged"]


def find_job(name: str):
    """The job function ``name`` from the plans modules."""
    for module in MODULES:
        mod = importlib.import_module(f"orderlake.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake", description="Run shop analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="load, build, test and check freshness")
    nightly.add_argument("source_dir")
    nightly.add_argument("--as-of", default=None, help="freshness reference time (zone-less)")
    job = sub.add_parser("job", help="run one job and print or save its result")
    job.add_argument("name")
    job.add_argument("source_dir")
    job.add_argument("--output", default=None, help="write the result as Parquet here")
    job.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = spark or build_session("orderlake")
    if args.command == "nightly":
        from orderlake.plans import refresh

        kwargs = {"as_of": args.as_of} if args.as_of else {}
        status = refresh.nightly_refresh(spark, args.source_dir, **kwargs)
        status.show(truncate=False)
        return 0 if all(r["outcome"] == "ok" for r in status.collect()) else 1
    result = find_job(args.name)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
