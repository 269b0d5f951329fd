"""Run one job from the command line (or with ``spark-submit``).

    python -m tenantlens --list
    python -m tenantlens access_report_from_exports /data/exports --namespace access
    spark-submit tenantlens/__main__.py principal_access_counts /data/exports --output /data/out/counts

The job's result is written as Parquet to ``--output`` when given, else a sample is
shown. Jobs that store tables write them into ``--namespace`` (a fresh one when absent).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tenantlens.plans import access_jobs, audit_jobs, deployment_jobs, inventory_jobs, streaming_jobs
from tenantlens.sources.exports import store_raw_listing

MODULES = (inventory_jobs, access_jobs, audit_jobs, deployment_jobs, streaming_jobs)


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="tenantlens", description="Run one access-analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the exports")
    parser.add_argument("--namespace", help="catalog namespace for stored tables")
    parser.add_argument("--raw-listing", metavar="CSV", help="a connection listing with its raw headers (\"Connection Id\", ...); "
                        "it is stored first, as the listing of an exports folder that has none")
    parser.add_argument("--output", help="write the result as Parquet here (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("a job and the exports folder are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    fn = available[args.job]
    if spark is None:
        from tenantlens.session import build_session
        spark = build_session(app_name=f"tenantlens-{args.job}")
    if args.raw_listing:
        store_raw_listing(spark, args.raw_listing, args.tables_dir)
    kwargs = {}
    if args.namespace and "namespace" in inspect.signature(fn).parameters:
        kwargs["namespace"] = args.namespace
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
