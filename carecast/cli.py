"""Run a named query or job from the command line and write its result.

    python -m carecast.cli list
    python -m carecast.cli run child_forecast /data/landed /data/out/child_forecast

On a cluster, ship the package with ``--py-files`` (a zip of ``carecast/``) and submit
this file with the same arguments.

``run`` writes parquet to a new folder, partitioned by provider and billing month when the
result has both columns (typed scans: by billing month), and fails if the folder exists. Writing jobs (for example
``dashboard_refresh``) keep their own outputs under ``spark.checkpoint.dir`` and the
written result is their manifest.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from carecast.config import SCOPE
from carecast.plans import jobs
from carecast.plans import queries as q


def registry() -> dict:
    """Every named query and job: name -> function of (spark, tables_dir)."""
    found = {n[: -len("_query")]: getattr(q, n) for n in dir(q) if n.endswith("_query")}
    found.update({n[: -len("_query")]: getattr(jobs, n) for n in dir(jobs) if n.endswith("_query")})
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carecast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries and jobs")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("name")
    run.add_argument("tables_dir", help="folder of landed parquet tables")
    run.add_argument("out_dir", help="where to write the result")
    run.add_argument("--strict", action="store_true", help="dashboard_refresh only: fail on input faults, before writing")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(registry()))
        return 0
    found = registry()
    if args.name not in found:
        parser.error(f"unknown query {args.name!r}; see 'list'")
    if args.strict and args.name != "dashboard_refresh":
        parser.error("--strict applies to dashboard_refresh only")
    options = {"strict": True} if args.strict else {}
    spark = SparkSession.builder.appName(f"carecast-{args.name}").getOrCreate()
    result = found[args.name](spark, args.tables_dir, **options)
    writer = result.write.mode("error")
    if args.name in ("scan_attendance", "scan_authorizations"):
        writer = writer.partitionBy("billing_month")
    elif all(c in result.columns for c in SCOPE):
        writer = writer.partitionBy(*SCOPE)
    writer.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
