"""Run one job from the command line and write its result as Parquet.

    python -m tallyhub --list
    python -m tallyhub monthly_traffic /data/tables --out /data/reports/monthly_traffic

The job name is a report name (``monthly_traffic``, ``shipment_fact_build``,
...). ``refresh_fact`` merges a fresh build into the fact table folder given
by ``--out``. Jobs that keep tables of their own (ingests, snapshots, streams,
models) write them under ``spark.checkpoint.dir``, which must point at a
shared folder.
"""

from __future__ import annotations

import argparse
import sys
from typing import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job(spark, root)`` of the report modules, by name."""
    from tallyhub.plans import audit, fact, last_status, models, operations, shipment_jobs, visitors, web
    from tallyhub.streaming import jobs as streaming

    found = {}
    for module in (web, visitors, audit, shipment_jobs, last_status, fact, operations, models, streaming):
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyhub", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here as Parquet (default: print 20 rows)")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    spark = SparkSession.builder.appName(f"tallyhub-{args.job}").getOrCreate()
    if args.job == "refresh_fact":
        if not args.out:
            parser.error("refresh_fact needs --out, the fact table folder")
        registry[args.job](spark, args.root, args.out)
        return 0
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
