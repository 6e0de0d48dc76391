"""Run one job over a data folder from the command line.

    python -m headway worst_routes /data/transit --show 20
    python -m headway route_health_report /data/transit --out /data/reports/health

Without ``--out`` the result is printed; with it, the result is written as
Parquet (replacing that folder).  ``python -m headway --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from headway.plans import ingest, reports, rollups, storage, streams
from headway.session import prepare_session


def jobs() -> dict:
    """Every job taking (spark, root), by name."""
    found = {}
    for module in (ingest, reports, rollups, storage, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            takes_root = [p.name for p in params[:2]] == ["spark", "root"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_root and rest_optional and fn.__annotations__.get("return") == "DataFrame":
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m headway", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="data folder holding the feed and arrivals tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"headway {args.job}").config("spark.ui.enabled", "false")
    spark = prepare_session(builder.getOrCreate())
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
