"""Command-line entry point for schedulers.

    python -m pantau dispatch dashboard --root /data/lending \
        --warehouse hdfs:///warehouse/lending --year all --as-of 2026-12-31

Under spark-submit, submit a script that calls ``pantau.cli.main()`` with the
package shipped through ``--py-files``.

``dispatch`` runs a refresh job through the job flags (skipped while busy);
``run`` runs it directly; ``reset-flags`` sets every flag idle. The jobs read
inputs from the store, which adopts the tables under ``--root`` as their first
versions and publishes new versions under ``--warehouse``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pantau.functions.scalar import parse_year
from pantau.jobs.common import store_over
from pantau.jobs.flags import (DASHBOARD, DASHBOARD_CHART, DAILY_DISBURSEMENT, INGEST_CURRENT,
                               dispatch_job, reset_job_flags, standard_jobs)
from pantau.session import RECOMMENDED_CONF

JOB_NAMES = [INGEST_CURRENT, DASHBOARD, DASHBOARD_CHART, DAILY_DISBURSEMENT]


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="pantau", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["dispatch", "run", "reset-flags"])
    parser.add_argument("job", nargs="?", choices=JOB_NAMES)
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--warehouse", required=True, help="folder of published versions")
    parser.add_argument("--year", default="all", help="'all' or a year (charts, dashboard)")
    parser.add_argument("--as-of", default=None, help="run clock, e.g. 2026-12-31")
    args = parser.parse_args(argv)
    if args.command != "reset-flags" and not args.job:
        parser.error(f"{args.command} needs a job name")
    parse_year(args.year)
    return args


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if spark is None:
        builder = SparkSession.builder.appName(f"pantau-{args.command}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    store = store_over(spark, args.root, args.warehouse)
    if args.command == "reset-flags":
        reset_job_flags(store)
        return 0
    jobs = standard_jobs(store, args.year, args.as_of)
    if args.command == "run":
        jobs[args.job]()
        return 0
    flags = dispatch_job(store, args.job, jobs)
    ran = flags.where(flags["ran"]).limit(1).count() > 0
    print(f"{args.job}: {'ran' if ran else 'skipped (busy or unknown)'}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
