"""Command line: run one job over a folder of tables.

    python -m voxtally JOB TABLES_FOLDER [--out PATH] [--show N] [--master URL]

Without ``--out`` the first N result rows are printed; with it the result is
written as Parquet. Jobs that write intermediate tables put them under
``spark.checkpoint.dir`` (pass ``--conf spark.checkpoint.dir=...`` on a cluster).
"""

from __future__ import annotations

import argparse
import inspect

from voxtally.plans import jobs
from voxtally.session import BASE_SETTINGS, CLUSTER_SETTINGS


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="voxtally", description="Run a feedback analytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--full-width", action="store_true", help="print whole values, not their first 80 characters")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster partition settings")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    owned = SparkSession.getActiveSession() is None
    builder = SparkSession.builder.appName(f"voxtally-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    settings = dict(CLUSTER_SETTINGS if args.cluster else BASE_SETTINGS)
    settings.update(item.partition("=")[::2] for item in args.conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False if args.full_width else 80)
    if owned:
        spark.stop()


if __name__ == "__main__":
    main()
