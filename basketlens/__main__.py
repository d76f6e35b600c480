"""Run one job over a folder of tables and write its result as parquet.

    python -m basketlens JOB FOLDER OUTPUT
    python -m basketlens --list

JOB is any function of ``basketlens.plans`` taking (spark, folder). The
session comes from the environment (``spark-submit`` settings or defaults);
jobs that write intermediate tables use its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from basketlens.plans import ingest_jobs, landed_reports, scoring_reports, streaming_jobs, training_reports

MODULES = (ingest_jobs, landed_reports, scoring_reports, streaming_jobs, training_reports)


def jobs() -> dict:
    """Public (spark, folder) -> DataFrame functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketlens", description="Run one basketlens job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (parquet, must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.folder and args.output) or args.job not in available:
        parser.print_usage(sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from basketlens.session import apply_defaults

    spark = SparkSession.builder.appName(f"basketlens-{args.job}").getOrCreate()
    apply_defaults(spark)
    available[args.job](spark, args.folder).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
