"""Run one job from the command line and write its result as parquet.

    spark-submit --py-files shopstar.zip shopstar/__main__.py <job> <source_dir> <output_path>
    python -m shopstar <job> <source_dir> <output_path> [--warehouse <folder>] [--table-dir <folder>] [--run-id <id>]

``<job>`` is any function name of ``shopstar.jobs`` taking (spark, source_dir).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shopstar import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="shopstar", description="Run a shopstar job over a folder of source tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("source_dir", help="folder with one parquet table per source")
    parser.add_argument("output", help="where to write the job's result as parquet")
    parser.add_argument("--warehouse", help="folder that keeps the warehouse from run to run, for jobs that store one")
    parser.add_argument("--table-dir", help="folder that keeps one table from run to run, for jobs that append to or replace it")
    parser.add_argument("--run-id", help="id of the build; that of a stopped build resumes it")
    args = parser.parse_args(argv)
    kept = {k: v for k, v in (("warehouse_dir", args.warehouse), ("table_dir", args.table_dir), ("run_id", args.run_id)) if v}
    if unknown := kept.keys() - inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"shopstar-{args.job}").getOrCreate()
    registry[args.job](spark, args.source_dir, **kept).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
