"""Run one named job: ``python -m agora JOB TABLES_DIR [--output PATH] [--show N]``.

TABLES_DIR holds posts.parquet, comments.parquet, users.parquet and
badges.parquet.  With --output the result is written there as Parquet
(replacing it); otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from agora import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main() -> None:
    names = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m agora", description="Run a forum analytics job.")
    parser.add_argument("job", choices=sorted(names))
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"agora-{args.job}").getOrCreate()
    result = names[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
