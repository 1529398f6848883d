"""Run one job from the command line.

    python -m defectlens full_refresh /data/landing --show 20
    spark-submit --py-files defectlens.zip defectlens/__main__.py risk_by_component s3a://bucket/landing

The session is taken from the environment (``spark-submit`` settings or a
local default); the job's result is shown, or written as Parquet with
``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from defectlens import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="defectlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("landing_dir", help="folder holding the landed tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"defectlens-{args.job}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    result = known[args.job](spark, args.landing_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
