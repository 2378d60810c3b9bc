"""Run one job by name: ``python -m plantwatch JOB DATA_DIR [--out PATH] [--format parquet|csv] [--store PATH]``.

Without ``--out`` the first rows are printed. With it, the result is written to that
new folder in the chosen format; an existing one is left alone and stops the job.
``--store`` names the folder in which a job keeps its tables and progress between runs. The Spark session comes from the environment (``spark-submit`` settings or a
local default).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from plantwatch import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if callable(fn)
        and not name.startswith("_")
        and getattr(fn, "__module__", "") == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m plantwatch", description=__doc__)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--store", help="folder in which a job keeps its tables between runs")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    job = known[args.job]
    if args.store and "store" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps nothing between runs")

    spark = (
        SparkSession.builder.appName(f"plantwatch-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = job(spark, args.data_dir, **({"store": args.store} if args.store else {}))
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
