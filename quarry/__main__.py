"""Run one job from the command line.

    python -m quarry hotels.hotel_revenue_by_city /data/tables --show 20
    spark-submit --py-files quarry.zip quarry/__main__.py flights.flight_top_routes /data/tables \
        --output /data/out/top_routes

The first argument names a job as ``<module>.<function>`` under
``quarry.plans`` (or ``streaming.jobs.<function>``); the function takes the
session and the folder holding ``<table>.parquet`` inputs.  The result is
shown, or written as Parquet to ``--output`` (a new folder).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    package = "quarry." + module if module.startswith("streaming") else "quarry.plans." + module
    return getattr(importlib.import_module(package), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. hotels.hotel_revenue")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
