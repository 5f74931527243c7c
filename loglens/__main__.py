"""Run one job from the command line and write its result as Parquet (or show it).

    python -m loglens plans.monitoring:window_summary_4min /data/tables --output /data/out/summary
    spark-submit --py-files loglens.zip -m loglens plans.census:split_census /data/tables --show 20

The job is named as ``module:function`` below the ``loglens`` package; it is called with the
session and the folder of tables and must return a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib

from loglens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function below loglens, e.g. plans.census:split_census")
    parser.add_argument("data_dir", help="folder holding the Parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"loglens.{module_name}"), function_name)
    spark = build_session()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
