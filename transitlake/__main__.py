"""Run one named job and write its result as Parquet.

    python -m transitlake observations.route_hourly_stats /data/lake /data/out/route_hourly_stats

The job is ``<module>.<function>`` under ``transitlake.plans``; it reads the
tables in the data folder and its result is written to the output folder,
which must not exist yet.  Under ``spark-submit`` the session comes from the
cluster's configuration.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="transitlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> under transitlake.plans, e.g. observations.feed_gaps")
    parser.add_argument("data_dir", help="folder holding the project's Parquet tables")
    parser.add_argument("out_dir", help="new folder for the job's result")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"transitlake.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"transitlake {args.job}").getOrCreate()
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
