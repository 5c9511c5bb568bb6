"""Run one job from the command line.

    python -m ridelake layers.facts_trips /data/landing [/data/out/facts_trips]

The first argument names a job as ``<module>.<function>`` under
``ridelake.jobs``; the job runs on the landing folder, and its result is
written as parquet to the output folder when one is given, or summarised
otherwise. Set ``spark.checkpoint.dir`` to shared storage on a cluster. Tables
that last from run to run go to the ``--warehouse`` folder.
"""

from __future__ import annotations

import argparse
import importlib

from ridelake.jobs.common import WAREHOUSE_SETTING
from ridelake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ridelake", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job as <module>.<function>, for example layers.facts_trips")
    parser.add_argument("landing", help="folder holding the raw <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to as parquet")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--warehouse", help="folder of the stored tables, one for each landing folder")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"ridelake.jobs.{module_name}"), function_name)
    spark = build_session(args.master, app_name=f"ridelake {args.job}")
    if args.warehouse:
        spark.conf.set(WAREHOUSE_SETTING, args.warehouse)
    result = job(spark, args.landing)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        result.printSchema()
        print(f"{result.count()} rows")


if __name__ == "__main__":
    main()
