"""Run one job from the command line.

    python -m ordertally order_reports.daily_sales_and_orders /data/shop
    python -m ordertally lookup_reports.lookup_daily_sales /data/shop --out /data/out/lookups

The job is ``<module>.<function>`` from :mod:`ordertally.plans`; it is given
the session and the folder of Parquet tables. Without ``--out`` the first rows
are printed; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from ordertally.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ordertally", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> in ordertally.plans")
    parser.add_argument("folder", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"ordertally.plans.{module_name}"), function_name)
    spark = build_session(args.master, args.shuffle_partitions)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
