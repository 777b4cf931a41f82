"""The command-line runner."""

from __future__ import annotations

from ordertally.__main__ import main
from ordertally.plans import order_reports_sql
from ordertally.session import work_dir
from tests.oracle import assert_same


def test_runner_writes_a_job_result(spark, small_dir):
    out = f"{work_dir(spark, 'test_cli')}/daily"
    main(["order_reports.daily_sales_and_orders", small_dir, "--out", out,
          "--master", "local[4]", "--shuffle-partitions", "8"])
    assert_same(spark.read.parquet(out), small_dir, order_reports_sql.DAILY_SALES_AND_ORDERS)
