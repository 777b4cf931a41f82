"""Sliding windows and watermarks on rows the tests build themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordertally.operators import windows
from ordertally.plans import stream_jobs
from ordertally.session import work_dir
from tests.made_up import HOUR_MS, line, order_log


def orders_of(spark, rows):
    """(txid, ts_ms, product) rows as orders."""
    return spark.createDataFrame(rows, "txid bigint, ts_ms bigint, product_name string")


def starts(df):
    return sorted((r["product_name"], int(r["window_start"].timestamp()), r["units"])
                  for r in df.collect())


def test_an_order_falls_in_three_windows(spark):
    got = starts(windows.product_sales_sliding(orders_of(spark, [(1, 65_000, "p")])))
    assert got == [("p", 20, 1), ("p", 40, 1), ("p", 60, 1)]


def test_sliding_units_add_up_to_three_per_order(spark, small_dir):
    from ordertally.plans.order_reports import orders
    o = orders(spark, small_dir, "ts_ms", "product_name")
    total = windows.product_sales_sliding(o).agg(F.sum("units")).first()[0]
    assert total == 3 * o.count()


def stored_log(spark, name, times):
    """A log of one made-up order per transaction, each transaction in a file of its own."""
    folder = work_dir(spark, name)
    log = order_log(spark, [(i + 1, i, 600_000 * i, line(ms)) for i, ms in enumerate(times)])
    for txid in range(1, len(times) + 1):
        log.where(F.col("txid") == txid).coalesce(1).write.mode("append").parquet(f"{folder}/order_log.parquet")
    return folder


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_append_windows_close_and_late_orders_drop(spark, files_per_batch):
    # While the last order is taken, the watermark is 410 - 60 = 350 s: the order of 66 s is
    # dropped, and only windows that end by 350 s are written.
    folder = stored_log(spark, "test_closed_windows", [65_000, 400_000, 410_000, 66_000])
    got = starts(stream_jobs.product_sliding_append(spark, folder, files_per_batch))
    assert got == [("lamp", 20, 1), ("lamp", 40, 1), ("lamp", 60, 1)]


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_expiring_totals_drop_orders_behind_the_watermark(spark, files_per_batch):
    folder = stored_log(spark, "test_expiring_hours", [5 * HOUR_MS, 5 * HOUR_MS + 9, 9 * HOUR_MS, 5 * HOUR_MS + 1])
    got = stream_jobs.region_hour_totals_expiring(spark, folder, files_per_batch).collect()
    assert sorted((int(r["hour_start"].timestamp()) // 3600, r["order_count"]) for r in got) == [(5, 2), (9, 1)]


def test_top_products_break_ties_by_name(spark):
    rows = [(1, 1_000, "b"), (1, 1_000, "a"), (1, 1_000, "c"), (1, 1_000, "c"), (1, 1_000, "d")]
    ranked = windows.top_products_per_window(windows.product_sales_sliding(orders_of(spark, rows)))
    first = [(r["rank"], r["product_name"]) for r in ranked.where("window_start = '1970-01-01 00:00:00'")
             .orderBy("rank").collect()]
    assert first == [(1, "c"), (2, "a"), (3, "b")]
