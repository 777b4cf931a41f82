"""Loading the order log into the typed orders table."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordertally.plans import order_reports_sql, order_table
from ordertally.session import work_dir
from ordertally.sources import tables
from tests.oracle import assert_same


def test_rerun_on_a_grown_log_adds_each_message_once(spark, small_dir):
    log = tables.order_log(spark, small_dir)
    middle = log.agg(F.percentile_approx("txid", 0.5)).first()[0]
    table_dir = work_dir(spark, "test_order_table")
    order_table.load(spark, log.where(F.col("txid") <= middle), table_dir)
    order_table.load(spark, log, table_dir)
    order_table.load(spark, log, table_dir)
    assert_same(order_table.read_orders(spark, table_dir), small_dir, order_reports_sql.LOAD_ORDER_TABLE)
    quarantine = order_table.read_quarantine(spark, table_dir)
    assert quarantine.count() == quarantine.select("topic", "topic_partition", "msg_offset").distinct().count()
    assert_same(quarantine, small_dir, order_reports_sql.QUARANTINE_LINES)


def test_orders_table_is_partitioned_by_day(spark, small_dir, capsys):
    table_dir = work_dir(spark, "test_order_table_days")
    order_table.load(spark, tables.order_log(spark, small_dir), table_dir)
    one_day = order_table.read_orders(spark, table_dir).where(F.col("day_key") == "20261111")
    capsys.readouterr()
    one_day.explain()
    assert "PartitionFilters: [isnotnull(day_key" in capsys.readouterr().out


def test_reports_from_the_loaded_table_equal_reports_from_the_log(spark, small_dir):
    from ordertally.operators import totals
    table_dir = work_dir(spark, "test_order_table_reports")
    order_table.load(spark, tables.order_log(spark, small_dir), table_dir)
    daily = totals.daily_sales_and_orders(order_table.typed_orders(spark, table_dir, "ts_ms", "price"))
    assert_same(daily, small_dir, order_reports_sql.DAILY_SALES_AND_ORDERS)
