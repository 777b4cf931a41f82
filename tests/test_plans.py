"""Physical plans: no Python evaluation, pushed filters, pruned scans and the
expected exchanges."""

from __future__ import annotations

import pytest

from ordertally.operators import lookups
from ordertally.plans import insight_reports, lookup_reports, order_reports, seller_reports, shop_reports

JOBS = [
    order_reports.parse_order_records, order_reports.daily_sales_and_orders,
    order_reports.region_hour_sales_amount,
    order_reports.product_sales_sliding, order_reports.top_products_by_day,
    order_reports.region_daily_rollup, order_reports.late_order_counts,
    order_reports.reject_reason_counts, order_reports.partition_load_counts,
    lookup_reports.lookup_daily_sales, lookup_reports.lookup_region_hour_sales,
    lookup_reports.lookup_product_window, lookup_reports.lookup_hit_rates,
    shop_reports.catalog_price_mismatches, shop_reports.validate_shop_orders,
    seller_reports.seller_sales_total, insight_reports.product_price_quantiles_approx,
]


def plan_of(df, capsys, mode="formatted") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_the_plan(spark, small_dir, capsys, job):
    plan = plan_of(job(spark, small_dir), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_daily_totals_read_two_columns_and_shuffle_twice(spark, small_dir, capsys):
    plan = plan_of(order_reports.daily_sales_and_orders(spark, small_dir), capsys)
    assert "ReadSchema: struct<topic:string,topic_partition:int,msg_offset:bigint,value:string>" in plan
    assert "PushedFilters: [IsNotNull(value), Not(EqualTo(value,))]" in plan
    # one exchange for the message dedupe, one for the day aggregate (plus the
    # round-robin spread of an under-split scan)
    simple = plan_of(order_reports.daily_sales_and_orders(spark, small_dir), capsys, "simple")
    assert simple.count("Exchange hashpartitioning") == 2


def test_send_time_filter_reaches_the_scan(spark, small_dir, capsys):
    plan = plan_of(order_reports.daily_totals_as_of(spark, small_dir), capsys)
    assert "LessThanOrEqual(sent_at" in plan


def test_catalog_is_broadcast(spark, small_dir, capsys):
    plan = plan_of(shop_reports.catalog_price_join(spark, small_dir), capsys)
    assert "BroadcastHashJoin" in plan


def test_answerable_keys_reduce_orders_before_the_join(spark, capsys):
    orders = spark.createDataFrame([(1_790_812_805_000, "lamp", "NL", "Utrecht", "Zeist")] * 50,
                                   "ts_ms bigint, product_name string, country string, province string, city string")
    ends = [1_790_812_800_000 + 20_000 * i for i in range(5)]
    only = spark.createDataFrame([("product_window", "lamp", end) for end in ends] + [("day", "20261001", 0), ("day", "20261002", 0)],
                                 "kind string, key string, window_end_ms bigint")
    found = lookups.answerable_keys(orders, only)
    windows = {("product_window", "lamp", end) for end in ends[1:4]}
    assert {tuple(row) for row in found.collect()} == windows | {("day", "20261001", 0)}
    every = {tuple(row) for row in lookups.answerable_keys(orders).collect()}
    assert every == windows | {("day", "20261001", 0), ("region_hour", "Zeist_Utrecht_NL_2026100100", 0)}
    optimized = plan_of(found, capsys, "extended").split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "Aggregate" in optimized.split("LeftSemi")[1]
