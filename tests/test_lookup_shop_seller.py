"""Lookup, shop, seller and stored-totals jobs against their reference SQL on
the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from ordertally.plans import (lookup_reports, lookup_reports_sql, order_reports_sql, order_table,
                              seller_reports, seller_reports_sql, shop_reports, shop_reports_sql,
                              stored_totals, stream_jobs)
from tests.oracle import assert_same

CASES = [
    (lookup_reports.split_request_keys, lookup_reports_sql.SPLIT_REQUEST_KEYS),
    (lookup_reports.state_lookup_join, lookup_reports_sql.STATE_LOOKUP_JOIN),
    (lookup_reports.lookup_daily_sales, lookup_reports_sql.LOOKUP_DAILY_SALES),
    (lookup_reports.lookup_daily_orders, lookup_reports_sql.LOOKUP_DAILY_ORDERS),
    (lookup_reports.lookup_region_hour_sales, lookup_reports_sql.LOOKUP_REGION_HOUR_SALES),
    (lookup_reports.lookup_product_window, lookup_reports_sql.LOOKUP_PRODUCT_WINDOW),
    (lookup_reports.lookup_hit_rates, lookup_reports_sql.LOOKUP_HIT_RATES),
    (shop_reports.split_address, shop_reports_sql.SPLIT_ADDRESS),
    (shop_reports.catalog_price_join, shop_reports_sql.CATALOG_PRICE_JOIN),
    (shop_reports.validate_shop_orders, shop_reports_sql.VALIDATE_SHOP_ORDERS),
    (shop_reports.produce_order_messages, shop_reports_sql.PRODUCE_ORDER_MESSAGES),
    (shop_reports.encode_order_records, shop_reports_sql.ENCODE_ORDER_RECORDS),
    (shop_reports.publish_order_messages, shop_reports_sql.PUBLISH_ORDER_MESSAGES),
    (shop_reports.catalog_price_mismatches, shop_reports_sql.CATALOG_PRICE_MISMATCHES),
    (seller_reports.seller_sales_total, seller_reports_sql.SELLER_SALES_TOTAL),
    (seller_reports.seller_daily_sales, seller_reports_sql.SELLER_DAILY_SALES),
    (stored_totals.opaque_totals_sink, order_reports_sql.OPAQUE_TOTALS_SINK),
    (stored_totals.transactional_totals_sink, seller_reports_sql.TRANSACTIONAL_TOTALS_SINK),
    (stored_totals.totals_version_history, order_reports_sql.TOTALS_VERSION_HISTORY),
    (stored_totals.compact_totals_table, order_reports_sql.COMPACT_TOTALS_TABLE),
    (order_table.load_order_table, order_reports_sql.LOAD_ORDER_TABLE),
    (stream_jobs.product_sliding_append, order_reports_sql.PRODUCT_SLIDING_APPEND),
    (stream_jobs.region_hour_totals_expiring, order_reports_sql.REGION_HOUR_TOTALS_EXPIRING),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)


def test_daily_lookups_at_medium_scale(spark, medium_dir):
    assert_same(lookup_reports.lookup_daily_sales(spark, medium_dir), medium_dir,
                lookup_reports_sql.LOOKUP_DAILY_SALES)
