"""Order-log jobs against their reference SQL, on the odd tables and sf0.01."""

from __future__ import annotations

import pytest

from ordertally.plans import order_reports as jobs
from ordertally.plans import order_reports_sql as sql
from ordertally.plans import stream_jobs
from tests.oracle import assert_same

CASES = [
    (jobs.drop_empty_records, sql.DROP_EMPTY_RECORDS),
    (jobs.parse_order_records, sql.PARSE_ORDER_RECORDS),
    (jobs.dedupe_order_messages, sql.DEDUPE_ORDER_MESSAGES),
    (jobs.time_bucket_keys, sql.TIME_BUCKET_KEYS),
    (jobs.region_hour_key, sql.REGION_HOUR_KEY),
    (jobs.reject_reason_counts, sql.REJECT_REASON_COUNTS),
    (jobs.batch_daily_subtotals, sql.BATCH_DAILY_SUBTOTALS),
    (jobs.daily_sales_amount, sql.DAILY_SALES_AMOUNT),
    (jobs.daily_order_count, sql.DAILY_ORDER_COUNT),
    (jobs.daily_sales_and_orders, sql.DAILY_SALES_AND_ORDERS),
    (jobs.region_hour_sales_amount, sql.REGION_HOUR_SALES_AMOUNT),
    (jobs.region_hour_order_count, sql.REGION_HOUR_ORDER_COUNT),
    (jobs.minute_sales_amount, sql.MINUTE_SALES_AMOUNT),
    (stream_jobs.totals_changelog, sql.TOTALS_CHANGELOG),
    (stream_jobs.region_hour_changelog, sql.REGION_HOUR_CHANGELOG),
    (jobs.product_sales_sliding, sql.PRODUCT_SALES_SLIDING),
    (jobs.top_products_per_window, sql.TOP_PRODUCTS_PER_WINDOW),
    (jobs.product_daily_units, sql.PRODUCT_DAILY_UNITS),
    (jobs.top_products_by_day, sql.TOP_PRODUCTS_BY_DAY),
    (jobs.late_order_counts, sql.LATE_ORDER_COUNTS),
    (jobs.region_daily_rollup, sql.REGION_DAILY_ROLLUP),
    (jobs.hourly_daily_reconciliation, sql.HOURLY_DAILY_RECONCILIATION),
    (jobs.partition_load_counts, sql.PARTITION_LOAD_COUNTS),
    (jobs.route_by_key_suffix, sql.ROUTE_BY_KEY_SUFFIX),
    (jobs.daily_totals_as_of, sql.DAILY_TOTALS_AS_OF),
    (jobs.quarantine_lines, sql.QUARANTINE_LINES),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)


@pytest.mark.parametrize("job,query", CASES[5:12], ids=[c[0].__name__ for c in CASES[5:12]])
def test_medium_tables(spark, medium_dir, job, query):
    assert_same(job(spark, medium_dir), medium_dir, query)
