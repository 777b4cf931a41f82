"""Buyer, basket and seller reports against their reference SQL."""

from __future__ import annotations

import pytest

from ordertally.plans import insight_reports as jobs
from ordertally.plans import insight_reports_sql as sql
from tests.oracle import assert_same

CASES = [
    (jobs.seller_product_sales, sql.SELLER_PRODUCT_SALES),
    (jobs.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER),
    (jobs.buyer_retention, sql.BUYER_RETENTION),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_as_sql(spark, odd_dir, medium_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)
    assert_same(job(spark, medium_dir), medium_dir, query)
