"""Reference SQL (DuckDB dialect) stating what the buyer, basket and seller reports return."""

from __future__ import annotations

from ordertally.plans.order_reports_sql import ORDERS

SELLER_PRODUCT_SALES = f"""
WITH {ORDERS}, listed AS (SELECT DISTINCT seller_id, product_name FROM products)
SELECT seller_id, day_key, CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount, count(*) AS order_count
FROM orders JOIN listed USING (product_name) GROUP BY seller_id, day_key"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {ORDERS},
items AS (SELECT DISTINCT consumer, day_key, product_name AS p FROM orders WHERE price >= 0),
alone AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS baskets_both
  FROM items a JOIN items b ON a.consumer = b.consumer AND a.day_key = b.day_key AND a.p < b.p
  GROUP BY ALL)
SELECT product_a, product_b, baskets_both, a.n AS baskets_a, b.n AS baskets_b,
  baskets_both * (SELECT count(*) FROM (SELECT DISTINCT consumer, day_key FROM items))::DOUBLE
    / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN alone a ON a.p = product_a JOIN alone b ON b.p = product_b"""

BUYER_RETENTION = f"""
WITH {ORDERS},
active AS (SELECT DISTINCT consumer, CAST(date_trunc('week', epoch_ms(ts_ms)) AS DATE) AS week
           FROM orders WHERE price >= 0),
cohorts AS (SELECT consumer, min(week) AS cohort_week FROM active GROUP BY consumer),
sizes AS (SELECT cohort_week, count(*) AS cohort_buyers FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS buyers,
  cohort_buyers, count(*) / cohort_buyers AS retention
FROM active JOIN cohorts USING (consumer) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_buyers"""
