"""Reference SQL (DuckDB dialect) stating what the reports on buyers and paid prices return."""

from __future__ import annotations

from ordertally.plans.order_reports_sql import ORDERS, PARSED_LINES

BUYER_VISITS = f"""
WITH {ORDERS},
marked AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w >= 1800000, true) AS starts
  FROM orders WHERE price >= 0 WINDOW w AS (PARTITION BY consumer ORDER BY ts_ms)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY consumer ORDER BY ts_ms) AS visit FROM marked)
SELECT consumer, make_timestamptz(min(ts_ms) * 1000) AS visit_start, make_timestamptz(max(ts_ms) * 1000) AS visit_end,
  count(*) AS orders, count(DISTINCT product_name) AS products, CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount
FROM numbered GROUP BY consumer, visit"""

PURCHASES_AFTER_PRICE_DROP = f"""
WITH {ORDERS},
bought AS (SELECT * FROM orders WHERE price >= 0),
paid AS (SELECT consumer, product_name, ts_ms AS previous_ms, min(price) AS previous_price FROM bought GROUP BY ALL)
SELECT topic, topic_partition, msg_offset, b.consumer, b.product_name, ts_ms, price, previous_ms, previous_price
FROM bought b ASOF JOIN paid p
  ON b.consumer = p.consumer AND b.product_name = p.product_name AND b.ts_ms > p.previous_ms
WHERE price < previous_price"""

LAST_PAID_PRICE_JOIN = f"""
WITH {PARSED_LINES},
paid AS (SELECT product_name, ts_ms, min(price) AS price FROM parsed
         WHERE reject_reason IS NULL AND price >= 0 GROUP BY ALL),
placed AS (SELECT DISTINCT order_id, placed_ms, product_id FROM shop_orders)
SELECT order_id, placed_ms, c.product_name, paid.price, paid.ts_ms AS priced_ms
FROM placed LEFT JOIN products c USING (product_id)
ASOF LEFT JOIN paid ON c.product_name = paid.product_name AND placed_ms >= paid.ts_ms"""

# The exact numbers that the estimates stand for.
BUYERS_IN_PERIOD = f"""
WITH {ORDERS},
seen AS (SELECT DISTINCT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, consumer FROM orders),
periods AS (SELECT DISTINCT day - n + 1 AS first_day, day AS last_day FROM seen, (VALUES (7), (30)) v(n))
SELECT first_day, last_day, count(DISTINCT consumer)::DOUBLE AS buyers
FROM periods JOIN seen ON day BETWEEN first_day AND last_day GROUP BY ALL"""

ALERT_UNUSUAL_HOURS = f"""
WITH {ORDERS},
span AS (SELECT epoch_us(min(sent_at)) AS first_us, epoch_us(max(sent_at)) AS last_us FROM order_log),
timely AS (
  SELECT country, ts_ms // 3600000 AS hour, count(*) AS n FROM orders
  WHERE epoch_us(sent_at) < (ts_ms // 3600000 * 3600000 + 4200000) * 1000 GROUP BY ALL),
judged AS (SELECT DISTINCT country, hour + 24 * d AS hour FROM timely, range(8) r(d)),
compared AS (
  SELECT j.country, j.hour, coalesce(max(t.n) FILTER (t.hour = j.hour), 0) AS orders,
    coalesce(sum(t.n) FILTER (t.hour < j.hour), 0) / 7 AS usual_orders
  FROM judged j LEFT JOIN timely t
    ON t.country = j.country AND t.hour BETWEEN j.hour - 168 AND j.hour AND (j.hour - t.hour) % 24 = 0
  GROUP BY ALL)
SELECT country, strftime(make_timestamp(hour * 3600000000), '%Y%m%d%H') AS hour_key, orders, usual_orders,
  CASE WHEN orders > 3 * usual_orders THEN 'high' ELSE 'low' END AS alert
FROM compared, span
WHERE usual_orders > 0 AND (orders > 3 * usual_orders OR 3 * orders < usual_orders)
  AND hour * 3600000000 >= first_us + 604800000000 AND (hour * 3600000 + 4200000) * 1000 <= last_us"""

ERASE_BUYERS = f"""
WITH {ORDERS}
SELECT topic, topic_partition, msg_offset, ts_ms, nullif(consumer, 'Qimo') AS consumer, product_name, price,
  country, province, city
FROM orders"""
