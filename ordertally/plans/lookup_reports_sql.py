"""Reference SQL (DuckDB dialect) stating what the lookup jobs return."""

from ordertally.plans.order_reports_sql import ORDERS

# One row per key occurrence: trailing spaces removed, split at every space,
# args of only spaces give none, the empty string gives one empty key.
REQUEST_KEYS = """
calls AS (
  SELECT request_id, fn, requested_at,
         CASE WHEN args <> '' AND rtrim(args, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(args, ' '), ' ') END AS t
  FROM lookup_requests WHERE args IS NOT NULL
),
numbered AS (SELECT *, unnest(generate_series(1, len(t))) AS i FROM calls),
request_keys AS (
  SELECT request_id, fn, requested_at, CAST(i - 1 AS INTEGER) AS pos, t[i] AS request_key
  FROM numbered
)"""

DAILY = """,
daily AS (
  SELECT day_key, CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount, count(*) AS order_count
  FROM orders GROUP BY day_key
),
region_hours AS (
  SELECT concat_ws('_', city, province, country, hour_key) AS region_hour_key,
         CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount
  FROM orders GROUP BY 1
),
sliding AS (
  SELECT product_name, (ts_ms // 20000 - i + 3) * 20000 AS end_ms, count(*) AS units
  FROM orders, range(3) r(i) GROUP BY ALL
)"""

SPLIT_REQUEST_KEYS = "WITH " + REQUEST_KEYS + """
SELECT request_id, fn, pos, request_key FROM request_keys"""

STATE_LOOKUP_JOIN = "WITH " + ORDERS + "," + REQUEST_KEYS + DAILY + """
SELECT k.request_id, k.pos, k.request_key, d.sale_amount
FROM request_keys k LEFT JOIN daily d ON d.day_key = k.request_key
WHERE k.fn = 'saleAmtOfDay'"""

LOOKUP_DAILY_SALES = "WITH " + ORDERS + "," + REQUEST_KEYS + DAILY + """
SELECT k.request_id, k.pos, k.request_key, d.sale_amount
FROM request_keys k JOIN daily d ON d.day_key = k.request_key
WHERE k.fn = 'saleAmtOfDay'"""

LOOKUP_DAILY_ORDERS = "WITH " + ORDERS + "," + REQUEST_KEYS + DAILY + """
SELECT k.request_id, k.pos, k.request_key, d.order_count
FROM request_keys k JOIN daily d ON d.day_key = k.request_key
WHERE k.fn = 'numOrderOfDay'"""

SERVE_DAILY_LOOKUPS = "WITH " + ORDERS + "," + REQUEST_KEYS + DAILY + """
SELECT k.request_id, k.pos, k.fn, k.request_key,
       CASE WHEN k.fn = 'saleAmtOfDay' THEN d.sale_amount END AS sale_amount,
       CASE WHEN k.fn = 'numOrderOfDay' THEN d.order_count END AS order_count
FROM request_keys k JOIN daily d ON d.day_key = k.request_key
WHERE k.fn IN ('saleAmtOfDay', 'numOrderOfDay')"""

LOOKUP_REGION_HOUR_SALES = "WITH " + ORDERS + "," + REQUEST_KEYS + DAILY + """
SELECT k.request_id, k.pos, k.request_key, h.sale_amount
FROM request_keys k LEFT JOIN region_hours h ON h.region_hour_key = k.request_key
WHERE k.fn = 'saleTotalAmtOfAddrAndHour'"""

PRODUCT_WINDOW_ANSWERS = """,
product_calls AS (
  SELECT *, epoch_us(requested_at) // 1000 AS as_of FROM request_keys
  WHERE fn = 'unitsOfProductLastMinute'
),
product_answers AS (
  SELECT c.request_id, c.pos, c.request_key AS product_name,
         make_timestamp(s.end_ms * 1000)::TIMESTAMPTZ AS window_end, s.units
  FROM product_calls c JOIN sliding s
    ON s.product_name = c.request_key AND s.end_ms = c.as_of - c.as_of % 20000
)"""

LOOKUP_PRODUCT_WINDOW = "WITH " + ORDERS + "," + REQUEST_KEYS + DAILY + PRODUCT_WINDOW_ANSWERS + """
SELECT request_id, pos, product_name, window_end, units FROM product_answers"""

LOOKUP_HIT_RATES = "WITH " + ORDERS + "," + REQUEST_KEYS + DAILY + PRODUCT_WINDOW_ANSWERS + """,
hits AS (
  SELECT k.request_id, k.pos FROM request_keys k JOIN daily d ON d.day_key = k.request_key
  WHERE k.fn IN ('saleAmtOfDay', 'numOrderOfDay')
  UNION ALL
  SELECT k.request_id, k.pos FROM request_keys k JOIN region_hours h
    ON h.region_hour_key = k.request_key WHERE k.fn = 'saleTotalAmtOfAddrAndHour'
  UNION ALL
  SELECT request_id, pos FROM product_answers
)
SELECT k.fn, strftime(k.requested_at AT TIME ZONE 'UTC', '%Y%m%d') AS call_day,
       count(*) AS keys, count(h.request_id) AS hits
FROM request_keys k LEFT JOIN hits h USING (request_id, pos)
GROUP BY ALL"""

SERVE_PRODUCT_MINUTE_SALES = "WITH " + ORDERS + "," + REQUEST_KEYS + DAILY + PRODUCT_WINDOW_ANSWERS + """
SELECT request_id, pos, product_name, window_end - INTERVAL 60 SECOND AS window_start, window_end, units
FROM product_answers"""

RUN_ORDER_SERVICE = "WITH " + ORDERS + "," + REQUEST_KEYS + """
SELECT k.request_id, k.pos, k.fn, k.request_key,
       CASE WHEN k.fn = 'saleAmtOfDay' THEN CAST(sum(o.price) AS DECIMAL(28,2)) END AS sale_amount,
       CASE WHEN k.fn = 'numOrderOfDay' THEN count(*) END AS order_count
FROM request_keys k JOIN orders o ON o.day_key = k.request_key AND o.sent_at <= k.requested_at
WHERE k.fn IN ('saleAmtOfDay', 'numOrderOfDay') GROUP BY k.request_id, k.pos, k.fn, k.request_key
UNION ALL
SELECT k.request_id, k.pos, k.fn, k.request_key, CAST(sum(o.price) AS DECIMAL(28,2)), NULL
FROM request_keys k LEFT JOIN orders o
  ON concat_ws('_', o.city, o.province, o.country, o.hour_key) = k.request_key AND o.sent_at <= k.requested_at
WHERE k.fn = 'saleTotalAmtOfAddrAndHour' GROUP BY k.request_id, k.pos, k.fn, k.request_key"""
