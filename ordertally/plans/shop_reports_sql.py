"""Reference SQL (DuckDB dialect) stating what the shop-side jobs return."""

from ordertally.plans.order_reports_sql import ORDERS

SPLIT_ADDRESS = """
SELECT order_id, address,
       string_split(address, ',')[1] AS country,
       string_split(address, ',')[2] AS province,
       string_split(address, ',')[3] AS city
FROM shop_orders"""

CATALOG_PRICE_JOIN = """
SELECT o.order_id, o.product_id, p.product_name, p.price
FROM shop_orders o LEFT JOIN products p USING (product_id)"""

# Distinct orders, priced, with address parts and the first failing check.
CHECKED_ORDERS = """
checked AS (
  SELECT o.order_id, o.placed_ms, o.consumer, p.product_name, p.price, o.address,
         string_split(o.address, ',') AS parts,
         string_split(o.address, ',')[1] AS country,
         string_split(o.address, ',')[2] AS province,
         string_split(o.address, ',')[3] AS city,
         p.product_id IS NOT NULL AS known
  FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 1) o
  LEFT JOIN products p USING (product_id)
),
validated AS (
  SELECT *,
    CASE
      WHEN NOT known THEN 'unknown_product'
      WHEN price IS NULL THEN 'null_price'
      WHEN address IS NULL OR len(parts) < 3 THEN 'bad_address'
      WHEN consumer IS NULL OR product_name IS NULL OR country IS NULL OR province IS NULL
           OR city IS NULL OR city = ''
           OR regexp_matches(consumer || product_name || country || province || city, '[ "\\n\\r]')
        THEN 'bad_field'
    END AS reject_reason
  FROM checked
)"""

VALIDATE_SHOP_ORDERS = "WITH " + CHECKED_ORDERS + """
SELECT order_id, reject_reason FROM validated"""

PRODUCE_ORDER_MESSAGES = "WITH " + CHECKED_ORDERS + """
SELECT 'orders' AS topic, CAST(placed_ms AS VARCHAR) AS msg_key,
       '"' || concat_ws('" "', CAST(placed_ms AS VARCHAR), consumer, product_name,
                        CAST(price AS VARCHAR), country, province, city) || '"' AS value,
       0 AS topic_partition
FROM validated WHERE reject_reason IS NULL"""

ENCODE_ORDER_RECORDS = "WITH " + ORDERS + """
SELECT topic, topic_partition, msg_offset,
       CASE WHEN city = '' OR regexp_matches(consumer || product_name || country || province || city,
                                             '[ "\\n\\r]') THEN NULL
            ELSE '"' || concat_ws('" "', CAST(ts_ms AS VARCHAR), consumer, product_name,
                                  CAST(price AS VARCHAR), country, province, city) || '"' END AS value,
       CASE WHEN city = '' OR regexp_matches(consumer || product_name || country || province || city,
                                             '[ "\\n\\r]') THEN 'unencodable' END AS refuse_reason
FROM orders"""

PUBLISH_ORDER_MESSAGES = """
SELECT 'orders_copy' AS topic, CAST(epoch_us(sent_at) // 1000 AS VARCHAR) AS msg_key, value
FROM order_log
QUALIFY row_number() OVER (PARTITION BY topic, topic_partition, msg_offset) = 1"""

CATALOG_PRICE_MISMATCHES = "WITH " + ORDERS + """,
names AS (
  SELECT product_name, min(price) AS catalog_price, list(price) FILTER (WHERE price IS NOT NULL) AS prices
  FROM products GROUP BY product_name
)
SELECT o.topic, o.topic_partition, o.msg_offset, o.product_name, o.price, n.catalog_price,
       CASE WHEN n.product_name IS NULL THEN 'unknown_product' ELSE 'price_differs' END AS reason
FROM orders o LEFT JOIN names n USING (product_name)
WHERE n.product_name IS NULL OR NOT coalesce(list_contains(n.prices, o.price), false)"""
