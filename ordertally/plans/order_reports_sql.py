"""Reference SQL (DuckDB dialect) stating what the order-log jobs return.

Each constant is a complete query over the tables registered as views under
their own names (``order_log`` and so on). The tests run these in DuckDB and
compare the answers with the Spark jobs.
"""

# Non-empty lines tokenised and checked exactly as the parser does:
# quotes deleted, trailing spaces removed, split at every single space.
PARSED_LINES = """
lines AS (
  SELECT txid, topic, topic_partition, msg_offset, msg_key, value, sent_at,
         string_split(rtrim(replace(value, '"', ''), ' '), ' ') AS t
  FROM order_log
  WHERE value IS NOT NULL AND value <> ''
),
checked AS (
  SELECT *,
    CASE
      WHEN len(t) < 7 THEN 'too_few_fields'
      WHEN NOT (regexp_full_match(t[1], '[+-]?[0-9]+')
                AND coalesce(TRY_CAST(t[1] AS HUGEINT) BETWEEN 0 AND 253402300799999, false))
        THEN 'bad_timestamp'
      WHEN NOT (regexp_full_match(t[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                AND TRY_CAST(t[4] AS DECIMAL(18,2)) IS NOT NULL)
        THEN 'bad_price'
    END AS reject_reason
  FROM lines
),
parsed AS (
  SELECT txid, topic, topic_partition, msg_offset, msg_key, sent_at, reject_reason,
    CASE WHEN reject_reason IS NULL THEN CAST(t[1] AS BIGINT) END AS ts_ms,
    CASE WHEN reject_reason IS NULL THEN t[2] END AS consumer,
    CASE WHEN reject_reason IS NULL THEN t[3] END AS product_name,
    CASE WHEN reject_reason IS NULL THEN CAST(t[4] AS DECIMAL(18,2)) END AS price,
    CASE WHEN reject_reason IS NULL THEN t[5] END AS country,
    CASE WHEN reject_reason IS NULL THEN t[6] END AS province,
    CASE WHEN reject_reason IS NULL THEN t[7] END AS city
  FROM checked
)"""

# Accepted orders once per message, with UTC time keys.
ORDERS = PARSED_LINES + """,
orders AS (
  SELECT *,
    strftime(make_timestamp(ts_ms * 1000), '%Y%m%d') AS day_key,
    strftime(make_timestamp(ts_ms * 1000), '%Y%m%d%H') AS hour_key,
    strftime(make_timestamp(ts_ms * 1000), '%Y%m%d%H%M') AS minute_key
  FROM parsed
  WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY topic, topic_partition, msg_offset) = 1
)"""

PARSE_ORDER_RECORDS = "WITH " + PARSED_LINES + """
SELECT topic, topic_partition, msg_offset, ts_ms, consumer, product_name, price,
       country, province, city, reject_reason
FROM parsed"""

DROP_EMPTY_RECORDS = """
SELECT txid, topic, topic_partition, msg_offset, msg_key, value, sent_at
FROM order_log WHERE value IS NOT NULL AND value <> ''"""

DEDUPE_ORDER_MESSAGES = """
SELECT txid, topic, topic_partition, msg_offset, msg_key, value, sent_at
FROM order_log
QUALIFY row_number() OVER (PARTITION BY topic, topic_partition, msg_offset) = 1"""

TIME_BUCKET_KEYS = "WITH " + PARSED_LINES + """
SELECT topic, topic_partition, msg_offset, ts_ms, make_timestamp(ts_ms * 1000)::TIMESTAMPTZ AS event_time,
       strftime(make_timestamp(ts_ms * 1000), '%Y%m%d') AS day_key,
       strftime(make_timestamp(ts_ms * 1000), '%Y%m%d%H') AS hour_key,
       strftime(make_timestamp(ts_ms * 1000), '%Y%m%d%H%M') AS minute_key
FROM parsed WHERE reject_reason IS NULL"""

REGION_HOUR_KEY = "WITH " + PARSED_LINES + """
SELECT topic, topic_partition, msg_offset,
       concat_ws('_', city, province, country, strftime(make_timestamp(ts_ms * 1000), '%Y%m%d%H'))
         AS region_hour_key
FROM parsed WHERE reject_reason IS NULL"""

REJECT_REASON_COUNTS = "WITH " + PARSED_LINES + """,
msgs AS (
  SELECT topic, topic_partition, msg_offset, any_value(value) AS value, any_value(sent_at) AS sent_at
  FROM order_log GROUP BY ALL
),
reasons AS (
  SELECT m.sent_at,
         CASE WHEN m.value IS NULL OR m.value = '' THEN 'empty' ELSE p.reject_reason END AS reason
  FROM msgs m LEFT JOIN (SELECT DISTINCT topic, topic_partition, msg_offset, reject_reason FROM parsed) p
    USING (topic, topic_partition, msg_offset)
)
SELECT strftime(sent_at AT TIME ZONE 'UTC', '%Y%m%d') AS sent_day, reason, count(*) AS messages
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL"""

BATCH_DAILY_SUBTOTALS = "WITH " + ORDERS + """
SELECT txid, day_key, CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount, count(*) AS order_count
FROM orders GROUP BY ALL"""

DAILY_SALES_AMOUNT = "WITH " + ORDERS + """
SELECT day_key, CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount FROM orders GROUP BY ALL"""

DAILY_ORDER_COUNT = "WITH " + ORDERS + """
SELECT day_key, count(*) AS order_count FROM orders GROUP BY ALL"""

DAILY_SALES_AND_ORDERS = "WITH " + ORDERS + """
SELECT day_key, CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount, count(*) AS order_count
FROM orders GROUP BY ALL"""

# Totals of a job that first starts on 1 November 2026 and skips what was sent before.
START_AT_NEWEST_MESSAGE = "WITH " + ORDERS + """
SELECT day_key, CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount, count(*) AS order_count
FROM orders WHERE sent_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' GROUP BY ALL"""

REGION_HOUR_SALES_AMOUNT = "WITH " + ORDERS + """
SELECT country, province, city, hour_key,
       concat_ws('_', city, province, country, hour_key) AS region_hour_key,
       CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount
FROM orders GROUP BY ALL"""

REGION_HOUR_ORDER_COUNT = "WITH " + ORDERS + """
SELECT country, province, city, hour_key,
       concat_ws('_', city, province, country, hour_key) AS region_hour_key,
       count(*) AS order_count
FROM orders GROUP BY ALL"""

MINUTE_SALES_AMOUNT = "WITH " + ORDERS + """
SELECT minute_key, CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount, count(*) AS order_count
FROM orders GROUP BY ALL"""

TOTALS_CHANGELOG = "WITH " + ORDERS + """,
sub AS (SELECT day_key, txid, sum(price) AS a, count(*) AS n FROM orders GROUP BY ALL)
SELECT day_key, txid,
       CAST(sum(a) OVER (PARTITION BY day_key ORDER BY txid) AS DECIMAL(28,2)) AS sale_amount,
       CAST(sum(n) OVER (PARTITION BY day_key ORDER BY txid) AS BIGINT) AS order_count
FROM sub"""

REGION_HOUR_CHANGELOG = "WITH " + ORDERS + """,
sub AS (SELECT country, province, city, hour_key, txid, sum(price) AS a FROM orders GROUP BY ALL)
SELECT country, province, city, hour_key, txid,
       CAST(sum(a) OVER (PARTITION BY country, province, city, hour_key ORDER BY txid)
            AS DECIMAL(28,2)) AS sale_amount
FROM sub"""

# Each order in its three windows [start, start + 60 s), start = multiple of 20 s.
PRODUCT_SALES_SLIDING = "WITH " + ORDERS + """,
w AS (
  SELECT product_name, (ts_ms // 20000 - i) * 20000 AS start_ms
  FROM orders, range(3) r(i)
)
SELECT product_name, make_timestamp(start_ms * 1000)::TIMESTAMPTZ AS window_start,
       make_timestamp((start_ms + 60000) * 1000)::TIMESTAMPTZ AS window_end, count(*) AS units
FROM w GROUP BY ALL"""

TOP_PRODUCTS_PER_WINDOW = "WITH " + ORDERS + """,
w AS (SELECT product_name, (ts_ms // 20000 - i) * 20000 AS start_ms FROM orders, range(3) r(i)),
u AS (SELECT product_name, start_ms, count(*) AS units FROM w GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY start_ms ORDER BY units DESC,
                               encode(product_name)) AS rank
  FROM u
)
SELECT make_timestamp(start_ms * 1000)::TIMESTAMPTZ AS window_start, CAST(rank AS INTEGER) AS rank,
       product_name, units
FROM r WHERE rank <= 3"""

PRODUCT_DAILY_UNITS = "WITH " + ORDERS + """
SELECT day_key, product_name, count(*) AS units, CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount
FROM orders GROUP BY ALL"""

TOP_PRODUCTS_BY_DAY = "WITH " + ORDERS + """,
u AS (SELECT day_key, product_name, count(*) AS units, sum(price) AS a FROM orders GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day_key ORDER BY units DESC,
                               encode(product_name)) AS rank
  FROM u
)
SELECT day_key, CAST(rank AS INTEGER) AS rank, product_name, units,
       CAST(a AS DECIMAL(28,2)) AS sale_amount
FROM r WHERE rank <= 10"""

LATE_ORDER_COUNTS = "WITH " + ORDERS + """,
o AS (
  SELECT *, epoch_us(sent_at) // 1000 AS sent_ms, (ts_ms // 86400000 + 1) * 86400000 AS next_midnight
  FROM orders
)
SELECT day_key, count(*) AS order_count,
       count(*) FILTER (WHERE sent_ms >= next_midnight) AS late_count,
       CAST(coalesce(sum(price) FILTER (WHERE sent_ms >= next_midnight), 0) AS DECIMAL(28,2))
         AS late_amount,
       max(sent_ms - ts_ms) AS max_delay_ms
FROM o GROUP BY ALL"""

REGION_DAILY_ROLLUP = "WITH " + ORDERS + """
SELECT day_key, 'city' AS level, country, province, city,
       CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount, count(*) AS order_count
FROM orders GROUP BY day_key, country, province, city
UNION ALL
SELECT day_key, 'province', country, province, NULL, CAST(sum(price) AS DECIMAL(28,2)), count(*)
FROM orders GROUP BY day_key, country, province
UNION ALL
SELECT day_key, 'country', country, NULL, NULL, CAST(sum(price) AS DECIMAL(28,2)), count(*)
FROM orders GROUP BY day_key, country
UNION ALL
SELECT day_key, 'day', NULL, NULL, NULL, CAST(sum(price) AS DECIMAL(28,2)), count(*)
FROM orders GROUP BY day_key"""

HOURLY_DAILY_RECONCILIATION = "WITH " + ORDERS + """,
d AS (SELECT day_key, sum(price) AS daily_amount FROM orders GROUP BY ALL),
h AS (SELECT country, province, city, hour_key, sum(price) AS a FROM orders GROUP BY ALL)
SELECT d.day_key, CAST(d.daily_amount AS DECIMAL(28,2)) AS daily_amount,
       CAST(coalesce((SELECT sum(a) FROM h WHERE starts_with(h.hour_key, d.day_key)), 0)
            AS DECIMAL(28,2)) AS hourly_amount,
       CAST(d.daily_amount - coalesce((SELECT sum(a) FROM h WHERE starts_with(h.hour_key, d.day_key)), 0)
            AS DECIMAL(29,2)) AS diff
FROM d"""

PARTITION_LOAD_COUNTS = """
WITH msgs AS (
  SELECT topic, topic_partition, msg_offset, count(*) AS copies, any_value(msg_key) AS msg_key,
         any_value(value IS NULL OR value = '') AS empty
  FROM order_log GROUP BY topic, topic_partition, msg_offset
),
per_key AS (
  SELECT topic, topic_partition, msg_key, count(*) AS n FROM msgs
  WHERE msg_key IS NOT NULL GROUP BY ALL
)
SELECT m.topic, m.topic_partition, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS messages,
       count(DISTINCT msg_key) AS keys, count(*) FILTER (WHERE empty) AS empty_values,
       coalesce((SELECT max(n) FROM per_key k
                 WHERE k.topic = m.topic AND k.topic_partition = m.topic_partition), 0)
         AS top_key_messages
FROM msgs m GROUP BY m.topic, m.topic_partition"""

ROUTE_BY_KEY_SUFFIX = """
SELECT topic, topic_partition, msg_offset, msg_key,
  CASE
    WHEN msg_key IS NULL THEN NULL
    WHEN strpos(substr(msg_key, 2), '.') = 0 THEN 0
    WHEN regexp_full_match(regexp_extract(msg_key, '[^.]*$'), '[+-]?[0-9]+')
         AND TRY_CAST(regexp_extract(msg_key, '[^.]*$') AS INTEGER) >= 0
      THEN CAST(regexp_extract(msg_key, '[^.]*$') AS INTEGER) % 12
  END AS route
FROM order_log"""

DAILY_TOTALS_AS_OF = "WITH " + ORDERS.replace(
    "FROM order_log\n  WHERE value IS NOT NULL",
    "FROM order_log\n  WHERE sent_at <= TIMESTAMPTZ '2026-11-11 12:00:00+00' AND value IS NOT NULL") + """
SELECT day_key, CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount, count(*) AS order_count
FROM orders GROUP BY ALL"""

OPAQUE_TOTALS_SINK = "WITH " + ORDERS + """,
sub AS (SELECT day_key, txid AS batch_id, sum(price) AS a FROM orders GROUP BY ALL)
SELECT day_key, batch_id,
       CAST(sum(a) OVER (PARTITION BY day_key ORDER BY batch_id) AS DECIMAL(28,2)) AS value,
       CAST(sum(a) OVER (PARTITION BY day_key ORDER BY batch_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DECIMAL(28,2)) AS prev_value
FROM sub"""

TOTALS_VERSION_HISTORY = "WITH cells AS (" + OPAQUE_TOTALS_SINK + """)
SELECT day_key, batch_id,
       CAST(row_number() OVER (PARTITION BY day_key ORDER BY batch_id DESC) AS INTEGER) AS version,
       value, prev_value
FROM cells
QUALIFY version <= 1000"""

COMPACT_TOTALS_TABLE = "WITH cells AS (" + OPAQUE_TOTALS_SINK + """)
SELECT day_key, batch_id, value FROM cells
QUALIFY row_number() OVER (PARTITION BY day_key ORDER BY batch_id DESC) = 1"""

LOAD_ORDER_TABLE = "WITH " + ORDERS + """
SELECT topic, topic_partition, msg_offset, sent_at, ts_ms,
       make_timestamp(ts_ms * 1000)::TIMESTAMPTZ AS event_time, day_key, hour_key, minute_key,
       consumer, product_name, price, country, province, city
FROM orders"""

# Orders kept by a watermark of the given delay, one transaction per batch.
KEPT_AFTER_WATERMARK = """,
marks AS (
  SELECT txid, max(max_ts) OVER (ORDER BY txid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - {delay_ms} AS wm
  FROM (SELECT txid, max(ts_ms) AS max_ts FROM orders GROUP BY txid)
),
kept AS (SELECT o.* FROM orders o JOIN marks m USING (txid) WHERE m.wm IS NULL OR o.ts_ms >= m.wm)"""

PRODUCT_SLIDING_APPEND = "WITH " + ORDERS + KEPT_AFTER_WATERMARK.format(delay_ms=60000) + """,
w AS (SELECT product_name, (ts_ms // 20000 - i) * 20000 AS start_ms FROM kept, range(3) r(i))
SELECT product_name, make_timestamp(start_ms * 1000)::TIMESTAMPTZ AS window_start,
       make_timestamp((start_ms + 60000) * 1000)::TIMESTAMPTZ AS window_end, count(*) AS units
FROM w
WHERE start_ms + 60000 <= (SELECT max(ts_ms) FROM orders) - 60000
GROUP BY ALL"""

REGION_HOUR_TOTALS_EXPIRING = "WITH " + ORDERS + KEPT_AFTER_WATERMARK.format(delay_ms=3600000) + """
SELECT country, province, city,
       make_timestamp((ts_ms - ts_ms % 3600000) * 1000)::TIMESTAMPTZ AS hour_start,
       CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount, count(*) AS order_count
FROM kept GROUP BY ALL"""

REGION_HOUR_TOTALS = "WITH " + ORDERS + """
SELECT country, province, city, hour_key,
       concat_ws('_', city, province, country, hour_key) AS region_hour_key,
       CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount, count(*) AS order_count
FROM orders GROUP BY ALL"""

ORDER_STREAM_SCAN = "SELECT value FROM order_log WHERE topic = 'orders'"

RESUMABLE_INGEST = """
SELECT txid, topic, topic_partition, msg_offset, msg_key, value, sent_at
FROM order_log WHERE topic = 'orders'"""

QUARANTINE_LINES = "WITH " + PARSED_LINES + """
SELECT DISTINCT c.topic, c.topic_partition, c.msg_offset, c.txid, c.sent_at, c.value, c.reject_reason
FROM checked c WHERE c.reject_reason IS NOT NULL"""

REPAIR_DAILY_TOTALS = "WITH " + ORDERS + """,
glued AS (
  SELECT topic, topic_partition, msg_offset, string_split(value, '"') AS p
  FROM order_log
  WHERE regexp_full_match(value, '"[^" ]+""[^" ]+"( "[^" ]+"){4}')
  QUALIFY row_number() OVER (PARTITION BY topic, topic_partition, msg_offset) = 1
),
both_kinds AS (
  SELECT day_key, price, false AS recovered FROM orders
  UNION ALL
  SELECT strftime(make_timestamp(CAST(p[2] AS BIGINT) * 1000), '%Y%m%d'), CAST(p[6] AS DECIMAL(18,2)), true
  FROM glued
  WHERE regexp_full_match(p[2], '[+-]?[0-9]+')
    AND coalesce(TRY_CAST(p[2] AS HUGEINT) BETWEEN 0 AND 253402300799999, false)
    AND regexp_full_match(p[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST(p[6] AS DECIMAL(18,2)) IS NOT NULL
)
SELECT day_key, CAST(sum(price) AS DECIMAL(28,2)) AS sale_amount, count(*) AS order_count,
       CAST(coalesce(sum(price) FILTER (recovered), 0) AS DECIMAL(28,2)) AS recovered_amount,
       count(*) FILTER (recovered) AS recovered_count
FROM both_kinds GROUP BY day_key"""
