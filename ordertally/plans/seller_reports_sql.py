"""Reference SQL (DuckDB dialect) stating what the seller jobs return."""

DISTINCT_TRADES = """
trades AS (SELECT * FROM seller_trades QUALIFY row_number() OVER (PARTITION BY trade_id) = 1)"""

SELLER_SALES_TOTAL = "WITH " + DISTINCT_TRADES + """
SELECT seller_id, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_price, count(*) AS trades
FROM trades GROUP BY seller_id"""

SELLER_DAILY_SALES = "WITH " + DISTINCT_TRADES + """
SELECT seller_id, strftime(traded_at AT TIME ZONE 'UTC', '%Y%m%d') AS trade_day,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS total_price, count(*) AS trades
FROM trades GROUP BY ALL"""

INGEST_SELLER_TOTALS = "WITH " + DISTINCT_TRADES + """
SELECT seller_id, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_price, max(txid) AS last_txid
FROM trades GROUP BY seller_id"""

TRANSACTIONAL_TOTALS_SINK = "WITH " + DISTINCT_TRADES + """,
sub AS (SELECT seller_id, txid AS batch_id, sum(total_price) AS v FROM trades GROUP BY ALL)
SELECT seller_id, batch_id,
       CAST(sum(v) OVER (PARTITION BY seller_id ORDER BY batch_id) AS DECIMAL(28,2)) AS value
FROM sub"""
