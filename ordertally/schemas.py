"""Explicit schemas of the shop's tables and of the stored outputs.

Nothing is inferred: sources are read with these types so that a stream and a
table of the same data always carry the same columns.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

# Columns naming one topic message.
MESSAGE_ID = ["topic", "topic_partition", "msg_offset"]

# Raw messages of the order topic.
ORDER_LOG = T.StructType([
    T.StructField("txid", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])

# Orders as placed in the shop, before they reach the topic.
SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("placed_ms", T.LongType()),
    T.StructField("consumer", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("address", T.StringType()),
])

# The product catalog.
PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("seller_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

# Seller sales from the transactional trade topic.
SELLER_TRADES = T.StructType([
    T.StructField("txid", T.LongType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("total_price", MONEY),
    T.StructField("traded_at", T.TimestampType()),
])

# Remote lookup calls.
LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("fn", T.StringType()),
    T.StructField("args", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

TABLES = {
    "order_log": ORDER_LOG,
    "shop_orders": SHOP_ORDERS,
    "products": PRODUCTS,
    "seller_trades": SELLER_TRADES,
    "lookup_requests": LOOKUP_REQUESTS,
}

# A message on a topic as a producer writes it.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
])
