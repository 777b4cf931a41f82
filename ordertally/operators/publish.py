"""From placed shop orders to keyed wire messages, and checks on the way.

The catalog is bounded (the shop lists at most 20,000 products), so catalog
joins broadcast it after checking its row count; the order side is never
shuffled for them, and a hot product costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.functions import keys, lines

# Largest catalog the jobs broadcast; beyond it they fall back to a shuffled join.
CATALOG_BROADCAST_ROWS = 200_000

UNKNOWN_PRODUCT = "unknown_product"
NULL_PRICE = "null_price"
BAD_ADDRESS = "bad_address"
BAD_FIELD = "bad_field"
UNENCODABLE = "unencodable"


def bounded_broadcast(small: DataFrame, max_rows: int = CATALOG_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``small`` only when its row count is within ``max_rows``.

    The count runs one cheap job; above the bound the planner picks a
    shuffled join instead.
    """
    return F.broadcast(small) if small.count() <= max_rows else small


def route_messages(messages: DataFrame, key: str, partitions: int,
                   out: str = "topic_partition") -> DataFrame:
    """Add the partition each message is routed to.

    Text keys use the integer after their last dot (see
    :func:`ordertally.functions.keys.route_by_key_suffix`); keys of any other
    type use the length of their text modulo ``partitions``.
    """
    if isinstance(messages.schema[key].dataType, T.StringType):
        route = keys.route_by_key_suffix(F.col(key), partitions)
    else:
        route = F.pmod(F.length(F.col(key).cast("string")), F.lit(partitions))
    return messages.withColumn(out, route)


def split_address(shop_orders: DataFrame) -> DataFrame:
    parts = keys.address_parts(F.col("address"))
    return shop_orders.select("order_id", "address", parts["country"].alias("country"),
                              parts["province"].alias("province"), parts["city"].alias("city"))


def price_orders(shop_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each placed order with the catalog's product name and list price.

    ``product_id`` is unique in the catalog, so no order is dropped or
    multiplied; unknown products get nulls.
    """
    catalog = bounded_broadcast(products.select("product_id", "product_name", "price"))
    return shop_orders.join(catalog, "product_id", "left")


def validate_orders(priced: DataFrame) -> DataFrame:
    """Add address parts and ``reject_reason`` (null when publishable).

    Reasons, first match wins: unknown product, null catalog price, an
    address with fewer than three comma parts, a field a wire line cannot
    carry (null, space, quote, line feed, carriage return, or empty city).
    """
    parts = keys.address_parts(F.col("address"))
    with_parts = priced.withColumns({
        "country": parts["country"], "province": parts["province"], "city": parts["city"],
        "_parts": F.when(F.col("address").isNotNull(), parts["address_parts"]),
        "_known": F.col("product_name").isNotNull(),
    })
    bad_field = (lines.unencodable(F.col("consumer"), F.col("product_name"), F.col("country"),
                                   F.col("province"), F.col("city"))
                 | (F.col("city") == ""))
    reason = (F.when(~F.col("_known"), F.lit(UNKNOWN_PRODUCT))
              .when(F.col("price").isNull(), F.lit(NULL_PRICE))
              .when(F.col("_parts").isNull() | (F.col("_parts") < 3), F.lit(BAD_ADDRESS))
              .when(bad_field, F.lit(BAD_FIELD)))
    return with_parts.withColumn("reject_reason", reason).drop("_parts", "_known")


def order_line() -> F.Column:
    """The wire line of a validated order."""
    return lines.encode_line(F.col("placed_ms"), F.col("consumer"), F.col("product_name"),
                             F.col("price"), F.col("country"), F.col("province"), F.col("city"))


def order_messages(valid: DataFrame, topic: str, partitions: int = 12) -> DataFrame:
    """Wire messages of validated orders: key = placement time in ms."""
    value = order_line()
    msg_key = F.col("placed_ms").cast("string")
    return valid.select(F.lit(topic).alias("topic"), msg_key.alias("msg_key"), value.alias("value"),
                        keys.route_by_key_suffix(msg_key, partitions).alias("topic_partition"))


def encode_orders(orders: DataFrame) -> DataFrame:
    """Wire line of each typed order, or null with ``refuse_reason``."""
    value = lines.encode_line(F.col("ts_ms"), F.col("consumer"), F.col("product_name"),
                              F.col("price"), F.col("country"), F.col("province"), F.col("city"))
    return orders.select("topic", "topic_partition", "msg_offset", value.alias("value"),
                         F.when(value.isNull(), F.lit(UNENCODABLE)).alias("refuse_reason"))


def catalog_price_mismatches(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose product name is unknown or whose price matches no catalog
    price of that name.

    The catalog is first reduced to one row per name (the set of its non-null
    prices and the smallest one), so a name listed on several products never
    multiplies an order.
    """
    by_name = products.groupBy("product_name").agg(
        F.collect_set("price").alias("_prices"), F.min("price").alias("catalog_price"),
        F.lit(True).alias("_known"))
    joined = orders.join(bounded_broadcast(by_name), "product_name", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit(UNKNOWN_PRODUCT))
              .when(~F.array_contains(F.col("_prices"), F.col("price")), F.lit("price_differs")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("topic", "topic_partition", "msg_offset", "product_name", "price",
                    "catalog_price", "reason"))
