"""Running totals: sales amount and order count per day, region-hour, minute,
seller and product.

All sums are exact: prices are DECIMAL(18,2) and their sums DECIMAL(28,2).
Each aggregate is one ``groupBy().agg()``, which Spark plans as a partial
aggregate before one hash exchange on the group key, so a hot day or city is
combined map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions import keys
from ordertally.operators.records import with_day_key, with_hour_key
from ordertally.schemas import TOTAL

REGION = ["country", "province", "city"]


def sale_amount(price: str = "price") -> F.Column:
    return F.sum(price).cast(TOTAL).alias("sale_amount")


def order_count() -> F.Column:
    return F.count(F.lit(1)).alias("order_count")


def daily_sales_and_orders(orders: DataFrame) -> DataFrame:
    """Amount and count per UTC day from one aggregate, so both measures always
    reflect the same input."""
    return with_day_key(orders).groupBy("day_key").agg(sale_amount(), order_count())


def daily_sales_amount(orders: DataFrame) -> DataFrame:
    return with_day_key(orders).groupBy("day_key").agg(sale_amount())


def daily_order_count(orders: DataFrame) -> DataFrame:
    return with_day_key(orders).groupBy("day_key").agg(order_count())


def batch_daily_subtotals(orders: DataFrame) -> DataFrame:
    """Per delivery batch (txid) and day: the partial sums later merged."""
    return with_day_key(orders).groupBy("txid", "day_key").agg(sale_amount(), order_count())


def region_hour_totals(orders: DataFrame) -> DataFrame:
    """Amount and count per (country, province, city, UTC hour).

    Grouped on the four columns, never on the joined key, which can collide;
    the key is derived afterwards.
    """
    grouped = with_hour_key(orders).groupBy(*REGION, "hour_key").agg(sale_amount(), order_count())
    return grouped.withColumn("region_hour_key", keys.region_hour_key(
        F.col("city"), F.col("province"), F.col("country"), F.col("hour_key")))


def minute_sales_amount(orders: DataFrame) -> DataFrame:
    return (orders.withColumn("minute_key", keys.minute_key(F.col("ts_ms")))
            .groupBy("minute_key").agg(sale_amount(), order_count()))


def product_daily_units(orders: DataFrame) -> DataFrame:
    return (with_day_key(orders).groupBy("day_key", "product_name")
            .agg(F.count(F.lit(1)).alias("units"), sale_amount()))


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Each trade once, however often its transaction was delivered."""
    return trades.dropDuplicates(["trade_id"])


def seller_sales_total(trades: DataFrame) -> DataFrame:
    """Exact sum of trade prices per seller (nulls skipped) and trade count."""
    return (distinct_trades(trades).groupBy("seller_id")
            .agg(F.sum("total_price").cast(TOTAL).alias("total_price"),
                 F.count(F.lit(1)).alias("trades")))


def seller_daily_sales(trades: DataFrame) -> DataFrame:
    return (distinct_trades(trades).withColumn("trade_day", keys.utc_day(F.col("traded_at")))
            .groupBy("seller_id", "trade_day")
            .agg(F.sum("total_price").cast(TOTAL).alias("total_price"),
                 F.count(F.lit(1)).alias("trades")))


def running_totals(subtotals: DataFrame, key: list[str], batch: str,
                   measures: list[str]) -> DataFrame:
    """Running totals per key after each batch that touched it.

    ``subtotals`` holds one row per (key, batch); the running sum over batches
    in ascending order is what a streaming aggregate in update mode emits after
    each batch. Partitioned by the key, so each task holds one key's history.
    """
    w = (Window.partitionBy(*key).orderBy(batch)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return subtotals.withColumns({m: F.sum(m).over(w).cast(subtotals.schema[m].dataType)
                                  for m in measures})
