"""Estimates and forecasts over the order log, each a function of (spark, folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.operators import approx, forecast, totals
from ordertally.operators.records import with_day_key
from ordertally.plans.order_reports import orders
from ordertally.session import work_dir
from ordertally.sources import tables

# Forecasts are made per country.
FORECAST_REGION = ["country"]


def distinct_consumers_by_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per day (HyperLogLog++, 1% relative standard deviation)."""
    return approx.distinct_consumers_by_day(orders(spark, folder, "ts_ms", "consumer"))


def product_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and estimated median, 90th and 99th percentile price per product."""
    return approx.product_price_quantiles(orders(spark, folder, "product_name", "price"))


def heavy_hitter_products_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1% of a day's orders, with their units."""
    return approx.heavy_hitter_products(orders(spark, folder, "ts_ms", "product_name"))


def hourly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's hourly sales amount forecast for the day after the log ends.

    The log ends with the last message sent, whatever event times its lines claim. It is read
    once; the model is learned from the stored hourly amounts.
    """
    path = f"{work_dir(spark, 'hourly_sales_forecast')}/hourly"
    forecast.hourly_region_amounts(orders(spark, folder, "ts_ms", "sent_at", "price", *FORECAST_REGION),
                                   FORECAST_REGION).write.parquet(path)
    hourly = spark.read.parquet(path)
    end = hourly.agg(F.to_date(F.max("last_sent"))).first()[0]
    return forecast.forecast_day(hourly, FORECAST_REGION, (end or dt.date(1970, 1, 1)) + dt.timedelta(days=1))


def seller_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales amount and order count per seller and UTC day, from the order lines whose product
    name the seller lists.

    Lines do not name their seller: an order of a name that several sellers list counts in
    full for each of them. Amounts are summed per name and day before the join.
    """
    listed = tables.products(spark, folder).select("seller_id", "product_name").distinct()
    sold = totals.product_daily_units(orders(spark, folder, "ts_ms", "product_name", "price"))
    return (sold.join(listed, "product_name").groupBy("seller_id", "day_key")
            .agg(totals.sale_amount("sale_amount"), F.sum("units").alias("order_count")))


def purchases(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Orders that are no refunds (a refund has a negative price)."""
    return orders(spark, folder, "ts_ms", "price", *columns).where("price >= 0")


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that a buyer ordered on the same UTC day, and their lift: how much
    more often they share a basket than if buyers chose them independently.

    A basket holds each product once. Its pairs are made from its sorted list of products, so
    no basket is joined with itself.
    """
    items = (with_day_key(purchases(spark, folder, "consumer", "product_name"))
             .select("consumer", "day_key", "product_name").distinct())
    path = f"{work_dir(spark, 'products_bought_together')}/baskets"
    (items.groupBy("consumer", "day_key").agg(F.array_sort(F.collect_list("product_name")).alias("products"))
     .select("products").write.parquet(path))
    baskets = spark.read.parquet(path)
    alone = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    both = (baskets.where(F.size("products") > 1)
            .select("products", F.posexplode("products").alias("pos", "product_a"))
            .select("product_a", F.explode(F.slice("products", F.col("pos") + 2, F.size("products"))).alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_both")))
    of = lambda side: alone.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}"))
    return both.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "baskets_both", "baskets_a", "baskets_b",
        (F.col("baskets_both") * F.lit(baskets.count()).cast("double")
         / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the buyers who first ordered in a week ordered again in each later week.

    Weeks are UTC weeks from Monday on; refunds are no orders.
    """
    week = F.to_date(F.date_trunc("week", F.timestamp_millis("ts_ms")))
    active = purchases(spark, folder, "consumer").select("consumer", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("consumer"))
    seen = (active.withColumn("cohort_week", first)
            .withColumn("weeks_later", (F.datediff("week", "cohort_week") / 7).cast("int"))
            .groupBy("cohort_week", "weeks_later").agg(F.count("*").alias("buyers")))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_week"))
    return seen.withColumn("cohort_buyers", size).withColumn("retention", F.col("buyers") / F.col("cohort_buyers"))
