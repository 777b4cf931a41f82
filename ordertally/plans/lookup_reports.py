"""Lookup calls of the ``lookup_requests`` table answered from totals that
Spark derives from the order log, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions import keys
from ordertally.operators import lookups, records, totals, windows
from ordertally.plans.order_reports import AMOUNTS, REGION_AMOUNTS, orders
from ordertally.sources import tables


def split_request_keys(spark: SparkSession, folder: str) -> DataFrame:
    """One row per key occurrence of every lookup call, with its 0-based position."""
    key_rows = lookups.split_request_keys(tables.lookup_requests(spark, folder))
    return key_rows.select("request_id", "fn", F.col("pos").cast("int"), "request_key")


def state_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """saleAmtOfDay keys with the day's current amount, null for unknown days."""
    requests = lookups.calls_of(tables.lookup_requests(spark, folder), lookups.SALE_AMOUNT_OF_DAY)
    key_rows = lookups.split_request_keys(requests)
    daily = totals.daily_sales_amount(orders(spark, folder, *AMOUNTS))
    return lookups.state_lookup_join(key_rows, daily).withColumn("pos", F.col("pos").cast("int"))


def lookup_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """saleAmtOfDay calls answered per key occurrence; unknown days give no row."""
    daily = totals.daily_sales_amount(orders(spark, folder, *AMOUNTS))
    answer = lookups.lookup_daily_sales(tables.lookup_requests(spark, folder), daily)
    return answer.withColumn("pos", F.col("pos").cast("int"))


def lookup_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """numOrderOfDay calls answered per key occurrence; unknown days give no row."""
    daily = totals.daily_order_count(orders(spark, folder, *AMOUNTS))
    answer = lookups.lookup_daily_orders(tables.lookup_requests(spark, folder), daily)
    return answer.withColumn("pos", F.col("pos").cast("int"))


def lookup_region_hour_sales(spark: SparkSession, folder: str,
                             drop_missing: bool = False) -> DataFrame:
    """Amounts of the requested region-hour keys; only orders of requested keys
    are aggregated."""
    requests = tables.lookup_requests(spark, folder)
    amounts = lookups.region_hour_key_amounts(orders(spark, folder, *REGION_AMOUNTS),
                                              only=lookups.requested_region_hours(requests))
    answer = lookups.lookup_region_hour_keys(requests, amounts, drop_missing)
    return answer.withColumn("pos", F.col("pos").cast("int"))


def lookup_product_window(spark: SparkSession, folder: str) -> DataFrame:
    """Units of the requested products in the requested windows; only those
    (product, window) pairs are counted."""
    requests = tables.lookup_requests(spark, folder)
    sliding = windows.product_sales_sliding(orders(spark, folder, "ts_ms", "product_name"),
                                            only=lookups.requested_product_windows(requests))
    answer = lookups.lookup_product_window(requests, sliding)
    return answer.select("request_id", F.col("pos").cast("int"), "product_name", "window_end", "units")


def lookup_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per function and UTC call day: key occurrences and how many were answered.

    A key is answered when the totals hold a row for it, which depends only
    on which keys occur, not on how often. So one pass over the orders (no
    dedupe needed) reduces them to what they can answer, and one join tags
    each requested key as a hit.
    """
    requests = tables.lookup_requests(spark, folder)
    o = records.accepted_orders(tables.order_log(spark, folder), dedupe=False)
    key_rows = lookups.split_request_keys(requests)
    probes = key_rows.select(
        "fn", keys.utc_day(F.col("requested_at")).alias("call_day"),
        lookups.key_kind(F.col("fn")).alias("kind"), F.col("request_key").alias("key"),
        lookups.probe_window_end_ms(F.col("fn"), F.col("requested_at")).alias("window_end_ms"))
    wanted = probes.select("kind", "key", "window_end_ms").distinct()
    answerable = lookups.answerable_keys(o, only=wanted).withColumn("_hit", F.lit(1))
    joined = probes.join(answerable, ["kind", "key", "window_end_ms"], "left")
    return joined.groupBy("fn", "call_day").agg(
        F.count(F.lit(1)).alias("keys"), F.count("_hit").alias("hits"))
