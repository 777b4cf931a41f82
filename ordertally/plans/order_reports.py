"""Batch jobs over the order topic's log, each a function of (spark, folder).

``folder`` holds the shop's Parquet tables. Every job reads the whole log;
filters and column selections reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally import schemas
from ordertally.functions import keys
from ordertally.operators import records, totals, windows
from ordertally.session import work_dir
from ordertally.sources import tables

MESSAGE_ID = records.MESSAGE_ID


# Columns an order carries besides its message id.
ORDER_COLUMNS = ("txid", "sent_at", *records.ORDER_FIELDS)
AMOUNTS = ("ts_ms", "price")
REGION_AMOUNTS = ("ts_ms", "price", "country", "province", "city")


def orders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Accepted orders from the log in ``folder``, once per message.

    Only the message id and ``columns`` (default: all) are kept before the
    dedupe, so the shuffle carries just what the query reads. Copies of a
    message are identical rows, so a distinct over the id and these columns
    keeps each message once; it plans as a hash aggregate with no buffers.
    """
    parsed = records.accepted_orders(tables.order_log(spark, folder), dedupe=False)
    return parsed.select(*MESSAGE_ID, *(columns or ORDER_COLUMNS)).distinct()


def drop_empty_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log without null or empty lines; lines of white space stay."""
    return records.drop_empty_records(tables.order_log(spark, folder))


def parse_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty line with its typed fields, or null fields and a reject reason."""
    parsed = records.parse_order_records(tables.order_log(spark, folder))
    return parsed.select(*MESSAGE_ID, *records.ORDER_FIELDS, "reject_reason")


def dedupe_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw log with each topic message once (redelivered copies removed, null and
    empty lines kept) to a new folder, and return the stored log."""
    path = f"{work_dir(spark, 'dedupe_order_messages')}/order_log"
    records.dedupe_messages(tables.order_log(spark, folder)).write.parquet(path)
    return spark.read.schema(schemas.ORDER_LOG).parquet(path)


def time_bucket_keys(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Accepted lines with their event time and day, hour and minute keys in ``tz``."""
    accepted = records.accepted_orders(tables.order_log(spark, folder), dedupe=False)
    keyed = records.with_time_keys(accepted, tz)
    return keyed.select(*MESSAGE_ID, "ts_ms", "event_time", "day_key", "hour_key", "minute_key")


def region_hour_key(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines with their city_province_country_hour lookup key."""
    accepted = records.accepted_orders(tables.order_log(spark, folder), dedupe=False)
    return records.with_region_hour_key(accepted).select(*MESSAGE_ID, "region_hour_key")


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each rejected message once: message id, send time, raw value and reason.

    This is the quarantine the loading and ingest jobs write; copies of a
    message are identical, so a distinct keeps one.
    """
    rejected = records.rejected_lines(tables.order_log(spark, folder))
    return rejected.select(*MESSAGE_ID, "txid", "sent_at", "value", "reject_reason").distinct()


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable messages per UTC send day and reason ('empty' or the parse reason).

    Each message is tagged first, so the dedupe carries only the message id,
    the send day and the reason, never the raw line.
    """
    tagged = records.unusable_messages(tables.order_log(spark, folder), "sent_at")
    days = tagged.select(*MESSAGE_ID, keys.utc_day(F.col("sent_at")).alias("sent_day"), "reason")
    return (records.dedupe_messages(days).groupBy("sent_day", "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def batch_daily_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery batch and day: the partial amount and count later merged into running
    totals."""
    return totals.batch_daily_subtotals(orders(spark, folder, "txid", *AMOUNTS))


def daily_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Sales amount per UTC day."""
    return totals.daily_sales_amount(orders(spark, folder, *AMOUNTS))


def daily_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of orders per UTC day."""
    return totals.daily_order_count(orders(spark, folder, "ts_ms"))


def daily_sales_and_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Sales amount and order count per UTC day from one aggregate."""
    return totals.daily_sales_and_orders(orders(spark, folder, *AMOUNTS))


def region_hour_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Sales amount per country, province, city and UTC hour, with the joined lookup key."""
    return totals.region_hour_totals(orders(spark, folder, *REGION_AMOUNTS)).select(
        *totals.REGION, "hour_key", "region_hour_key", "sale_amount")


def region_hour_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Order count per country, province, city and UTC hour, with the joined lookup key."""
    return totals.region_hour_totals(orders(spark, folder, *REGION_AMOUNTS)).select(
        *totals.REGION, "hour_key", "region_hour_key", "order_count")


def minute_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Sales amount and order count per UTC minute."""
    return totals.minute_sales_amount(orders(spark, folder, *AMOUNTS))


def product_sales_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Units per product in every one-minute window sliding by 20 s that holds an order."""
    return windows.product_sales_sliding(orders(spark, folder, "ts_ms", "product_name"))


def top_products_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling products of every sliding window, ties broken by name."""
    return windows.top_products_per_window(windows.product_sales_sliding(orders(spark, folder, "ts_ms", "product_name")))


def product_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units and sales amount per product and UTC day."""
    return totals.product_daily_units(orders(spark, folder, "ts_ms", "product_name", "price"))


def top_products_by_day(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products of every day by units, ties broken by name."""
    ranked = windows.top_n(totals.product_daily_units(orders(spark, folder, "ts_ms", "product_name", "price")),
                           ["day_key"], n, "units", "product_name")
    return ranked.select("day_key", F.col("rank").cast("int"), "product_name", "units", "sale_amount")


def late_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: orders, and those sent at or after the next UTC midnight."""
    o = records.with_day_key(orders(spark, folder, "sent_at", *AMOUNTS))
    next_midnight_ms = (F.floor(F.col("ts_ms") / 86_400_000) + 1) * 86_400_000
    sent_ms = F.unix_millis(F.col("sent_at"))
    late = sent_ms >= next_midnight_ms
    return o.groupBy("day_key").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count(F.when(late, 1)).alias("late_count"),
        F.coalesce(F.sum(F.when(late, F.col("price"))), F.lit(0)).cast(totals.TOTAL).alias("late_amount"),
        F.max(sent_ms - F.col("ts_ms")).alias("max_delay_ms"))


def region_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """City totals per day with province, country and day subtotals.

    ``rollup`` expands each row once per level before one partial aggregate,
    so all four levels come from a single exchange.
    """
    o = records.with_day_key(orders(spark, folder, *REGION_AMOUNTS))
    rolled = (o.rollup("day_key", "country", "province", "city")
              .agg(totals.sale_amount(), totals.order_count(),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "province")
             .when(F.col("_gid") == 3, "country").when(F.col("_gid") == 7, "day"))
    return (rolled.where(F.col("_gid") != 15)
            .select("day_key", level.alias("level"), "country", "province", "city",
                    "sale_amount", "order_count"))


def hourly_daily_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's total against the sum of its region-hour totals.

    The two sides are the reports themselves, computed apart from each other, so a fault in
    either one shows as a difference.
    """
    daily = daily_sales_and_orders(spark, folder).select("day_key", F.col("sale_amount").alias("daily_amount"))
    hourly = (region_hour_sales_amount(spark, folder)
              .groupBy(F.substring("hour_key", 1, 8).alias("day_key"))
              .agg(F.sum("sale_amount").alias("hourly_amount")))
    hourly_amount = F.coalesce(F.col("hourly_amount"), F.lit(0)).cast(totals.TOTAL)
    return daily.join(hourly, "day_key", "left").select(
        "day_key", "daily_amount", hourly_amount.alias("hourly_amount"),
        (F.col("daily_amount") - hourly_amount).cast("decimal(29,2)").alias("diff"))


def partition_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, messages, keys, empty values and the hottest key per topic partition.

    Messages are first made distinct, then counted per (partition, key); the
    per-partition figures come from that small aggregate, so no distinct
    count runs over the raw log.
    """
    log = tables.order_log(spark, folder)
    part = ["topic", "topic_partition"]
    msgs = log.groupBy(*MESSAGE_ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("msg_key").alias("msg_key"),
        F.any_value(F.col("value").isNull() | (F.col("value") == "")).alias("empty"))
    per_key = msgs.groupBy(*part, "msg_key").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("empty"), 1)).alias("e"))
    per_part = per_key.groupBy(*part).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("n").cast("bigint").alias("messages"),
        F.count("msg_key").alias("keys"),
        F.sum("e").cast("bigint").alias("empty_values"),
        F.coalesce(F.max(F.when(F.col("msg_key").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("top_key_messages"))
    return per_part


def route_by_key_suffix(spark: SparkSession, folder: str, partitions: int = 12) -> DataFrame:
    """The topic partition each message key routes to (integer after the key's last dot,
    modulo ``partitions``)."""
    log = tables.order_log(spark, folder)
    return log.select(*MESSAGE_ID, "msg_key",
                      keys.route_by_key_suffix(F.col("msg_key"), partitions).alias("route"))


def daily_totals_as_of(spark: SparkSession, folder: str,
                       as_of: str = "2026-11-11T12:00:00Z") -> DataFrame:
    """Daily totals as published at ``as_of``: only messages sent by then count.

    The send-time filter is applied to the log before parsing and reaches the
    Parquet scan as a pushed filter.
    """
    cutoff = F.to_timestamp(F.lit(as_of))
    log = tables.order_log(spark, folder).where(F.col("sent_at") <= cutoff)
    accepted = records.accepted_orders(log, dedupe=False)
    return totals.daily_sales_and_orders(accepted.select(*MESSAGE_ID, *AMOUNTS).distinct())
