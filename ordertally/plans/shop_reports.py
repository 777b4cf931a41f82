"""Shop-side jobs: pricing, validating, encoding and publishing orders as
topic messages, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.operators import asof, publish, records
from ordertally.plans.order_reports import orders
from ordertally.session import work_dir
from ordertally.sources import tables, topic


def split_address(spark: SparkSession, folder: str) -> DataFrame:
    """Placed orders with their address split into country, province and city."""
    return publish.split_address(tables.shop_orders(spark, folder))


def catalog_price_join(spark: SparkSession, folder: str) -> DataFrame:
    """Placed orders with the catalog's product name and list price (nulls for unknown
    products)."""
    priced = publish.price_orders(tables.shop_orders(spark, folder), tables.products(spark, folder))
    return priced.select("order_id", "product_id", "product_name", "price")


def validated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct placed orders, priced and checked."""
    placed = tables.shop_orders(spark, folder).dropDuplicates(["order_id"])
    return publish.validate_orders(publish.price_orders(placed, tables.products(spark, folder)))


def validate_shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct placed order with the first reason it cannot be published, or null."""
    return validated_orders(spark, folder).select("order_id", "reject_reason")


def order_messages(spark: SparkSession, folder: str, topic_name: str = "orders") -> DataFrame:
    """Messages of the publishable orders (no side effects)."""
    valid = validated_orders(spark, folder).where(F.col("reject_reason").isNull())
    return publish.order_messages(valid, topic_name)


def placed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The publishable orders with the time they were placed and the line that the topic gets."""
    valid = validated_orders(spark, folder).where(F.col("reject_reason").isNull())
    return valid.select("order_id", F.timestamp_millis("placed_ms").alias("placed_at"), publish.order_line().alias("value"))


def produce_order_messages(spark: SparkSession, folder: str, topic_name: str = "orders",
                           out_dir: str | None = None) -> DataFrame:
    """Publish placed orders as keyed messages to a folder topic.

    Writes the messages to ``out_dir/topic`` and the refused orders, with
    their reason, to ``out_dir/rejects``; returns the published messages as
    read back from the topic folder.
    """
    out_dir = out_dir or work_dir(spark, "produce_order_messages")
    checked = validated_orders(spark, folder).persist()
    try:
        (checked.where(F.col("reject_reason").isNotNull()).select("order_id", "reject_reason")
         .write.mode("overwrite").parquet(f"{out_dir}/rejects"))
        messages = publish.order_messages(checked.where(F.col("reject_reason").isNull()), topic_name)
        topic.write_messages(messages, f"{out_dir}/topic")
    finally:
        checked.unpersist()
    return topic.read_messages(spark, f"{out_dir}/topic")


def encode_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's wire line, or null with reason 'unencodable' when a field cannot travel
    in one."""
    return publish.encode_orders(orders(spark, folder, *records.ORDER_FIELDS))


def publish_order_messages(spark: SparkSession, folder: str, target: str = "orders_copy",
                           out_dir: str | None = None) -> DataFrame:
    """Copy the log's messages, once each, to ``target`` keyed by send time in ms.

    Written to a folder topic and read back.
    """
    log = records.dedupe_messages(tables.order_log(spark, folder))
    messages = log.select(F.lit(target).alias("topic"),
                          F.unix_millis(F.col("sent_at")).cast("string").alias("msg_key"),
                          "value")
    out_dir = out_dir or work_dir(spark, "publish_order_messages")
    topic.write_messages(messages, f"{out_dir}/topic")
    return topic.read_messages(spark, f"{out_dir}/topic").select("topic", "msg_key", "value")


def catalog_price_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose product name is not in the catalog or whose price matches no catalog
    price of that name."""
    return publish.catalog_price_mismatches(orders(spark, folder, "product_name", "price"), tables.products(spark, folder))


def last_paid_price_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct placed order with the price last paid for a product of its name when it was
    placed, and the time of that payment. Refunds do not count; at equal times the lowest price does."""
    placed = tables.shop_orders(spark, folder).select("order_id", "placed_ms", "product_id").distinct()
    named = publish.price_orders(placed, tables.products(spark, folder)).select(
        "order_id", F.col("placed_ms").alias("ts_ms"), "product_name")
    accepted = records.accepted_orders(tables.order_log(spark, folder), dedupe=False).where("price >= 0")
    paid = accepted.groupBy("product_name", "ts_ms").agg((-F.min("price")).alias("negative"))
    return asof.attach_latest(named, paid, ["product_name"], "ts_ms", same_time=True).select(
        "order_id", F.col("ts_ms").alias("placed_ms"), "product_name",
        (-F.col("latest.negative")).cast("decimal(18,2)").alias("price"), F.col("latest.ts_ms").alias("priced_ms"))
