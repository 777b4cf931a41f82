"""Loading the raw order log into a typed orders table partitioned by day.

Outputs, under one table folder:

* ``orders/day_key=<yyyyMMdd>/``: one row per accepted message, typed, with
  its UTC time keys; queries on a day range prune to its partitions;
* ``quarantine/sent_day=<yyyyMMdd>/``: message id, raw value and reject reason of each
  rejected message;
* ``erased/``: names of buyers that were erased on request and stay so.

A rerun on a grown log adds only messages whose id is not yet in the table
(an anti-join on the message id), so reruns never duplicate an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally import schemas
from ordertally.functions import keys
from ordertally.operators import records
from ordertally.session import work_dir
from ordertally.sources import tables
from ordertally.sources.tables import read_or_empty

ORDER_TABLE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("hour_key", T.StringType()),
    T.StructField("minute_key", T.StringType()),
    T.StructField("consumer", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", schemas.MONEY),
    T.StructField("country", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("day_key", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("txid", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])

ERASED = T.StructType([T.StructField("name", T.StringType())])

COLUMNS = ["topic", "topic_partition", "msg_offset", "sent_at", "ts_ms", "event_time", "day_key",
           "hour_key", "minute_key", "consumer", "product_name", "price", "country", "province", "city"]


def read_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded orders table (empty when nothing is loaded yet)."""
    return read_or_empty(spark, f"{table_dir}/orders", ORDER_TABLE).select(*COLUMNS)


def typed_orders(spark: SparkSession, table_dir: str, *columns: str,
                 first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Orders from the loaded table, for reports that run repeatedly.

    The table is already typed and holds each message once, so a report reads
    only the columns it needs, skips parsing and dedupe, and a day range
    prunes whole ``day_key`` partitions. Pass the result to the functions in
    :mod:`ordertally.operators.totals` and friends.
    """
    orders = spark.read.schema(ORDER_TABLE).parquet(f"{table_dir}/orders")
    if first_day:
        orders = orders.where(orders["day_key"] >= first_day)
    if last_day:
        orders = orders.where(orders["day_key"] <= last_day)
    return orders.select(*records.MESSAGE_ID, *(columns or COLUMNS[3:]))


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{table_dir}/quarantine", QUARANTINE).select(*QUARANTINE.names)


def _sent_day() -> F.Column:
    return keys.utc_day(F.col("sent_at")).alias("sent_day")


def _write_days(rows: DataFrame, path: str, day: str, mode: str) -> None:
    """Write rows partitioned by day: ``append`` adds them, ``overwrite`` replaces their days.

    The rebalance hint clusters rows by day before the write, so each day gets a few files instead
    of one per task, and adaptive execution splits a day too large for one task (the sale day) and
    merges small ones.
    """
    (rows.hint("rebalance", day).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(day).parquet(path))


def load(spark: SparkSession, log: DataFrame, table_dir: str) -> None:
    """Upsert the accepted orders and rejected lines of ``log`` by message id. The names of erased
    buyers are left out."""
    ids = records.MESSAGE_ID
    accepted = records.accepted_orders(log, dedupe=False).select(
        *ids, "sent_at", *records.ORDER_FIELDS).distinct()
    new_orders = records.with_time_keys(accepted).join(
        read_orders(spark, table_dir).select(*ids), ids, "left_anti")
    names = erased_names(spark, table_dir)
    _write_days(_without_buyers(new_orders, names).select(*ORDER_TABLE.names), f"{table_dir}/orders", "day_key", "append")
    rejected = records.dedupe_messages(records.rejected_lines(log)).join(
        read_quarantine(spark, table_dir).select(*ids), ids, "left_anti")
    _write_days(_without_lines(rejected, names).select(*QUARANTINE.names, _sent_day()), f"{table_dir}/quarantine", "sent_day", "append")


def erased_names(spark: SparkSession, table_dir: str) -> list[str]:
    """The names erased so far; the list has to fit into memory."""
    return [row["name"] for row in read_or_empty(spark, f"{table_dir}/erased", ERASED).distinct().collect()]


def _without_buyers(orders: DataFrame, names: list[str]) -> DataFrame:
    return orders.withColumn("consumer", F.when(~F.col("consumer").isin(names), F.col("consumer")))


def _without_lines(rejected: DataFrame, names: list[str]) -> DataFrame:
    named = F.exists(F.lit(names).cast("array<string>"), lambda name: F.contains(F.col("value"), name))
    return rejected.withColumn("value", F.when(~named, F.col("value")))


def erase(spark: SparkSession, names: list[str], table_dir: str) -> None:
    """Remove buyers' names from the stored orders, and the rejected lines that contain one.

    Names must match exactly. Orders stay, without their buyer, so no sales figure changes. Only
    the days that hold a name are written anew; each of them is switched at once, when all are
    ready, and its old files are gone. The names are noted first, so that later loads leave them
    out, and an interrupted run can be repeated.
    """
    new = sorted(set(names) - set(erased_names(spark, table_dir)))
    if new:
        spark.createDataFrame([(name,) for name in new], ERASED).coalesce(1).write.mode("append").parquet(f"{table_dir}/erased")
    orders = read_orders(spark, table_dir)
    days = orders.where(F.col("consumer").isin(names)).select("day_key").distinct()
    _write_days(_without_buyers(orders.join(days, "day_key", "left_semi"), names).select(*ORDER_TABLE.names),
                f"{table_dir}/orders", "day_key", "overwrite")
    rejected = read_quarantine(spark, table_dir).withColumn("sent_day", _sent_day())
    cleared = _without_lines(rejected, names)
    days = cleared.join(rejected.where("value IS NOT NULL").select(*records.MESSAGE_ID), records.MESSAGE_ID).where(
        "value IS NULL").select("sent_day").distinct()
    _write_days(cleared.join(days, "sent_day", "left_semi").select(*QUARANTINE.names, "sent_day"),
                f"{table_dir}/quarantine", "sent_day", "overwrite")


def erase_buyers(spark: SparkSession, folder: str, names: tuple[str, ...] = ("Qimo",)) -> DataFrame:
    """Load the log, erase the buyers ``names`` from the stored orders and return these."""
    table_dir = work_dir(spark, "erase_buyers")
    load(spark, tables.order_log(spark, folder), table_dir)
    erase(spark, list(names), table_dir)
    return read_orders(spark, table_dir).select(*records.MESSAGE_ID, *records.ORDER_FIELDS)


def load_order_table(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Load the whole log into the orders table and return the table."""
    table_dir = table_dir or work_dir(spark, "load_order_table")
    load(spark, tables.order_log(spark, folder), table_dir)
    return read_orders(spark, table_dir)
