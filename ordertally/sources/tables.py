"""Batch reads of the shop's tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordertally import schemas
from ordertally.session import cores


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the shop's tables with its explicit schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored Parquet table, without rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def rebalance_orders(log: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly over ``partitions`` tasks; contents are unchanged.

    Round-robin rather than by message id: a message redelivered many times
    would otherwise put all its copies in one task. The dedupe that follows
    combines copies inside every task before its own exchange.
    """
    return log.repartition(partitions)


def spread_if_narrow(log: DataFrame) -> DataFrame:
    """Rebalance a log scan that yields fewer splits than the session has cores.

    Parsing is the costliest per-row work; a log stored as a few large
    unsplittable files would otherwise be parsed by a few tasks. A scan of
    many files already has enough splits and is left as it is (no shuffle).
    """
    slots = cores(log.sparkSession)
    try:
        splits = log.rdd.getNumPartitions()
    except Exception:  # sessions that do not expose RDDs plan the scan themselves
        return log
    return rebalance_orders(log, slots) if splits < slots else log


def order_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order log, spread over the session's cores when under-split."""
    return spread_if_narrow(read_table(spark, folder, "order_log"))


def shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def seller_trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "seller_trades")


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_requests")
