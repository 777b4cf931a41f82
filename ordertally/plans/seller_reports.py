"""Seller trade totals from the trade topic's log, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators import totals
from ordertally.sources import tables


def seller_sales_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's exact trade total and number of distinct trades."""
    return totals.seller_sales_total(tables.seller_trades(spark, folder))


def seller_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's exact trade total and distinct trades per UTC trade day."""
    return totals.seller_daily_sales(tables.seller_trades(spark, folder))
