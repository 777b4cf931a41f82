"""Which orders come too late, when orders are delivered in batches.

While a batch is taken, the watermark is the largest event time of all earlier batches minus a
delay; an order below it is late. Spark's own watermark moves only between micro-batches, which
may hold many deliveries, so it is never ahead of this one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_watermarks(orders: DataFrame, batch: str, delay_ms: int) -> DataFrame:
    """The watermark ``watermark_ms`` in force while each ``batch`` is taken, null for the first.

    The running maximum goes over one row per batch in a single task: a table that grows with
    the time span of the log (a row per ten minutes), never with the number of orders.
    """
    per_batch = orders.groupBy(batch).agg(F.max("ts_ms").alias("_latest"))
    earlier = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(batch, (F.max("_latest").over(earlier) - F.lit(delay_ms)).alias("watermark_ms"))


def drop_late_orders(orders: DataFrame, watermarks: DataFrame, batch: str) -> DataFrame:
    """Orders, also streamed ones, that are not below the watermark of their batch."""
    return (orders.join(watermarks, batch)
            .where(F.col("watermark_ms").isNull() | (F.col("ts_ms") >= F.col("watermark_ms"))).drop("watermark_ms"))
