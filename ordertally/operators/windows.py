"""Sliding event-time windows over orders.

Windows are ``[start, start + 60 s)`` with ``start`` a multiple of 20 s since
the epoch, so each order falls in three windows. ``F.window`` expands each row
into its windows inside the JVM; the same expression drives the streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions import keys

WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "20 seconds"


def sliding_window(event_time: F.Column) -> F.Column:
    return F.window(event_time, WINDOW_LENGTH, WINDOW_SLIDE)


def product_sales_sliding(orders: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Units per (product_name, window); no rows for empty windows.

    ``only`` (columns ``product_name, window_end``) restricts the result to
    those windows: each order's windows are matched against it with a
    semi-join before anything is aggregated, so a lookup aggregates only the
    orders it asks about.
    """
    timed = orders.withColumn("event_time", keys.event_time(F.col("ts_ms")))
    if only is None:
        return (timed.groupBy("product_name", sliding_window(F.col("event_time")).alias("w"))
                .agg(F.count(F.lit(1)).alias("units"))
                .select("product_name", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "units"))
    placed = timed.select("product_name", sliding_window(F.col("event_time")).alias("w")).select(
        "product_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
    wanted = placed.join(only.select("product_name", "window_end"), ["product_name", "window_end"],
                         "left_semi")
    return (wanted.groupBy("product_name", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("units")))


def top_n(ranked_input: DataFrame, group: list[str], n: int, value: str,
          tiebreak: str) -> DataFrame:
    """Rows ranked 1..n per group by ``value`` descending, ties by ``tiebreak``
    ascending (binary order). Spark plans this as a per-partition top-n
    filter before the exchange, so only n rows per group and task are shuffled.
    """
    w = Window.partitionBy(*group).orderBy(F.desc(value), F.asc(tiebreak))
    return ranked_input.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_products_per_window(sliding_counts: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n(sliding_counts, ["window_start"], n, "units", "product_name")
    return ranked.select("window_start", F.col("rank").cast("int"), "product_name", "units")
