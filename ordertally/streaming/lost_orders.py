"""Placed orders whose line does not show up on the order topic in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.sources.tables import read_or_empty
from ordertally.streaming.jobs import query_settings, stateful_settings
from ordertally.streaming.runs import run_to_end


def lost_orders(placed: DataFrame, sent: DataFrame, wait: str, delay: str = "1 hour") -> DataFrame:
    """Placed orders of which no message has the line by the end of ``wait``.

    ``placed`` is a stream of ``order_id``, ``placed_at`` and ``value`` (the order's line), ``sent``
    one of ``value`` and ``sent_at``. Lines carry no order number, so any message with the same
    line will do; none is sent before its order is placed. An order is reported once both streams
    have passed the end of its wait by ``delay``, the time by which their rows may be out of
    order. By then the join has forgotten the order and all messages that it could have met. A row
    with an empty value (not null, which a join leaves out unseen) only tells that time has gone on;
    such rows of ``placed`` come out as lost.
    """
    orders = placed.withWatermark("placed_at", delay)
    messages = sent.select(F.col("value").alias("arrived"), "sent_at").withWatermark("sent_at", delay)
    in_time = F.expr(f"value = arrived AND sent_at >= placed_at AND sent_at <= placed_at + INTERVAL {wait}")
    return (orders.join(messages, in_time, "left_outer").where(F.col("arrived").isNull())
            .select("order_id", "placed_at", "value"))


def report_lost_orders(placed: DataFrame, sent: DataFrame, wait: str, root: str) -> DataFrame:
    """Append the lost orders to ``root/lost`` until both streams hold nothing new, and return all
    reported so far. Called again with the same ``root``, it goes on where it stopped."""
    spark, lost = placed.sparkSession, lost_orders(placed, sent, wait)
    # Batches without new rows are wanted here: they report what has waited long enough.
    settings = stateful_settings(spark) | {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
    with query_settings(spark, settings):
        run_to_end(lambda trigger: (lost.writeStream.format("parquet").option("path", f"{root}/lost")
                                    .option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start()))
    return read_or_empty(spark, f"{root}/lost", lost.schema).where("value <> ''")
