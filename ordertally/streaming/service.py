"""The live order job: totals kept current from the topic, and lookup calls answered as of
the moment they were made.

Two streaming queries run until they are stopped, each from its own checkpoint:

* *orders*: every message is parsed once and counted once. Each micro-batch publishes the
  new totals of the days and region-hours it changed, under its batch id, and puts rejected
  lines in quarantine. The rows of one batch id are the change feed of that batch.
* *calls*: a call sees the orders sent up to its own time, whatever arrived since. Before a
  batch of calls is answered, the orders query passes the time of its last call, or catches up
  with the topic.

Everything is stored per batch id, so a batch that Spark runs again replaces its own rows.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordertally import schemas
from ordertally.operators import lookups, records, totals
from ordertally.streaming import jobs
from ordertally.streaming.runs import CONTINUOUS
from ordertally.streaming.store import BatchTable

# Orders with the moment they were sent, from which a call's answer is summed.
SENT_SALES = T.StructType([
    T.StructField("region_hour_key", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("sale_amount", schemas.TOTAL),
    T.StructField("order_count", T.LongType()),
    T.StructField("day_key", T.StringType()),
])


class OrderService:
    """The tables and queries of one live job; a new object with the same root goes on
    where the last one stopped."""

    def __init__(self, spark: SparkSession, root: str, versions: int = 1000):
        """``versions`` bounds the stored versions of each total (2 at least)."""
        self.spark, self.root, self.versions = spark, root.rstrip("/"), versions
        self.daily = BatchTable(spark, f"{self.root}/daily_totals", jobs.DAILY_TOTALS)
        self.cells = BatchTable(spark, f"{self.root}/region_hour_cells", jobs.REGION_HOUR_CELLS)
        self.sales = BatchTable(spark, f"{self.root}/sent_sales", SENT_SALES, partition_by="day_key")
        self.quarantine = BatchTable(spark, f"{self.root}/orders/quarantine", jobs.QUARANTINE)
        self.answers = BatchTable(spark, f"{self.root}/answers", jobs.DAILY_ANSWERS)
        self.newest: dt.datetime | None = None  # send time that the orders query has passed
        self.waiting = ThreadPoolExecutor(max_workers=1)

    def start(self, log_stream: DataFrame, call_stream: DataFrame, trigger: dict = CONTINUOUS,
              skip_backlog: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
        """Start both queries; they run until stopped. With ``skip_backlog``, messages sent before
        the very first start never count (:func:`~ordertally.streaming.jobs.after_first_start`)."""
        if skip_backlog:
            log_stream = jobs.after_first_start(log_stream, self.root)
        orders = jobs.start_feed(log_stream, f"{self.root}/orders", self.take_orders, trigger)

        def answer(calls: DataFrame, batch_id: int) -> None:
            self.wait_for(orders, calls.agg(F.max("requested_at")).first()[0])
            self.answer_calls(calls, batch_id)

        with jobs.query_settings(self.spark, jobs.FEW_PARTITIONS):
            calls = (call_stream.writeStream.foreachBatch(answer)
                     .option("checkpointLocation", f"{self.root}/checkpoint/calls").trigger(**trigger).start())
        return orders, calls

    def wait_for(self, orders: StreamingQuery, asked: dt.datetime | None) -> None:
        """Wait until the orders query has passed the time ``asked`` or has nothing left to read.

        On a busy topic the latter may never happen, on a quiet one the former.
        """
        idle = self.waiting.submit(orders.processAllAvailable)
        while asked and not idle.done() and (self.newest is None or self.newest <= asked):
            time.sleep(0.05)
        idle.cancel()

    def take_orders(self, orders: DataFrame, batch_id: int) -> None:
        """Publish what a batch of new orders changes.

        The orders are read twice: to store each with its send time, as hardly two share a region
        and a moment, and to sum them by region and hour. All totals come from these sums.
        """
        keyed = records.with_hour_key(records.with_region_hour_key(records.with_day_key(orders)))
        self.sales.write(keyed.select("day_key", "region_hour_key", "sent_at", F.col("price").alias("sale_amount"),
                                      F.lit(1).alias("order_count")), batch_id)
        hours = keyed.groupBy("day_key", *jobs.REGION_HOUR).agg(
            totals.sale_amount(), totals.order_count(), F.max("sent_at").alias("newest")).persist()
        try:
            days = hours.groupBy("day_key").agg(totals.sale_amount("sale_amount"), F.sum("order_count").alias("order_count"))
            self.daily.make_room(["day_key"], batch_id, self.versions)
            jobs.add_to_totals(self.daily, ["day_key"], days, batch_id, jobs.MEASURES, "day_key")
            jobs.add_to_region_hours(self.cells, hours.select(*jobs.REGION_HOUR, *jobs.MEASURES), batch_id, self.versions)
            newest = hours.agg(F.max("newest")).first()[0]
        finally:
            hours.unpersist()
        self.newest = max(filter(None, (self.newest, newest)), default=None)

    def answer_calls(self, calls: DataFrame, batch_id: int) -> None:
        """Store the answers of a batch of calls. Only the sales of the days they name are read."""
        named = lookups.split_request_keys(calls).select(
            F.when(F.col("fn") == lookups.SALE_AMOUNT_OF_REGION_HOUR, F.substring(F.right("request_key", F.lit(10)), 1, 8))
            .otherwise(F.col("request_key")).alias("day")).distinct()
        days = [row["day"] for row in named.where(F.col("day").rlike("^[0-9]{8}$")).collect()]
        sales = self.sales.rows().where(F.col("day_key").isin(days))
        kept = []

        def keep(rows: DataFrame) -> DataFrame:
            kept.append(rows.persist())
            rows.count()
            return rows

        try:
            self.answers.write(lookups.totals_as_of_calls(calls, sales, keep), batch_id)
        finally:
            for rows in kept:
                rows.unpersist()

    def changes(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The new daily and region-hour totals that a batch published."""
        return tuple(table.rows().where(F.col("batch_id") == batch_id) for table in (self.daily, self.cells))
