"""Stored running totals: opaque and transactional cells, their version
history and compaction, each a function of (spark, folder).

Batches are the delivery transactions (txid) in ascending order. The cells of
every batch are computed in one pass with window functions over per-batch
subtotals (one row per key and batch, never per order) and written to a
:class:`~ordertally.streaming.store.BatchTable` in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally import schemas
from ordertally.operators import totals
from ordertally.plans.order_reports import orders
from ordertally.session import work_dir
from ordertally.sources import tables
from ordertally.streaming.store import BatchTable, replace_table

OPAQUE_DAILY = T.StructType([
    T.StructField("day_key", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("value", schemas.TOTAL),
    T.StructField("prev_value", schemas.TOTAL),
])

SELLER_CELLS = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("value", schemas.TOTAL),
])

# A batch is ten minutes of the log and has few rows: one folder holds those of a day.
BATCHES_PER_FOLDER = 144


def opaque_daily_cells(o: DataFrame) -> DataFrame:
    """(day_key, batch_id, value, prev_value): the running amount after each
    batch that touched the day, and the one before it."""
    sub = totals.batch_daily_subtotals(o).select("day_key", F.col("txid").alias("batch_id"), "sale_amount")
    run = totals.running_totals(sub, ["day_key"], "batch_id", ["sale_amount"])
    prev = F.lag("sale_amount").over(Window.partitionBy("day_key").orderBy("batch_id"))
    return run.select("day_key", "batch_id", F.col("sale_amount").alias("value"),
                      prev.alias("prev_value"))


def seller_cells(trades: DataFrame) -> DataFrame:
    """(seller_id, batch_id, value): each seller's running trade total after
    every batch holding one of its trades; nulls skipped, null while all null."""
    sub = (totals.distinct_trades(trades).groupBy("seller_id", F.col("txid").alias("batch_id"))
           .agg(F.sum("total_price").cast(schemas.TOTAL).alias("value")))
    return totals.running_totals(sub, ["seller_id"], "batch_id", ["value"])


def _opaque_table(spark: SparkSession, folder: str, job: str) -> BatchTable:
    table = BatchTable(spark, f"{work_dir(spark, job)}/daily_cells", OPAQUE_DAILY,
                       batches_per_folder=BATCHES_PER_FOLDER)
    table.write_many(opaque_daily_cells(orders(spark, folder, "txid", "ts_ms", "price")))
    return table


def opaque_totals_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's running sales amount after every batch that touched it, stored as value
    and previous value; a rewritten batch replaces its rows."""
    return _opaque_table(spark, folder, "opaque_totals_sink").rows()


def transactional_totals_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's running trade total after every batch holding one of its trades; a
    batch id already committed is skipped."""
    table = BatchTable(spark, f"{work_dir(spark, 'transactional_totals_sink')}/seller_cells",
                       SELLER_CELLS, batches_per_folder=BATCHES_PER_FOLDER)
    table.write_many(seller_cells(tables.seller_trades(spark, folder)), transactional=True)
    return table.rows()


def totals_version_history(spark: SparkSession, folder: str, versions: int = 1000) -> DataFrame:
    """The newest ``versions`` stored versions of each daily total, version 1 being the
    newest."""
    table = _opaque_table(spark, folder, "totals_version_history")
    return table.history(["day_key"], versions).select(
        "day_key", "batch_id", F.col("version").cast("int"), "value", "prev_value")


def compact_totals_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the stored history into one row per day and replace the compacted
    table as a whole; readers see either the old or the new table."""
    table = _opaque_table(spark, folder, "compact_totals_table")
    return replace_table(table.current(["day_key"]).select("day_key", "batch_id", "value"), f"{table.root}-compacted")
