"""Streaming jobs run over a stored log, each a function of (spark, folder).

Each job runs its Structured Streaming query over the stored table, a bounded number of
files at a time, and returns what it published. All state, checkpoints and outputs live in a new
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally import schemas
from ordertally.functions import keys
from ordertally.operators import late_data, records, totals
from ordertally.session import cores, work_dir
from ordertally.sources import tables, topic
from ordertally.sources.tables import read_or_empty
from ordertally.streaming import alerts, jobs
from ordertally.streaming.runs import run_to_end, run_with_stops
from ordertally.streaming.service import OrderService
from ordertally.streaming.store import BatchTable


def scan_lines(log_stream: DataFrame, run: str, skip: bool = False) -> DataFrame:
    """Append the raw lines that have arrived since the last scan to ``run``, and return all
    lines there. With ``skip`` they count as read, but are left out."""
    lines = log_stream.select("value").where(F.lit(not skip))
    run_to_end(lambda trigger: (lines.writeStream.format("parquet").option("path", f"{run}/lines")
                                .option("checkpointLocation", f"{run}/checkpoint").trigger(**trigger).start()))
    return read_or_empty(log_stream.sparkSession, f"{run}/lines", lines.schema)


def order_stream_scan(spark: SparkSession, folder: str, topic_name: str = "orders",
                      start: str = "earliest") -> DataFrame:
    """Raw lines of the subscribed topic, as a stream written to a Parquet folder.

    ``start="latest"`` first marks everything already in the topic as
    consumed, so only later deliveries are read.
    """
    run = work_dir(spark, "order_stream_scan")
    log = topic.table_stream(spark, folder, "order_log").where(F.col("topic") == topic_name)
    if start == "latest":
        scan_lines(log, run, skip=True)
    return scan_lines(log, run)


def resumable_ingest(spark: SparkSession, folder: str, stops: int = 2) -> DataFrame:
    """Copy the topic into a table with a checkpoint, one file of the log at a time. The copy is
    stopped ``stops`` times on the way and goes on from its checkpoint; the file sink's own log,
    kept with the read positions, keeps the copy exact."""
    run = work_dir(spark, "resumable_ingest")
    run_with_stops(lambda trigger: (
        topic.table_stream(spark, folder, "order_log", files_per_batch=1).writeStream.format("parquet")
        .option("path", f"{run}/table").option("checkpointLocation", f"{run}/checkpoint").trigger(**trigger).start()), stops)
    return read_or_empty(spark, f"{run}/table", schemas.ORDER_LOG)


def _publish(spark: SparkSession, folder: str, run: str, publish, fail_batches=(), files_per_batch: int = 1000) -> None:
    """Run the stored log through ``publish(orders, batch_id)``.

    ``fail_batches`` names micro-batches after whose first publish the job fails, before it has
    noted the batch as done; it is then started again from its checkpoint.
    """
    pending = set(fail_batches)

    def publish_or_fail(new: DataFrame, batch_id: int) -> None:
        publish(new, batch_id)
        if batch_id in pending:
            pending.discard(batch_id)
            raise RuntimeError(f"interrupted after batch {batch_id}")

    def job(trigger: dict):
        log = topic.table_stream(spark, folder, "order_log", files_per_batch)
        if files_per_batch < cores(spark):  # too few tasks would read the batch
            log = tables.rebalance_orders(log, cores(spark))
        return jobs.start_feed(log, run, publish_or_fail, trigger)

    run_to_end(job, restarts=len(pending))


def _daily_totals(spark: SparkSession, folder: str, job: str, **options) -> BatchTable:
    run = work_dir(spark, job)
    table = BatchTable(spark, f"{run}/daily_totals", jobs.DAILY_TOTALS)
    _publish(spark, folder, run, jobs.daily_totals_publisher(table), **options)
    return table


def ingest_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales amount and order count kept by a stream over the order topic and
    published after every batch; returns the latest totals."""
    return _daily_totals(spark, folder, "ingest_daily_totals").current(["day_key"]).select("day_key", *jobs.MEASURES)


def restart_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals, read one file of the log at a time. The job fails after
    publishing each of the first two micro-batches, and goes on from its checkpoint."""
    table = _daily_totals(spark, folder, "restart_daily_totals", fail_batches=(0, 1), files_per_batch=1)
    return table.current(["day_key"]).select("day_key", *jobs.MEASURES)


def start_at_newest_message(spark: SparkSession, folder: str, first_start: dt.datetime = dt.datetime(
        2026, 11, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Daily totals of a job that is first started at ``first_start`` and skips the backlog: what
    was sent before never counts. The job is stopped on the way and misses nothing after it."""
    run = work_dir(spark, "start_at_newest_message")
    table = BatchTable(spark, f"{run}/daily_totals", jobs.DAILY_TOTALS)

    def job(trigger: dict):
        log = topic.table_stream(spark, folder, "order_log", files_per_batch=100)
        return jobs.start_feed(jobs.after_first_start(log, run, first_start), run, jobs.daily_totals_publisher(table), trigger)

    run_with_stops(job, stops=1)
    return table.current(["day_key"]).select("day_key", *jobs.MEASURES)


def totals_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """New running totals of each day after every transaction (txid) that touched it, published
    micro-batch by micro-batch."""
    return _changelog(spark, folder, "totals_changelog", ["day_key"]).select("day_key", "txid", *jobs.MEASURES)


def region_hour_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """New running amount of each region-hour after every transaction that touched it,
    published micro-batch by micro-batch."""
    return _changelog(spark, folder, "region_hour_changelog", jobs.REGION_HOUR).select(
        *jobs.REGION_HOUR, "txid", "sale_amount")


def _changelog(spark: SparkSession, folder: str, job: str, key: list[str]) -> DataFrame:
    run = work_dir(spark, job)
    table = BatchTable(spark, f"{run}/changes", jobs.changes_schema(key))
    _publish(spark, folder, run, jobs.changelog_publisher(table, key))
    return table.current([*key, "txid"])


def region_hour_cells(spark: SparkSession, folder: str, job: str = "region_hour_cells", versions: int = 1000,
                      **options) -> BatchTable:
    """Run the region-hour stream; returns the stored cells, at most ``versions`` versions each."""
    run = work_dir(spark, job)
    cells = BatchTable(spark, f"{run}/region_hour_cells", jobs.REGION_HOUR_CELLS)
    _publish(spark, folder, run, jobs.region_hour_publisher(cells, versions), **options)
    return cells


def ingest_region_hour_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Region-hour amount and order count kept by a stream and stored as opaque cells
    (value and previous value per batch); returns the newest version of each cell."""
    cells = region_hour_cells(spark, folder, "ingest_region_hour_totals")
    return cells.current(jobs.REGION_HOUR).select(
        *jobs.REGION_HOUR,
        F.concat_ws("_", "city", "province", "country", "hour_key").alias("region_hour_key"),
        "sale_amount", "order_count")


def region_hour_versions(spark: SparkSession, folder: str, versions: int = 1000) -> DataFrame:
    """The stored versions of every region-hour cell written by the region-hour
    ingest, at most ``versions`` per cell, version 1 being the newest: batch id,
    amount and count, and the values before that batch."""
    cells = region_hour_cells(spark, folder, "region_hour_versions", files_per_batch=1)
    history = cells.history(jobs.REGION_HOUR, versions)
    return history.select(*jobs.REGION_HOUR, "batch_id", F.col("version").cast("int"),
                          "sale_amount", "order_count", "prev_sale_amount", "prev_order_count")


def ingest_seller_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Seller totals from the trade topic, stored transactionally per batch id;
    the job is stopped and restarted from its checkpoint once on the way."""
    run = work_dir(spark, "ingest_seller_totals")
    table = BatchTable(spark, f"{run}/seller_totals", jobs.SELLER_TOTALS)
    run_with_stops(lambda trigger: jobs.start_seller_totals(
        topic.table_stream(spark, folder, "seller_trades", files_per_batch=100), table, run, trigger), stops=1)
    return jobs.current_seller_totals(table)


def _serve(spark: SparkSession, folder: str, run: str, serve) -> None:
    """Stream the lookup calls through ``serve`` (a foreachBatch function), each batch of
    calls against the totals published by then."""
    run_to_end(lambda trigger: (topic.table_stream(spark, folder, "lookup_requests").writeStream
                                .foreachBatch(serve).option("checkpointLocation", f"{run}/checkpoint/serve")
                                .trigger(**trigger).start()))


def serve_daily_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """saleAmtOfDay and numOrderOfDay calls, streamed and answered from the
    latest daily totals."""
    totals_table = _daily_totals(spark, folder, "serve_daily_lookups")
    run = work_dir(spark, "serve_daily_lookups")
    answers = BatchTable(spark, f"{run}/answers", jobs.DAILY_ANSWERS)
    _serve(spark, folder, run, jobs.daily_lookup_server(totals_table, answers))
    return answers.rows().drop("batch_id")


def serve_region_hour_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """saleTotalAmtOfAddrAndHour calls, streamed and answered from the latest
    region-hour cells (summed per key, misses kept as null)."""
    cells = region_hour_cells(spark, folder, "serve_region_hour_lookups")
    run = work_dir(spark, "serve_region_hour_lookups")
    answers = BatchTable(spark, f"{run}/answers", jobs.REGION_HOUR_ANSWERS)
    _serve(spark, folder, run, jobs.region_hour_lookup_server(cells, answers))
    return answers.rows().drop("batch_id")


def serve_product_minute_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding product counts kept up to date by a stream and stored, then
    unitsOfProductLastMinute calls answered from the stored counts."""
    run = work_dir(spark, "serve_product_minute_sales")
    counts = BatchTable(spark, f"{run}/sliding_counts", jobs.SLIDING_COUNTS)
    _publish(spark, folder, run, jobs.sliding_counts_publisher(counts))
    answers = BatchTable(spark, f"{run}/answers", jobs.PRODUCT_WINDOW_ANSWERS)
    _serve(spark, folder, run, jobs.product_window_lookup_server(counts, answers))
    return answers.rows().drop("batch_id")


def _orders_in_time(spark: SparkSession, folder: str, run: str, delay_s: int, files_per_batch: int) -> DataFrame:
    """Stream the stored log's orders that are not late for their transaction, each message once,
    with an event-time watermark. The files of the log hold the transactions in order."""
    sent = records.accepted_orders(tables.order_log(spark, folder), dedupe=False)
    late_data.batch_watermarks(sent, "txid", 1000 * delay_s).write.parquet(f"{run}/watermarks")
    streamed = jobs.event_time_orders(topic.table_stream(spark, folder, "order_log", files_per_batch), f"{delay_s} seconds")
    return late_data.drop_late_orders(streamed, spark.read.parquet(f"{run}/watermarks"), "txid")


def _run_expiring(spark: SparkSession, job) -> None:
    """Run a job whose state expires. Batches without new rows are wanted: the last one closes
    and removes what the newest orders have let expire."""
    with jobs.query_settings(spark, jobs.stateful_settings(spark) | {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}):
        run_to_end(job)


def product_sliding_append(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Sliding product counts, each window written once, when it has closed: one minute after its
    end in event time. Orders more than a minute late for their transaction are dropped."""
    run = work_dir(spark, "product_sliding_append")
    counts = jobs.closing_sliding_counts(_orders_in_time(spark, folder, run, 60, files_per_batch))
    _run_expiring(spark, lambda trigger: (
        counts.writeStream.format("parquet").option("path", f"{run}/windows")
        .option("checkpointLocation", f"{run}/checkpoint").trigger(**trigger).start()))
    return read_or_empty(spark, f"{run}/windows", counts.schema)


def region_hour_totals_expiring(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Region-hour totals that leave the streaming state an hour after their hour has ended.
    Orders more than an hour late for their transaction are dropped."""
    run = work_dir(spark, "region_hour_totals_expiring")
    table = BatchTable(spark, f"{run}/hours", jobs.EXPIRING_HOURS)
    hours = jobs.expiring_region_hours(_orders_in_time(spark, folder, run, 3600, files_per_batch))
    _run_expiring(spark, lambda trigger: (
        hours.writeStream.outputMode("update").foreachBatch(table.write)
        .option("checkpointLocation", f"{run}/checkpoint").trigger(**trigger).start()))
    key = [*totals.REGION, "hour_start"]
    return table.current(key).select(*key, *jobs.MEASURES)


def run_order_service(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live order job over the stored log and lookup calls until both are used up, and
    return its answers. Each call is answered with the orders sent up to its own time."""
    service = OrderService(spark, work_dir(spark, "run_order_service"))
    queries = service.start(topic.table_stream(spark, folder, "order_log"),
                            topic.table_stream(spark, folder, "lookup_requests"))
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in reversed(queries):
            query.stop()
    return service.answers.rows().drop("batch_id")


def alert_unusual_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a country sold far more or far less than usual, reported by a stream over the
    order topic ten minutes after each hour ends."""
    run = work_dir(spark, "alert_unusual_hours")
    first_sent = tables.read_table(spark, folder, "order_log").agg(F.min("sent_at")).first()[0]
    watched = alerts.unusual_hours(topic.table_stream(spark, folder, "order_log"), first_sent or dt.datetime.now())
    # Batches without new rows are wanted here: in them the last timers go off.
    settings = jobs.stateful_settings(spark) | {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
    with jobs.query_settings(spark, settings):
        run_to_end(lambda trigger: (watched.writeStream.format("parquet").option("path", f"{run}/alerts")
                                    .option("checkpointLocation", f"{run}/checkpoint").trigger(**trigger).start()))
    found = read_or_empty(spark, f"{run}/alerts", watched.schema)
    return found.select("country", keys.hour_key(F.col("hour_ms")).alias("hour_key"), "orders", "usual_orders", "alert")
