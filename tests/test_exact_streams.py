"""Streams count every message once, however late it comes, and redone batches change nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordertally import schemas
from ordertally.plans import insight_reports, stream_jobs
from ordertally.session import work_dir
from ordertally.sources import topic
from ordertally.streaming import jobs
from ordertally.streaming.runs import AVAILABLE_NOW
from ordertally.streaming.store import BatchTable
from tests.made_up import HOUR_MS, deliver_each, line, order_log


def test_late_and_repeated_messages_count_exactly_once(spark):
    """Orders sent at 0 h, 10 h, 10 h 1 min and 5 h, one per delivery, then copies of two."""
    sent = [0, 10 * HOUR_MS, 10 * HOUR_MS + 60_000, 5 * HOUR_MS]
    messages = [(i + 1, i, ms, line(ms)) for i, ms in enumerate(sent)]
    messages += [(5, 0, sent[0], line(sent[0])), (5, 3, sent[3], line(sent[3]))]
    run = work_dir(spark, "test_exact_daily")
    table = BatchTable(spark, f"{run}/totals", jobs.DAILY_TOTALS)
    deliver_each(order_log(spark, messages), f"{run}/topic", lambda trigger: jobs.start_feed(
        topic.order_stream(spark, f"{run}/topic"), run, jobs.daily_totals_publisher(table), trigger))
    rows = table.current(["day_key"]).collect()
    assert [(r["day_key"], r["order_count"], r["sale_amount"]) for r in rows] == [("19700101", 4, Decimal("10.00"))]


def test_late_and_repeated_trades_count_exactly_once(spark):
    hours = [0, 10, 5, 0]
    trades = spark.createDataFrame(
        [(i + 1, hour, 7, Decimal("1.50"), hour * 3600) for i, hour in enumerate(hours)],
        "txid bigint, trade_id bigint, seller_id bigint, total_price decimal(18,2), s bigint")
    trades = trades.withColumn("traded_at", F.timestamp_seconds("s")).drop("s")
    run = work_dir(spark, "test_exact_sellers")
    table = BatchTable(spark, f"{run}/totals", jobs.SELLER_TOTALS)
    deliver_each(trades, f"{run}/topic", lambda trigger: jobs.start_seller_totals(
        spark.readStream.schema(schemas.SELLER_TRADES).parquet(f"{run}/topic"), table, run, trigger))
    assert [tuple(r) for r in jobs.current_seller_totals(table).collect()] == [(7, Decimal("4.50"), 3)]


def test_quarantine_holds_a_repeated_message_once(spark):
    messages = [(1, 0, 0, "broken"), (2, 0, 0, "broken"), (2, 1, 0, line(5))]
    run = work_dir(spark, "test_quarantine_once")
    deliver_each(order_log(spark, messages), f"{run}/topic", lambda trigger: jobs.start_feed(
        topic.order_stream(spark, f"{run}/topic"), run, lambda orders, batch_id: None, trigger))
    rows = BatchTable(spark, f"{run}/quarantine", jobs.QUARANTINE).rows()
    assert [(r["msg_offset"], r["value"]) for r in rows.collect()] == [(0, "broken")]


def test_changes_of_a_batch_are_there_before_the_next_one_is_taken(spark):
    """A transaction that comes after a later one corrects its totals."""
    messages = [(1, 0, 0, line(1)), (2, 1, 0, line(2)), (3, 2, 0, line(3))]
    log = order_log(spark, messages).withColumn("txid", F.expr("array(10, 30, 20)[txid - 1]").cast("bigint"))
    run = work_dir(spark, "test_changes")
    table = BatchTable(spark, f"{run}/changes", jobs.changes_schema(["day_key"]))
    seen = []
    publish = jobs.changelog_publisher(table, ["day_key"])

    def publish_and_look(orders, batch_id):
        seen.append({r["txid"]: r["order_count"] for r in table.current(["day_key", "txid"]).collect()})
        publish(orders, batch_id)

    for offset in range(3):
        log.where(F.col("msg_offset") == offset).write.mode("append").parquet(f"{run}/topic")
        jobs.start_feed(topic.order_stream(spark, f"{run}/topic"), run, publish_and_look, AVAILABLE_NOW).awaitTermination()
    seen.append({r["txid"]: r["order_count"] for r in table.current(["day_key", "txid"]).collect()})
    assert seen == [{}, {10: 1}, {10: 1, 30: 2}, {10: 1, 20: 2, 30: 3}]


def test_only_the_first_start_skips_the_backlog(spark):
    """The first start is at 1 h. A copy of the backlog comes again later, and an order that was
    sent while the job was stopped."""
    messages = [(1, 0, 0, line(1)), (1, 1, HOUR_MS, line(2)), (2, 0, 0, line(1)), (2, 2, 2 * HOUR_MS, line(3))]
    run = work_dir(spark, "test_first_start")
    table = BatchTable(spark, f"{run}/totals", jobs.DAILY_TOTALS)
    starts = iter([dt.datetime(1970, 1, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(1980, 1, 1, tzinfo=dt.timezone.utc)])
    deliver_each(order_log(spark, messages), f"{run}/topic", lambda trigger: jobs.start_feed(
        jobs.after_first_start(topic.order_stream(spark, f"{run}/topic"), run, next(starts)), run,
        jobs.daily_totals_publisher(table), trigger))
    assert [r["order_count"] for r in table.current(["day_key"]).collect()] == [2]


def test_stream_scan_reads_all_lines_from_the_earliest(spark, small_dir):
    scanned = stream_jobs.order_stream_scan(spark, small_dir)
    log = spark.read.parquet(f"{small_dir}/order_log.parquet").select("value")
    assert scanned.count() == log.count()
    assert scanned.exceptAll(log).count() == 0


def test_stream_scan_from_the_latest_reads_only_later_lines(spark):
    folder, run = work_dir(spark, "test_latest"), work_dir(spark, "test_latest_scan")
    path = f"{folder}/order_log.parquet"
    order_log(spark, [(1, 0, 0, "old")]).write.parquet(path)
    assert stream_jobs.scan_lines(topic.table_stream(spark, folder, "order_log"), run, skip=True).count() == 0
    order_log(spark, [(2, 1, 0, "new")]).write.mode("append").parquet(path)
    lines = stream_jobs.scan_lines(topic.table_stream(spark, folder, "order_log"), run)
    assert [r["value"] for r in lines.collect()] == ["new"]


def small_folder(spark, name, messages) -> str:
    folder = work_dir(spark, name)
    order_log(spark, messages).write.parquet(f"{folder}/order_log.parquet")
    return folder


def test_changelog_publishes_the_days_each_batch_touched(spark):
    day = 24 * HOUR_MS
    folder = small_folder(spark, "test_changelog", [
        (1, 0, 0, line(1)), (1, 1, 0, line(day)), (2, 2, 0, line(2)), (2, 2, 0, line(2))])
    got = sorted(tuple(r) for r in stream_jobs.totals_changelog(spark, folder).collect())
    assert got == [("19700101", 1, Decimal("2.50"), 1), ("19700101", 2, Decimal("5.00"), 2),
                   ("19700102", 1, Decimal("2.50"), 1)]


def test_a_future_dated_order_leaves_the_forecast_day(spark):
    day = 24 * HOUR_MS
    messages = [(i, i, i * day, line(i * day)) for i in range(10)]
    messages.append((10, 10, 9 * day, line(253402300799999)))  # the largest time that is accepted
    folder = small_folder(spark, "test_forecast_day", messages)
    rows = insight_reports.hourly_sales_forecast(spark, folder).collect()
    assert [(r["forecast_day"], r["hour_key"], r["forecast_amount"], r["history_days"]) for r in rows] == [
        ("19700111", "1970011100", Decimal("2.50"), 10)]


def test_baskets_and_cohorts_of_a_few_buyers(spark):
    day, monday = 24 * HOUR_MS, 4 * 24 * HOUR_MS  # 5 January 1970 was a Monday
    folder = small_folder(spark, "test_baskets", [
        (1, 0, 0, line(monday, "lamp")), (1, 1, 0, line(monday + 5, "desk")), (1, 2, 0, line(monday + 6, "desk")),
        (1, 3, 0, line(monday + 8 * day, "lamp")), (1, 4, 0, line(monday, "desk", consumer="bob")),
        (1, 5, 0, line(monday + 9 * day, "lamp", price="-2.50", consumer="bob"))])
    pair = insight_reports.products_bought_together(spark, folder).collect()
    assert [tuple(r) for r in pair] == [("desk", "lamp", 1, 2, 2, 0.75)]
    weeks = insight_reports.buyer_retention(spark, folder).orderBy("weeks_later").collect()
    assert [(str(r[0]), *r[1:]) for r in weeks] == [("1970-01-05", 0, 2, 2, 1.0), ("1970-01-05", 1, 1, 2, 0.5)]
