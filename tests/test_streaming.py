"""Streaming jobs: the stream equals the batch answer, restarts and failed
publishes change nothing, and stored tables follow their update rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors.exceptions.captured import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.plans import (lookup_reports_sql, order_reports_sql, seller_reports_sql,
                              stream_jobs)
from ordertally.session import work_dir
from ordertally.sources import topic
from ordertally.streaming import jobs
from ordertally.streaming.store import BatchTable, replace_table
from tests.made_up import deliver_each, line, order_log
from tests.oracle import assert_same


def test_daily_totals_stream_equals_batch(spark, small_dir):
    assert_same(stream_jobs.ingest_daily_totals(spark, small_dir), small_dir,
                order_reports_sql.DAILY_SALES_AND_ORDERS)


def test_daily_totals_survive_stops_and_failed_publishes(spark, small_dir):
    assert_same(stream_jobs.restart_daily_totals(spark, small_dir), small_dir,
                order_reports_sql.DAILY_SALES_AND_ORDERS)


def test_region_hour_cells_stream(spark, small_dir):
    assert_same(stream_jobs.ingest_region_hour_totals(spark, small_dir), small_dir,
                order_reports_sql.REGION_HOUR_TOTALS)


def test_seller_totals_stream(spark, small_dir):
    assert_same(stream_jobs.ingest_seller_totals(spark, small_dir), small_dir,
                seller_reports_sql.INGEST_SELLER_TOTALS)


def test_resumable_ingest_copies_every_row_once(spark, small_dir):
    assert_same(stream_jobs.resumable_ingest(spark, small_dir), small_dir,
                order_reports_sql.RESUMABLE_INGEST)


def test_stream_scan_from_latest_skips_the_backlog(spark, small_dir):
    assert stream_jobs.order_stream_scan(spark, small_dir, start="latest").count() == 0


def test_served_lookups(spark, small_dir):
    assert_same(stream_jobs.serve_daily_lookups(spark, small_dir), small_dir,
                lookup_reports_sql.SERVE_DAILY_LOOKUPS)


CELL = T.StructType([T.StructField("key", T.StringType()), T.StructField("batch_id", T.LongType()),
                     T.StructField("value", T.DecimalType(28, 2))])


def cells(spark, rows):
    return spark.createDataFrame([(k, Decimal(v)) for k, v in rows], "key string, value decimal(28,2)")


def test_opaque_table_replaces_a_redone_batch(spark):
    table = BatchTable(spark, work_dir(spark, "test_opaque"), CELL)
    table.write(cells(spark, [("a", 1), ("b", 2)]), 0)
    table.write(cells(spark, [("a", 5)]), 1)
    table.write(cells(spark, [("b", 5)]), 1)
    current = {r["key"]: (r["batch_id"], r["value"]) for r in table.current(["key"]).collect()}
    assert current == {"a": (0, Decimal(1)), "b": (1, Decimal(5))}
    assert table.rows().count() == 3
    table.write(cells(spark, []), 1)  # now without rows
    assert sorted(r["key"] for r in table.rows().collect()) == ["a", "b"] and table.is_written(1)


@pytest.mark.parametrize("batches_per_folder", [1, 10])
def test_transactional_table_skips_a_committed_batch(spark, batches_per_folder):
    table = BatchTable(spark, work_dir(spark, "test_transactional"), CELL, batches_per_folder=batches_per_folder)
    assert table.write(cells(spark, [("a", 1)]), 0, transactional=True)
    assert table.write(cells(spark, []), 1, transactional=True)
    assert not table.write(cells(spark, [("a", 9)]), 0, transactional=True)
    assert not table.write(cells(spark, [("a", 9)]), 1, transactional=True)
    assert [r["value"] for r in table.rows().collect()] == [Decimal(1)]


def test_a_failed_write_changes_nothing(spark):
    table = BatchTable(spark, work_dir(spark, "test_failed_write"), CELL)
    table.write(cells(spark, [("a", 1)]), 0)
    failing = cells(spark, [("a", 7), ("b", 8)]).withColumn("value", F.when(
        F.col("key") == "b", F.raise_error(F.lit("the disk is full")).cast("decimal(28,2)")).otherwise(F.col("value")))
    for batch in (0, 1):
        with pytest.raises(SparkRuntimeException):
            table.write(failing, batch)
    assert [tuple(r) for r in table.rows().collect()] == [("a", 0, Decimal(1))]
    assert not table.is_written(1)


def test_a_redone_batch_leaves_no_partition_behind(spark):
    table = BatchTable(spark, work_dir(spark, "test_partitions"), CELL, partition_by="key")
    table.write(cells(spark, [("a", 1), ("b", 2)]), 0)
    table.write(cells(spark, [("b", 3)]), 0)
    assert [tuple(r) for r in table.rows().collect()] == [("b", 0, Decimal(3))]


def test_live_append_windows_close_once_and_drop_late_orders(spark):
    """Deliveries at 65 s, 400 s, 410 s, then a 66 s order, one per batch, with a
    one-minute watermark: the 65 s order's three windows are emitted once with
    count 1, and the 66 s order arrives after its windows closed. The lines are
    made up for the test."""
    from ordertally.sources import topic
    from ordertally.streaming import jobs
    from ordertally.streaming.runs import CONTINUOUS

    def line(seconds):
        return f'"{seconds * 1000}" "c" "p" "1.00" "CN" "JS" "SZ"'

    rows = [(i + 1, "orders", 0, i, None, line(s), None)
            for i, s in enumerate([65, 400, 410, 66])]
    log = spark.createDataFrame(rows, "txid bigint, topic string, topic_partition int, "
                                "msg_offset bigint, msg_key string, value string, sent_at timestamp")
    log = log.withColumn("sent_at", F.timestamp_seconds(F.col("txid") * 600))
    run = work_dir(spark, "test_live_append")
    topic_dir, out = f"{run}/topic", f"{run}/windows"

    def job():
        counts = jobs.closing_sliding_counts(jobs.event_time_orders(topic.order_stream(spark, topic_dir), "60 seconds"))
        return (counts.writeStream.outputMode("append").format("parquet").option("path", out)
                .option("checkpointLocation", f"{run}/checkpoint")
                .trigger(**CONTINUOUS).start())

    query = None
    for txid in range(1, 5):
        log.where(F.col("txid") == txid).write.mode("append").parquet(topic_dir)
        query = query or job()
        query.processAllAvailable()
    query.stop()
    got = sorted((int(r["window_start"].timestamp()), r["units"])
                 for r in spark.read.parquet(out).collect())
    assert got == [(20, 1), (40, 1), (60, 1)]


def test_live_expiring_region_hours_drop_late_orders(spark):
    """Orders at hours 5, 9 and then 5 again, one delivery each, with a one-hour
    watermark: the second hour-5 order is late and dropped. Made-up lines."""
    from ordertally.sources import topic
    from ordertally.streaming import jobs
    from ordertally.streaming.runs import CONTINUOUS

    def line(ms):
        return f'"{ms}" "c" "p" "2.50" "CN" "JS" "SZ"'

    hour = 3_600_000
    rows = [(i + 1, "orders", 0, i, None, line(ms), None)
            for i, ms in enumerate([5 * hour, 9 * hour, 5 * hour + 1, 11 * hour])]
    log = spark.createDataFrame(rows, "txid bigint, topic string, topic_partition int, "
                                "msg_offset bigint, msg_key string, value string, sent_at timestamp")
    log = log.withColumn("sent_at", F.timestamp_seconds(F.col("txid") * 600))
    run = work_dir(spark, "test_live_expiring")
    topic_dir, out = f"{run}/topic", f"{run}/hours"

    def job():
        hours = jobs.expiring_region_hours(jobs.event_time_orders(topic.order_stream(spark, topic_dir), "1 hour"))
        return (hours.writeStream.outputMode("append").format("parquet").option("path", out)
                .option("checkpointLocation", f"{run}/checkpoint")
                .trigger(**CONTINUOUS).start())

    query = None
    for txid in range(1, 5):
        log.where(F.col("txid") == txid).write.mode("append").parquet(topic_dir)
        query = query or job()
        query.processAllAvailable()
    query.stop()
    got = sorted((int(r["hour_start"].timestamp()) // 3600, r["order_count"])
                 for r in spark.read.parquet(out).collect())
    assert got == [(5, 1), (9, 1)]


def test_a_replaced_table_has_only_the_new_rows(spark):
    root = work_dir(spark, "test_replaced")
    replace_table(cells(spark, [("a", 1), ("b", 2)]), root)
    assert [(r["key"], r["value"]) for r in replace_table(cells(spark, [("a", 3)]), root).collect()] == [("a", Decimal(3))]


def test_region_hour_cells_survive_a_failed_publish_and_chain(spark, small_dir):
    from pyspark.sql import Window

    from ordertally.streaming import jobs as stream
    folder = work_dir(spark, "test_cells_log")
    spark.read.parquet(f"{small_dir}/order_log.parquet").repartition(3, "txid").write.parquet(f"{folder}/order_log.parquet")
    cells = stream_jobs.region_hour_cells(spark, folder, "test_region_hour_cells", fail_batches=(1,), files_per_batch=1)
    current = cells.current(stream.REGION_HOUR).select(
        *stream.REGION_HOUR,
        F.concat_ws("_", "city", "province", "country", "hour_key").alias("region_hour_key"),
        "sale_amount", "order_count")
    assert_same(current, small_dir, order_reports_sql.REGION_HOUR_TOTALS)
    history = cells.rows()
    w = Window.partitionBy(*stream.REGION_HOUR).orderBy("batch_id")
    chained = history.withColumn("_before", F.lag("sale_amount").over(w))
    assert chained.where(~F.col("prev_sale_amount").eqNullSafe(F.col("_before"))).count() == 0


def test_region_hour_versions_chain_and_number(spark, small_dir):
    from pyspark.sql import Window
    versions = stream_jobs.region_hour_versions(spark, small_dir, versions=2)
    cell = ["country", "province", "city", "hour_key"]
    assert versions.groupBy(*cell).count().where("count > 2").count() == 0
    newest = Window.partitionBy(*cell).orderBy(F.desc("batch_id"))
    numbered = versions.withColumn("_n", F.row_number().over(newest))
    assert numbered.where(F.col("_n") != F.col("version")).count() == 0


@pytest.mark.parametrize("batches_per_folder", [1, 2])
def test_backfill_rules_for_many_batches(spark, batches_per_folder):
    rows = spark.createDataFrame([("a", 1, Decimal(1)), ("a", 2, Decimal(3)), ("b", 2, Decimal(5)), ("b", 3, Decimal(7))],
                                 "key string, batch_id bigint, value decimal(28,2)")
    again = rows.withColumn("value", F.col("value") * 10).where("batch_id < 3")
    for transactional, expected in ((True, [1, 3, 5, 7]), (False, [7, 10, 30, 50])):
        table = BatchTable(spark, work_dir(spark, "test_backfill"), CELL, batches_per_folder=batches_per_folder)
        table.write_many(rows, transactional)
        table.write_many(again, transactional)
        assert sorted(r["value"] for r in table.rows().collect()) == expected


def test_ids_of_a_small_batch_take_one_file_a_day(spark):
    run = work_dir(spark, "test_seen_files")
    sent = 1_790_812_800_000
    messages = [(txid, 100 * txid + i, sent + i, line(sent + i)) for txid in (1, 2) for i in range(100)]
    messages.append((2, 100, sent, line(sent)))  # a late copy of a message of the first delivery
    got = []
    deliver_each(order_log(spark, messages), f"{run}/topic", lambda trigger: jobs.start_feed(
        topic.order_stream(spark, f"{run}/topic"), run, lambda new, batch_id: got.append(new.count()), trigger))
    assert got == [100, 100]
    ids = spark.read.parquet(f"{run}/seen")
    assert ids.count() == 200 and len(ids.inputFiles()) == 2
