"""The live order job and the repair of malformed lines."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertally import serve
from ordertally.operators import lookups
from ordertally.plans import lookup_reports_sql, order_reports_sql, repaired_totals, stream_jobs
from ordertally.session import work_dir
from ordertally.sources import topic
from ordertally.streaming import jobs
from ordertally.streaming.runs import AVAILABLE_NOW
from ordertally.streaming.service import OrderService
from ordertally.streaming.store import SeenIds
from tests.made_up import HOUR_MS, line, order_log
from tests.oracle import assert_same


@pytest.mark.parametrize("job,query", [
    (repaired_totals.repair_daily_totals, order_reports_sql.REPAIR_DAILY_TOTALS),
    (stream_jobs.run_order_service, lookup_reports_sql.RUN_ORDER_SERVICE),
    (stream_jobs.serve_region_hour_lookups, lookup_reports_sql.LOOKUP_REGION_HOUR_SALES),
    (stream_jobs.serve_product_minute_sales, lookup_reports_sql.SERVE_PRODUCT_MINUTE_SALES),
], ids=["repair", "service", "region-hours", "products"])
def test_same_as_sql(spark, odd_dir, medium_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)
    assert_same(job(spark, medium_dir), medium_dir, query)


def test_a_second_repair_adds_nothing(spark):
    folder, out = work_dir(spark, "test_repair"), work_dir(spark, "test_repaired")
    glued = '"5""ann" "2.505" "NL" "Utrecht" "Zeist"'  # made up, as the lines below
    lines = [glued, line(7), glued + " ", glued.replace("2.505", "NaN"), glued.replace("ann", "a b"),
             glued.replace("ann", ""), glued.replace('"5"', '"-5"')]
    messages = [(1, i, 0, value) for i, value in enumerate(lines)] + [(2, 0, 0, glued)]
    order_log(spark, messages).write.parquet(f"{folder}/order_log.parquet")
    for _ in range(2):
        rows = repaired_totals.repair_daily_totals(spark, folder, out).collect()
        assert [tuple(r) for r in rows] == [("19700101", Decimal("5.01"), 2, Decimal("2.51"), 1)]
        stored = repaired_totals.read_recovered(spark, out).collect()
        assert [(r["msg_offset"], r["product_name"], r["city"]) for r in stored] == [(0, None, "Zeist")]


def test_service_restarts_keeps_few_versions_and_answers_as_of_the_call(spark):
    """Five deliveries, the job stopped after each; every call is made at 2 h."""
    folder, root = work_dir(spark, "test_service"), work_dir(spark, "test_service_root")
    sent = [0, 2 * HOUR_MS, 2 * HOUR_MS + 1, 3 * HOUR_MS, HOUR_MS]
    for i, ms in enumerate(sent):
        # A new order, a copy of the first one and a broken line.
        batch = [(i, i, ms, line(1)), (i, 0, 0, line(1)), (i, 99, 0, "broken")]
        order_log(spark, batch).write.mode("append").parquet(f"{folder}/order_log.parquet")
        calls = [(3 * i, "saleAmtOfDay", "19700101 19990101"), (3 * i + 1, "numOrderOfDay", "19700101"),
                 (3 * i + 2, "saleTotalAmtOfAddrAndHour", "Zeist_Utrecht_NL_1970010100 x")]
        (spark.createDataFrame(calls, "request_id bigint, fn string, args string")
         .withColumn("requested_at", F.timestamp_millis(F.lit(2 * HOUR_MS)))
         .write.mode("append").parquet(f"{folder}/lookup_requests.parquet"))
        service = OrderService(spark, root, versions=3)
        queries = service.start(topic.table_stream(spark, folder, "order_log"),
                                topic.table_stream(spark, folder, "lookup_requests"))
        try:
            for query in reversed(queries):
                query.processAllAvailable()
        finally:
            for query in reversed(queries):
                query.stop()
    answers = {(r["request_id"], r["pos"]): (r["sale_amount"], r["order_count"]) for r in service.answers.rows().collect()}
    seen = [1, 2, 2, 2, 3]  # orders sent by 2 h, as far as they had arrived
    expected = {}
    for i, n in enumerate(seen):
        amount = n * Decimal("2.50")
        expected |= {(3 * i, 0): (amount, None), (3 * i + 1, 0): (None, n),
                     (3 * i + 2, 0): (amount, None), (3 * i + 2, 1): (None, None)}
    assert answers == expected
    assert [(r["order_count"], r["sale_amount"]) for r in service.daily.current(["day_key"]).collect()] == [
        (5, Decimal("12.50"))]
    versions = sorted((r["order_count"], r["prev_order_count"]) for r in service.cells.rows().collect())
    assert versions == [(3, 2), (4, 3), (5, 4)]
    assert service.quarantine.rows().count() == 1
    assert [table.count() for table in service.changes(4)] == [1, 1]


def test_calls_are_answered_while_orders_keep_coming(spark):
    """The orders query never runs dry: each of its batches takes a file, and more wait."""
    folder, root = work_dir(spark, "test_busy"), work_dir(spark, "test_busy_root")
    path = f"{folder}/order_log.parquet"
    for i in range(40):
        order_log(spark, [(i, i, i * HOUR_MS, line(i))]).coalesce(1).write.mode("append").parquet(path)
    calls = spark.createDataFrame([(1, "numOrderOfDay", "19700101")], "request_id bigint, fn string, args string")
    (calls.withColumn("requested_at", F.timestamp_millis(F.lit(HOUR_MS + 1)))
     .write.parquet(f"{folder}/lookup_requests.parquet"))
    service = OrderService(spark, root)
    orders, answers = service.start(topic.table_stream(spark, folder, "order_log", files_per_batch=1),
                                    topic.table_stream(spark, folder, "lookup_requests"))
    try:
        answers.processAllAvailable()
        published = orders.lastProgress.batchId
    finally:
        for query in (answers, orders):
            query.stop()
    assert published < 30
    assert [r["order_count"] for r in service.answers.rows().collect()] == [2]


def test_sales_are_taken_one_by_one_only_in_the_minutes_of_calls(spark):
    minute, second = 60_000, 1_000
    at = lambda df: df.withColumn("ms", F.timestamp_millis("ms"))
    sales = at(spark.createDataFrame(
        [("19700101", "x_1970010100", ms, Decimal(1), 1) for ms in (0, second, 5 * minute, 5 * minute + 2, 9 * minute)]
        + [("19700102", "y_1970010200", 7 * minute, Decimal(1), 1)],
        "day_key string, region_hour_key string, ms bigint, sale_amount decimal(28,2), order_count bigint"))
    calls = at(spark.createDataFrame(
        [(1, "numOrderOfDay", "19700101 19700102", 5 * minute + 1), (2, "saleAmtOfDay", "19700101", 7 * minute),
         (3, "saleTotalAmtOfAddrAndHour", "x_1970010100 y_1970010200", 5 * minute + 2)],
        "request_id bigint, fn string, args string, ms bigint"))
    kept = []
    answers = lookups.totals_as_of_calls(calls.withColumnRenamed("ms", "requested_at"), sales.withColumnRenamed("ms", "sent_at"),
                                         lambda rows: kept.append(rows) or rows)
    assert {(r["request_id"], r["pos"]): (r["sale_amount"], r["order_count"]) for r in answers.collect()} == {
        (1, 0): (None, 3), (2, 0): (Decimal(3 + 1), None), (3, 0): (Decimal(4), None), (3, 1): (None, None)}
    minutes = [{(r["request_key"], r["minute"].minute) for r in rows.collect()} for rows in kept if rows.columns == ["request_key", "minute"]]
    assert minutes == [{("19700101", 5)}, {("x_1970010100", 5)}]


def test_a_first_batch_is_not_read_for_its_times(spark):
    """The raw lines of accepted orders are not kept either."""
    unread = spark.range(1).select("id", F.raise_error(F.lit("read")).cast("timestamp").alias("at"))
    assert SeenIds(spark, work_dir(spark, "test_first"), ["id"], "at").new_rows(unread, 0).columns == ["id", "at"]
    folder, columns = work_dir(spark, "test_narrow"), []
    order_log(spark, [(0, 0, 0, line(1))]).write.parquet(f"{folder}/order_log.parquet")
    jobs.start_feed(topic.table_stream(spark, folder, "order_log"), f"{folder}/run",
                    lambda orders, _: columns.extend(orders.columns), AVAILABLE_NOW).awaitTermination()
    assert "price" in columns and not {"value", "msg_key", "consumer"} & set(columns)


def test_trimming_removes_rows_from_storage(spark):
    schema = spark.createDataFrame([], "key string, batch_id bigint, n bigint").schema
    table = jobs.BatchTable(spark, work_dir(spark, "test_trim"), schema)
    for batch in range(4):
        table.write(spark.createDataFrame([("a", batch)], "key string, n bigint"), batch)
    table.trim(["key"], 2)
    assert sorted(r["n"] for r in table.rows().collect()) == [2, 3]
    assert spark.read.parquet(table.root).dropna(subset="n").count() == 2


def test_the_command_runs_the_service_for_a_while(spark, small_dir):
    root = work_dir(spark, "test_serve_command")
    serve.main([small_dir, root, "--seconds", "25"])
    assert OrderService(spark, root).daily.current(["day_key"]).count() > 0
