"""Reports on buyers and paid prices, erasing buyers, name suggestions, lost orders and alerts."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from ordertally.operators import names
from ordertally.plans import order_table
from ordertally.session import work_dir
from ordertally.sources import topic
from ordertally.streaming import alerts, lost_orders
from ordertally.streaming.runs import AVAILABLE_NOW
from tests.made_up import HOUR_MS, line, order_log


def test_no_file_keeps_an_erased_name(spark):
    """The names are made up. The log is loaded again, with one more message, after the erasure."""
    table, log = work_dir(spark, "test_erase"), [(1, 0, 0, line(1, consumer="ann")), (1, 1, 0, line(2, consumer="Ann")),
                                                 (1, 2, 0, "broken ann"), (1, 3, 0, "broken")]
    order_table.load(spark, order_log(spark, log), table)
    for _ in range(2):
        order_table.erase(spark, ["ann"], table)
        order_table.load(spark, order_log(spark, log + [(2, 4, HOUR_MS, line(5, consumer="ann"))]), table)
        stored = spark.read.parquet(f"{table}/orders").orderBy("msg_offset")
        assert [(r["msg_offset"], r["consumer"]) for r in stored.collect()] == [(0, None), (1, "Ann"), (4, None)]
        rejected = spark.read.parquet(f"{table}/quarantine").orderBy("msg_offset")
        assert [(r["msg_offset"], r["value"]) for r in rejected.collect()] == [(2, None), (3, "broken")]


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_those_of_all_pairs(spark):
    short = ["".join(p) for n in range(4) for p in itertools.product("ab", repeat=n)]
    catalog = ["lamp", "lamps", "clamp", "desk lamp", "é灯台", "x" * 300, "b", "aabb", "abab", "", *["ab" * 5, "ba" * 5]]
    typed = [*short, "lmp", "lampss", "deklamp", "灯台", "é灯", "x" * 298, "x" * 297, "ab" * 4, "a" + "ab" * 5, "😀lamp", "lamp", None, "lamp"]
    got = names.suggest_names(spark.createDataFrame([(i, t) for i, t in enumerate(typed)], "id int, typed_name string"),
                              spark.createDataFrame([(c,) for c in catalog + [None, "lamp"]], "name string"))
    expected = {}
    for i, text in enumerate(typed):
        near = min(((plain_distance(text, c), c) for c in catalog), default=None) if text is not None else None
        expected[i] = (near[1], near[0]) if near and near[0] <= 2 else (None, None)
    assert {r["id"]: (r["suggestion"], r["distance"]) for r in got.collect()} == expected


def test_lost_orders_are_reported_while_the_streams_run(spark):
    """Orders at 0 h, 1 h and 9 h; the first comes in time, the second late, the third not yet."""
    run = work_dir(spark, "test_lost")
    at = lambda hours: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)
    place = lambda *rows: spark.createDataFrame(rows, "order_id long, placed_at timestamp, value string").coalesce(1).write.mode("append").parquet(f"{run}/placed")
    send = lambda *rows: spark.createDataFrame(rows, "value string, sent_at timestamp").coalesce(1).write.mode("append").parquet(f"{run}/sent")
    reported = lambda: sorted(r["order_id"] for r in lost_orders.report_lost_orders(
        spark.readStream.schema("order_id long, placed_at timestamp, value string").parquet(f"{run}/placed"),
        spark.readStream.schema("value string, sent_at timestamp").parquet(f"{run}/sent"), "90 minutes", run).collect())
    place((1, at(0), "a"), (2, at(1), "b"))
    send(("a", at(1.5)))
    assert reported() == []
    place((3, at(9), "c"))
    send(("b", at(2.6)), ("", at(9)))
    assert reported() == [2]


def test_an_hour_that_falls_silent_is_reported(spark):
    """One order an hour, at 0:30, on eight days; none on the ninth. Then five at once."""
    day, run = 24 * HOUR_MS, work_dir(spark, "test_alerts")
    times = [d * day + HOUR_MS // 2 for d in range(8)] + [9 * day + i for i in range(5)]
    messages = [(i, i, ms, line(ms)) for i, ms in enumerate(times)] + [(99, 99, 11 * day, "the clock goes on")]
    log = order_log(spark, messages).withColumn("value", F.when(F.col("txid") == 99, line(11 * day)).otherwise(F.col("value")))
    log.coalesce(1).write.parquet(f"{run}/log")
    found = alerts.unusual_hours(topic.order_stream(spark, f"{run}/log"), dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    (found.writeStream.format("parquet").option("path", f"{run}/out").option("checkpointLocation", f"{run}/checkpoint")
     .trigger(**AVAILABLE_NOW).start().awaitTermination())
    rows = spark.read.parquet(f"{run}/out").orderBy("hour_ms").collect()
    assert [(r["hour_ms"] // day, r["orders"], r["alert"]) for r in rows] == [(8, 0, "low"), (9, 5, "high"), (10, 0, "low")]
    assert rows[0]["usual_orders"] == 1.0
