"""Edge cases of the wire-line parser, encoder and key functions, on rows the
tests build themselves. The order lines below are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertally.functions import keys
from ordertally.operators import publish, records

T = "1790812800000"

# (line, expected reject reason, expected typed fields or None)
LINE_CASES = [
    (f'"{T}" "Ida" "kettle" "3481.20" "CN" "JS" "SZ"', None,
     (1790812800000, "Ida", "kettle", Decimal("3481.20"), "CN", "JS", "SZ")),
    (f"{T} Ida kettle 1e3 CN JS SZ extra", None,
     (1790812800000, "Ida", "kettle", Decimal("1000.00"), "CN", "JS", "SZ")),
    (f'"{T}" "" "kettle" "-1.00" "CN" "JS" "SZ"', None,
     (1790812800000, "", "kettle", Decimal("-1.00"), "CN", "JS", "SZ")),
    (f'"{T}" "Ida" "kettle" "1.00" "CN" "JS" "New York"', None,
     (1790812800000, "Ida", "kettle", Decimal("1.00"), "CN", "JS", "New")),
    (f"{T} Ida kettle 1.005 CN JS SZ", None,
     (1790812800000, "Ida", "kettle", Decimal("1.01"), "CN", "JS", "SZ")),
    (f"{T} Ida kettle -1.005 CN JS SZ", None,
     (1790812800000, "Ida", "kettle", Decimal("-1.01"), "CN", "JS", "SZ")),
    (f'"{T}" "Ida" "kettle" "1.00" "中国" "江苏" "苏州\r"', None,
     (1790812800000, "Ida", "kettle", Decimal("1.00"), "中国", "江苏", "苏州\r")),
    (f"+{T} Ida kettle 2 CN JS SZ", None,
     (1790812800000, "Ida", "kettle", Decimal("2.00"), "CN", "JS", "SZ")),
    ("   ", "too_few_fields", None),
    (f'"{T}""Ida" "3481.20" "中国" "江苏" "苏州"', "too_few_fields", None),
    (f'"{T}" "Ida" "kettle" "1.00" "CN" "JS" ""', "too_few_fields", None),
    (f'"{T}" "Ida" "kettle Pro" "1.00" "CN" "JS" "SZ"', "bad_price", None),
    (f' "{T}" "Ida" "kettle" "1.00" "CN" "JS" "SZ"', "bad_timestamp", None),
    ("9223372036854775807 Ida kettle 1.00 CN JS SZ", "bad_timestamp", None),
    (f"{T}.0 Ida kettle 1.00 CN JS SZ", "bad_timestamp", None),
    ("-5 Ida kettle 1.00 CN JS SZ", "bad_timestamp", None),
    (f"{T} Ida kettle NaN CN JS SZ", "bad_price", None),
    (f"{T} Ida kettle Infinity CN JS SZ", "bad_price", None),
    (f"{T} Ida kettle 0x10 CN JS SZ", "bad_price", None),
    (f"{T} Ida kettle 1.5d CN JS SZ", "bad_price", None),
    (f"{T} Ida kettle null CN JS SZ", "bad_price", None),
    (f"{T} Ida kettle 99999999999999999.99 CN JS SZ", "bad_price", None),
    (f"{T}\tIda\tkettle\t1.00\tCN\tJS\tSZ", "too_few_fields", None),
]


def log_of(spark, values):
    rows = [(1, "orders", 0, i, None, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "txid bigint, topic string, topic_partition int, "
                                 "msg_offset bigint, msg_key string, value string, sent_at timestamp")


def test_line_cases(spark):
    parsed = records.parse_order_records(log_of(spark, [c[0] for c in LINE_CASES]))
    got = {r["msg_offset"]: r for r in parsed.collect()}
    for i, (line, reason, fields) in enumerate(LINE_CASES):
        row = got[i]
        assert row["reject_reason"] == reason, line
        typed = tuple(row[f] for f in records.ORDER_FIELDS)
        assert typed == (fields or (None,) * 7), line


def test_null_and_empty_lines_are_dropped(spark):
    log = log_of(spark, [None, "", " ", "x"])
    assert records.drop_empty_records(log).count() == 2
    assert records.parse_order_records(log).count() == 2


def test_every_line_is_empty_rejected_or_accepted(spark, small_dir):
    from ordertally.sources import tables
    log = tables.order_log(spark, small_dir)
    total = log.count()
    empty = log.where(F.col("value").isNull() | (F.col("value") == "")).count()
    rejected = records.rejected_lines(log).count()
    accepted = records.accepted_orders(log, dedupe=False).count()
    assert empty + rejected + accepted == total


def test_encode_then_parse_gives_the_same_fields(spark, small_dir):
    from ordertally.plans.order_reports import orders
    o = orders(spark, small_dir, *records.ORDER_FIELDS)
    encoded = publish.encode_orders(o).where(F.col("value").isNotNull())
    back = records.accepted_orders(encoded.withColumns(
        {"txid": F.lit(0), "msg_key": F.lit(None), "sent_at": F.lit(None)}), dedupe=False)
    back = back.select(*records.MESSAGE_ID,
                       *[F.col(f).alias(f"back_{f}") for f in records.ORDER_FIELDS])
    pairs = back.join(o, records.MESSAGE_ID)
    mismatched = pairs.where(F.greatest(*[
        ~F.col(f"back_{f}").eqNullSafe(F.col(f)) for f in records.ORDER_FIELDS]))
    assert encoded.count() > 0
    assert pairs.count() == encoded.count()
    assert mismatched.count() == 0


def test_encoder_refuses_what_the_line_cannot_carry(spark):
    rows = [(1, "a b", "p", Decimal("1.00"), "c", "p", "x"),
            (2, 'a"b', "p", Decimal("1.00"), "c", "p", "x"),
            (3, "a", "p", Decimal("1.00"), "c", "p", ""),
            (4, "a", "p\n", Decimal("1.00"), "c", "p", "x"),
            (5, "a", "p", Decimal("-12.50"), "c", "p", "x")]
    df = spark.createDataFrame(rows, "msg_offset bigint, consumer string, product_name string, "
                               "price decimal(18,2), country string, province string, city string")
    df = df.withColumns({"ts_ms": F.lit(7).cast("bigint"), "topic": F.lit("orders"),
                         "topic_partition": F.lit(0)})
    out = {r["msg_offset"]: r for r in publish.encode_orders(df).collect()}
    for i in (1, 2, 3, 4):
        assert out[i]["value"] is None and out[i]["refuse_reason"] == "unencodable"
    assert out[5]["value"] == '"7" "a" "p" "-12.50" "c" "p" "x"'
    assert out[5]["refuse_reason"] is None


@pytest.mark.parametrize("key,route", [
    ("1790812964799", 0), (".7", 0), ("shop-1a.15", 3), ("shop-1a.", None), ("a.x", None),
    ("a.9999999999", None), ("a.-7", None), ("..7", 7), (None, None), ("shop.7", 7),
])
def test_route_by_key_suffix(spark, key, route):
    df = spark.createDataFrame([(key,)], "k string")
    assert df.select(keys.route_by_key_suffix(F.col("k"), 12)).first()[0] == route


@pytest.mark.parametrize("args,expected", [
    ("20261101 20261101 19990101", ["20261101", "20261101", "19990101"]),
    (" 20261101  20261102", ["", "20261101", "", "20261102"]),
    ("20261101 ", ["20261101"]),
    ("", [""]),
    ("   ", []),
    (None, None),
])
def test_request_keys(spark, args, expected):
    df = spark.createDataFrame([(args,)], "a string")
    assert df.select(keys.request_keys(F.col("a"))).first()[0] == expected


def test_time_keys_follow_the_zone(spark):
    df = spark.createDataFrame([(1472313599999,), (1472313600000,)], "ms bigint")
    got = df.select(keys.day_key(F.col("ms")).alias("utc"),
                    keys.day_key(F.col("ms"), "Asia/Shanghai").alias("sh"),
                    keys.hour_key(F.col("ms"), "Asia/Shanghai").alias("h")).collect()
    assert [r["utc"] for r in got] == ["20160827", "20160827"]
    assert [r["sh"] for r in got] == ["20160827", "20160828"]
    assert [r["h"] for r in got] == ["2016082723", "2016082800"]


@pytest.mark.parametrize("address,parts", [
    ("CN,JS,SZ", ("CN", "JS", "SZ")),
    ("CN, JS ,SZ,215000", ("CN", " JS ", "SZ")),
    ("CN,JS", ("CN", "JS", None)),
    ("", ("", None, None)),
    (None, (None, None, None)),
])
def test_split_address(spark, address, parts):
    df = spark.createDataFrame([(1, address)], "order_id bigint, address string")
    row = publish.split_address(df).first()
    assert (row["country"], row["province"], row["city"]) == parts


def test_strict_parsing_fails_on_a_bad_line(spark):
    from pyspark.errors import PySparkException
    good = f'"{T}" "Ida" "kettle" "1.00" "CN" "JS" "SZ"'
    assert records.parse_order_records(log_of(spark, [good]), strict=True).count() == 1
    with pytest.raises(PySparkException):
        records.parse_order_records(log_of(spark, [good, "x y"]), strict=True).collect()


def test_non_text_keys_route_by_their_length(spark):
    df = spark.createDataFrame([(12345,), (7,)], "k bigint")
    got = [r["p"] for r in publish.route_messages(df, "k", 4, "p").orderBy("k").collect()]
    assert got == [1, 1]
