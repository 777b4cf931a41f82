"""Column mapping between Kafka records and the order-log columns. The records
are made up for the test."""

from __future__ import annotations

import datetime as dt

from ordertally import schemas
from ordertally.sources import topic


def test_kafka_records_map_to_order_log_columns(spark):
    sent = dt.datetime(2026, 10, 1, 0, 25, 0)
    raw = spark.createDataFrame(
        [(b"shop-1.3", b'"1790813812941" "c" "p" "1.00" "CN" "JS" "SZ"', "orders", 3, 17, sent),
         (None, None, "orders", 0, 18, sent)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    log = topic.from_kafka_records(raw)
    assert [f.name for f in log.schema.fields] == [f.name for f in schemas.ORDER_LOG.fields]
    rows = log.orderBy("msg_offset").collect()
    assert rows[0]["txid"] == 2 and rows[0]["msg_key"] == "shop-1.3"
    assert rows[0]["value"].startswith('"1790813812941"')
    assert rows[1]["value"] is None and rows[1]["topic_partition"] == 0


def test_messages_map_to_kafka_records(spark):
    messages = spark.createDataFrame([("orders", "1790813812941", "line", 0)],
                                     "topic string, msg_key string, value string, topic_partition int")
    assert topic.to_kafka_records(messages).columns == ["topic", "key", "value", "partition"]
    assert topic.to_kafka_records(messages.drop("topic_partition")).columns == ["topic", "key", "value"]
