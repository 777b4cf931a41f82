"""Order messages and trades made up for tests, and their delivery to streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.streaming.runs import AVAILABLE_NOW

HOUR_MS = 3_600_000
LOG = ("txid bigint, topic string, topic_partition int, msg_offset bigint, msg_key string, "
       "value string, sent_at timestamp")


def line(ms: int, product: str = "lamp", price: str = "2.50", consumer: str = "ann") -> str:
    return f'"{ms}" "{consumer}" "{product}" "{price}" "NL" "Utrecht" "Zeist"'


def order_log(spark: SparkSession, messages: list[tuple]) -> DataFrame:
    """Messages given as (delivery, offset, send time in ms, line)."""
    rows = [(txid, "orders", 0, offset, None, value, None, sent) for txid, offset, sent, value in messages]
    log = spark.createDataFrame(rows, LOG + ", ms bigint")
    return log.withColumn("sent_at", F.timestamp_millis("ms")).drop("ms")


def deliver_each(log: DataFrame, topic_dir: str, job) -> None:
    """Give the job (a function of a trigger) one delivery (txid) after the other; it is stopped
    in between."""
    for txid in range(1, log.agg(F.max("txid")).first()[0] + 1):
        log.where(F.col("txid") == txid).write.mode("append").parquet(topic_dir)
        job(AVAILABLE_NOW).awaitTermination()
