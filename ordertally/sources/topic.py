"""The order topic as a source and as a sink.

Two transports carry the same columns:

* Kafka (``format("kafka")``), when the connector is on the classpath;
* a *folder topic*: Parquet files appended to a shared folder, read as a
  stream by Spark's file source. Each append is a delivery of whole
  transactions, so one micro-batch never splits a transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally import schemas
from ordertally.sources.tables import table_path

# Delivery transactions are ten-minute slots of the send time, counted from here.
TXID_ORIGIN = "2026-10-01T00:00:00Z"
TXID_SLOT_MS = 600_000


def txid_of(sent_at: F.Column) -> F.Column:
    """Ten-minute slot of ``sent_at`` counted from TXID_ORIGIN."""
    origin_ms = F.unix_millis(F.to_timestamp(F.lit(TXID_ORIGIN)))
    return F.floor((F.unix_millis(sent_at) - origin_ms) / TXID_SLOT_MS).cast("bigint")


def order_stream(spark: SparkSession, topic_dir: str, topic: str = "orders") -> DataFrame:
    """Stream the order topic from a folder topic, with the declared schema."""
    stream = spark.readStream.schema(schemas.ORDER_LOG).parquet(topic_dir)
    return stream.where(F.col("topic") == topic)


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream one of the shop's stored tables, file by file in the order they were written.

    ``files_per_batch`` bounds a micro-batch, however long the table is.
    """
    # A pattern, because a stream takes a plain path for a folder and the table may be one file.
    path = table_path(folder, name)
    return (spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def from_kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka records (``key``, ``value`` as bytes, ``topic``, ``partition``,
    ``offset``, ``timestamp``) as order-log columns; ``txid`` is the send
    time's ten-minute slot."""
    return raw.select(
        txid_of(F.col("timestamp")).alias("txid"),
        F.col("topic"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("sent_at"),
    )


def kafka_order_stream(spark: SparkSession, servers: str, topic: str = "orders",
                       start: str = "latest") -> DataFrame:
    """Stream the order topic from Kafka in the order-log columns.

    ``start`` is ``earliest`` or ``latest`` (skip what is already there).
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", start).load())
    return from_kafka_records(raw)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Keyed string messages (``topic``, ``msg_key``, ``value``, optional
    ``topic_partition``) as the columns the Kafka sink writes."""
    cols = [F.col("topic"), F.col("msg_key").alias("key"), F.col("value")]
    if "topic_partition" in messages.columns:
        cols.append(F.col("topic_partition").alias("partition"))
    return messages.select(*cols)


def write_messages(messages: DataFrame, topic_dir: str) -> None:
    """Append keyed string messages to a folder topic."""
    messages.write.mode("append").parquet(topic_dir)


def write_kafka(messages: DataFrame, servers: str) -> None:
    """Send keyed string messages to Kafka, one acknowledgement per record."""
    (to_kafka_records(messages).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("kafka.acks", "1").save())


def read_messages(spark: SparkSession, topic_dir: str) -> DataFrame:
    return spark.read.parquet(topic_dir)
