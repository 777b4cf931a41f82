"""Structured Streaming jobs over the order and trade topics.

Each micro-batch is published as a whole under its id: the new totals of every key it changed,
and the lines that could not be parsed. The totals are those stored before plus the sums of the
batch, so a batch that Spark runs again after a failure publishes the same values again.

Each message counts once, however late it or its copies arrive. The ids of earlier messages are
read from a table by day (:class:`~ordertally.streaming.store.SeenIds`); nothing grows in the
streaming state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordertally import schemas
from ordertally.session import cores
from ordertally.operators import lookups, records, totals, windows
from ordertally.sources.tables import read_or_empty
from ordertally.streaming.store import BatchTable, SeenIds

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DAILY_TOTALS = T.StructType([
    T.StructField("day_key", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("sale_amount", schemas.TOTAL),
    T.StructField("order_count", T.LongType()),
])

REGION_HOUR_CELLS = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("hour_key", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("sale_amount", schemas.TOTAL),
    T.StructField("order_count", T.LongType()),
    T.StructField("prev_sale_amount", schemas.TOTAL),
    T.StructField("prev_order_count", T.LongType()),
])

SELLER_TOTALS = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("total_price", schemas.TOTAL),
    T.StructField("last_txid", T.LongType()),
])

SLIDING_COUNTS = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("units", T.LongType()),
])

# Answers of the lookup servers, stored per batch of calls.
DAILY_ANSWERS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("fn", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("sale_amount", schemas.TOTAL),
    T.StructField("order_count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

REGION_HOUR_ANSWERS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("sale_amount", schemas.TOTAL),
    T.StructField("batch_id", T.LongType()),
])

PRODUCT_WINDOW_ANSWERS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("units", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

# Totals of hours that can expire.
EXPIRING_HOURS = T.StructType([
    *[T.StructField(name, T.StringType()) for name in totals.REGION],
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("sale_amount", schemas.TOTAL),
    T.StructField("order_count", T.LongType()),
])

QUARANTINE = T.StructType([schemas.ORDER_LOG[name] for name in (*schemas.MESSAGE_ID, "txid", "sent_at", "value")]
                          + [T.StructField("reject_reason", T.StringType()),
                             T.StructField("batch_id", T.LongType())])

# With this, the rows that a small batch keeps in memory lie in few partitions.
FEW_PARTITIONS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

REGION_HOUR = [*totals.REGION, "hour_key"]
MEASURES = ["sale_amount", "order_count"]


def changes_schema(key: list[str]) -> T.StructType:
    """Columns of a changelog of the totals of ``key``."""
    return T.StructType([*[T.StructField(name, T.StringType()) for name in key],
                         T.StructField("txid", T.LongType()), T.StructField("batch_id", T.LongType()),
                         T.StructField("added_amount", schemas.TOTAL), T.StructField("added_count", T.LongType()),
                         T.StructField("sale_amount", schemas.TOTAL), T.StructField("order_count", T.LongType())])


def start_feed(log_stream: DataFrame, root: str, publish: Callable[[DataFrame, int], None],
               trigger: dict) -> StreamingQuery:
    """Run the order topic through ``publish(orders, batch_id)``, which gets the new orders of each
    micro-batch, each message once. Rejected lines go to ``root/quarantine``.

    A batch is kept while it is published. So it has only what totals are made of: no message
    keys and buyers, and the raw line only where it was rejected.
    """
    spark = log_stream.sparkSession
    seen = SeenIds(spark, f"{root}/seen", schemas.MESSAGE_ID, "sent_at")
    quarantine = BatchTable(spark, f"{root}/quarantine", QUARANTINE)

    def take(batch: DataFrame, batch_id: int) -> None:
        # Lines are parsed after the copies are gone, in as many tasks as the ids were dealt to.
        parsed = records.parse_order_records(seen.new_rows(batch, batch_id)).drop("consumer")
        messages = parsed.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value"))).persist()
        try:
            quarantine.write(messages.where(F.col("reject_reason").isNotNull()), batch_id)
            publish(messages.where(F.col("reject_reason").isNull()).drop("value", "reject_reason"), batch_id)
            seen.add(messages, batch_id)
        finally:
            messages.unpersist()

    with query_settings(spark, FEW_PARTITIONS):
        return (records.drop_empty_records(log_stream).drop("msg_key").writeStream.foreachBatch(take)
                .option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start())


def after_first_start(log_stream: DataFrame, root: str, first_start: dt.datetime | None = None) -> DataFrame:
    """The messages sent since the very first start of the job that keeps its state in ``root``.

    ``first_start`` is now, if not given; it is stored at the first start, and a restart goes by
    the stored one. So backlog is left out, also when it is delivered again, and nothing sent
    while the job is stopped is missed.
    """
    spark, path = log_stream.sparkSession, f"{root}/first_start"
    schema = T.StructType([T.StructField("at", T.TimestampType())])
    stored = read_or_empty(spark, path, schema).first()
    if stored is None:
        first = first_start or dt.datetime.now(dt.timezone.utc)
        stored = spark.createDataFrame([(first,)], schema).first()
        spark.createDataFrame([(first,)], schema).coalesce(1).write.parquet(path)
    return log_stream.where(F.col("sent_at") >= F.lit(stored["at"]))


def add_to_totals(table: BatchTable, key: list[str], sums: DataFrame, batch_id: int, measures: list[str],
                  within: str | None = None) -> None:
    """Store the totals of each key after a batch: those before it plus the sums of the batch.

    Columns ``prev_<measure>`` of the table get the totals before the batch, null for a new key.
    ``within`` names a part of the key that spans a short range in a batch, such as its time;
    then only the stored totals in this range are read.
    """
    earlier = table.rows().where(F.col("batch_id") < batch_id)
    if within:
        sums = sums.persist()
        low, high = sums.agg(F.min(within), F.max(within)).first()
        earlier = earlier.where(F.col(within).between(low, high))
    latest = (earlier.groupBy(*key).agg(F.max_by(F.struct(*measures), "batch_id").alias("_before"))
              .select(*key, *[F.col("_before")[m].alias(f"prev_{m}") for m in measures]))
    total = lambda m: F.coalesce(F.col(m) + F.col(f"prev_{m}"), F.col(m), F.col(f"prev_{m}"))
    table.write(sums.join(latest, key, "left").withColumns({m: total(m) for m in measures}), batch_id)
    if within:
        sums.unpersist()


def daily_totals_publisher(table: BatchTable) -> Callable[[DataFrame, int], None]:
    """Amount and count per UTC day."""
    return lambda orders, batch_id: add_to_totals(
        table, ["day_key"], totals.daily_sales_and_orders(orders), batch_id, MEASURES, "day_key")


def region_hour_publisher(table: BatchTable, versions: int = 1000) -> Callable[[DataFrame, int], None]:
    """Amount and count per region and UTC hour, with the values before the batch. At most
    ``versions`` versions of a cell stay in storage."""
    def publish(orders: DataFrame, batch_id: int) -> None:
        sums = records.with_hour_key(orders).groupBy(*REGION_HOUR).agg(totals.sale_amount(), totals.order_count())
        add_to_region_hours(table, sums, batch_id, versions)
    return publish


def add_to_region_hours(table: BatchTable, sums: DataFrame, batch_id: int, versions: int) -> None:
    """Add the sums of a batch by region and hour to the stored cells, of which ``versions`` versions stay."""
    table.make_room(REGION_HOUR, batch_id, versions)
    add_to_totals(table, REGION_HOUR, sums, batch_id, MEASURES, "hour_key")


def sliding_counts_publisher(table: BatchTable) -> Callable[[DataFrame, int], None]:
    """Units per product and sliding window; late orders still count."""
    return lambda orders, batch_id: add_to_totals(
        table, ["product_name", "window_start", "window_end"], windows.product_sales_sliding(orders), batch_id,
        ["units"], "window_start")


def changelog_publisher(table: BatchTable, key: list[str]) -> Callable[[DataFrame, int], None]:
    """The new totals of each key after every transaction that touched it.

    The changes that a micro-batch brings are there for readers before the next one is taken.
    ``table`` also keeps what each transaction added. So a transaction that comes late, after
    later ones, corrects these; the row with the highest batch id counts.
    """
    place = [*key, "txid"]

    def publish(orders: DataFrame, batch_id: int) -> None:
        keyed = records.with_hour_key(records.with_day_key(orders))
        new = keyed.groupBy(*place).agg(F.sum("price").cast(schemas.TOTAL).alias("added_amount"),
                                        F.count("*").alias("added_count")).persist()
        first = new.groupBy(*key).agg(F.min("txid").alias("_first"))
        known = BatchTable.latest(table.rows().where(F.col("batch_id") < batch_id).join(first, key, "left_semi"), place)
        added = (known.select(*new.columns).union(new).groupBy(*place)
                 .agg(F.sum("added_amount").cast(schemas.TOTAL).alias("added_amount"), F.sum("added_count").alias("added_count")))
        running = added.withColumns({"sale_amount": F.col("added_amount"), "order_count": F.col("added_count")})
        running = totals.running_totals(running, key, "txid", MEASURES)
        table.write(running.join(first, key).where("txid >= _first"), batch_id)
        new.unpersist()
    return publish


def start_seller_totals(trade_stream: DataFrame, table: BatchTable, root: str, trigger: dict) -> StreamingQuery:
    """Keep the exact trade total of each seller, each trade once, and the seller's last
    transaction. A batch that is there already is skipped."""
    seen = SeenIds(trade_stream.sparkSession, f"{root}/seen", ["trade_id"], "traded_at")

    def publish(batch: DataFrame, batch_id: int) -> None:
        trades = seen.new_rows(batch, batch_id).persist()
        if not table.is_written(batch_id):
            sums = trades.groupBy("seller_id").agg(F.sum("total_price").cast(schemas.TOTAL).alias("total_price"),
                                                   F.max("txid").alias("last_txid"))
            add_to_totals(table, ["seller_id"], sums, batch_id, ["total_price"])
        seen.add(trades, batch_id)
        trades.unpersist()

    return (trade_stream.writeStream.foreachBatch(publish).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**trigger).start())


def current_seller_totals(table: BatchTable) -> DataFrame:
    """Each seller's total after the last batch that changed it, and last transaction."""
    return table.rows().groupBy("seller_id").agg(F.max_by("total_price", "batch_id").alias("total_price"),
                                                 F.max("last_txid").alias("last_txid"))


@contextmanager
def query_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings while a streaming query starts.

    A query keeps a copy of the session's settings from the moment it starts,
    so these apply to that query only; the session is restored afterwards.
    """
    saved = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stateful_settings(spark: SparkSession, state_partitions: int | None = None) -> dict[str, str]:
    """Settings for a stateful query.

    * state partitions: fixed in the checkpoint at the first start; sized to
      the cluster's cores (the dedupe state grows with the message rate) rather
      than to whatever shuffle width the session uses for batch jobs;
    * no batches that only advance a watermark: the next data batch evicts
      expired state just as well, without publishing an empty batch;
    * RocksDB state off the JVM heap, committing only each batch's changes
      (changelog checkpointing) instead of uploading full snapshots.
    """
    partitions = state_partitions or cores(spark)
    return {"spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


def event_time_orders(log_stream: DataFrame, delay: str) -> DataFrame:
    """Orders with an event-time watermark of ``delay``, each message once.

    The dedupe shares the event-time watermark: a query has one global
    watermark (the minimum of all it declares), so a second one on the send
    time would hold every window open. Copies of a message carry the same
    event time, so a copy arriving after the watermark passed it is dropped
    as late, as its original would be.
    """
    o = (records.accepted_orders(log_stream, dedupe=False)
         .withColumn("event_time", F.timestamp_millis("ts_ms")))
    return o.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(records.MESSAGE_ID)


def closing_sliding_counts(orders: DataFrame) -> DataFrame:
    """Units per product and sliding window of streamed orders with a watermark. In append mode
    each window is emitted once, after the watermark passes its end."""
    return (orders.groupBy("product_name", windows.sliding_window(F.col("event_time")).alias("w"))
            .agg(F.count(F.lit(1)).alias("units"))
            .select("product_name", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "units"))


def expiring_region_hours(orders: DataFrame) -> DataFrame:
    """Region-hour totals of streamed orders with a watermark. The state of an hour is removed
    once the watermark passes its end."""
    return (orders.groupBy(*totals.REGION, F.window("event_time", "1 hour").alias("w"))
            .agg(totals.sale_amount(), totals.order_count())
            .select(*totals.REGION, F.col("w.start").alias("hour_start"), "sale_amount", "order_count"))


def daily_lookup_server(daily: BatchTable, answers: BatchTable):
    """foreachBatch function answering day lookups from the latest committed totals.

    The totals are re-read for every batch of calls, so answers always reflect
    the newest published batch.
    """
    def serve(calls: DataFrame, batch_id: int) -> None:
        current = daily.current(["day_key"])
        answered = lookups.daily_lookups(calls, current)
        answers.write(answered, batch_id)
    return serve


def region_hour_lookup_server(cells: BatchTable, answers: BatchTable):
    def serve(calls: DataFrame, batch_id: int) -> None:
        current = cells.current(REGION_HOUR).withColumn(
            "region_hour_key", F.concat_ws("_", "city", "province", "country", "hour_key"))
        answered = lookups.lookup_region_hour_sales(calls, current, drop_missing=False)
        answers.write(answered, batch_id)
    return serve


def product_window_lookup_server(counts: BatchTable, answers: BatchTable):
    def serve(calls: DataFrame, batch_id: int) -> None:
        current = counts.current(["product_name", "window_start"])
        answered = lookups.lookup_product_window(calls, current)
        answers.write(answered, batch_id)
    return serve
