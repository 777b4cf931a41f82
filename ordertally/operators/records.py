"""Raw order messages to typed orders.

Every function takes and returns a DataFrame and works unchanged on a table or
on a stream. A message is named by ``(topic, topic_partition, msg_offset)``;
redelivered copies of one message are identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally import schemas
from ordertally.functions import keys, lines
from ordertally.schemas import MONEY

MESSAGE_ID = schemas.MESSAGE_ID
ORDER_FIELDS = ["ts_ms", "consumer", "product_name", "price", "country", "province", "city"]


def drop_empty_records(log: DataFrame) -> DataFrame:
    """Drop lines that are null or the empty string; white space is kept."""
    return log.where(F.col("value").isNotNull() & (F.col("value") != ""))


def _tokenised(log: DataFrame) -> DataFrame:
    """Non-empty lines with their tokens, checked tokens and reject reason.

    Each stage is its own projection over named columns, so every expression
    (split, regular expressions, casts) is evaluated once per line.
    """
    tokenised = drop_empty_records(log).withColumn("_tokens", lines.line_tokens(F.col("value")))
    checked = tokenised.withColumns(lines.token_checks(F.col("_tokens")))
    return checked.withColumn("reject_reason", lines.reject_reason(
        F.col("_n"), F.col("_ts"), F.col("_price")))


def parse_order_records(log: DataFrame, strict: bool = False) -> DataFrame:
    """Add the typed order fields and ``reject_reason`` to non-empty lines.

    Bad lines are tagged instead of failing the job, so one malformed message
    can never stop a stream on every restart. Reasons, first match wins:
    ``too_few_fields``, ``bad_timestamp``, ``bad_price``. With ``strict`` the
    job fails on the first bad line instead.
    """
    staged = _tokenised(log)
    if strict:
        staged = staged.withColumn("reject_reason", F.when(
            F.col("reject_reason").isNotNull(),
            F.raise_error(F.concat(F.lit("unparsable order line ("), F.col("reject_reason"),
                                   F.lit("): "), F.col("value")))).cast("string"))
    fields = lines.typed_fields(F.col("_tokens"), F.col("_ts"), F.col("_price"),
                                F.col("reject_reason").isNull())
    return staged.withColumns(fields).drop("_tokens", "_n", "_ts", "_price")


def dedupe_messages(log: DataFrame) -> DataFrame:
    """Keep each topic message once.

    Copies of a message are identical rows, so a ``distinct`` over the message
    id and whatever columns the caller kept is a dedupe by id; it plans as a
    hash aggregate without per-column buffers (``dropDuplicates`` keeps
    ``first()`` buffers, which fall back to a sort aggregate for text).
    For batch DataFrames; streams use a watermarked dedupe instead.
    """
    missing = [c for c in MESSAGE_ID if c not in log.columns]
    if missing:
        raise ValueError(f"dedupe by message needs the message id columns, missing {missing}")
    return log.distinct()


def accepted_orders(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Orders: accepted lines, once per message, with their message columns.

    Accepted lines are selected with a generator (one row for a good line,
    none for a bad one) rather than a filter, so the optimizer cannot copy the
    parsing expressions into a pushed-down predicate and evaluate them twice.
    Parsing happens before the dedupe so that only the narrow typed columns a
    query needs cross the shuffle, never the raw line. Copies of a message are
    identical rows, so the dedupe is a ``distinct``: a hash aggregate without
    per-column buffers (``dropDuplicates`` would keep ``first()`` buffers and
    fall back to a sort-based aggregate for text columns).
    """
    staged = _tokenised(log)
    order = F.struct(*[c.alias(name) for name, c in lines.typed_fields(
        F.col("_tokens"), F.col("_ts"), F.col("_price"), F.lit(True)).items()])
    keep = F.when(F.col("reject_reason").isNull(), F.array(order)).otherwise(
        F.array().cast(T.ArrayType(order_struct_type())))
    others = [c for c in log.columns if c != "value"]
    parsed = staged.select(*others, F.inline(keep))
    return dedupe_messages(parsed) if dedupe else parsed


def order_struct_type() -> T.StructType:
    return T.StructType([
        T.StructField("ts_ms", T.LongType()),
        T.StructField("consumer", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
    ])


def keep_where(df: DataFrame, condition: F.Column, *columns: str) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, with ``columns``.

    Written as a generator (one row or none per input row) instead of a
    filter: the optimizer pushes a filter below the projections that compute
    its inputs and inlines them, so expensive parsing would run twice.
    """
    row = F.struct(*[F.col(c) for c in columns])
    row_type = df.select(row.alias("_r")).schema["_r"].dataType
    kept = F.when(condition, F.array(row)).otherwise(F.array().cast(T.ArrayType(row_type)))
    return df.select(F.inline(kept))


def rejected_lines(log: DataFrame) -> DataFrame:
    """Non-empty lines that failed parsing, with message id and reason."""
    return keep_where(_tokenised(log), F.col("reject_reason").isNotNull(),
                      *MESSAGE_ID, "txid", "sent_at", "value", "reject_reason")


def unusable_messages(log: DataFrame, *columns: str) -> DataFrame:
    """Messages that yield no order, tagged ``reason``: 'empty' for a null or
    empty line, else the parse reject reason; with ``columns`` of the log."""
    tokenised = log.withColumn("_tokens", lines.line_tokens(F.col("value")))
    checked = tokenised.withColumns(lines.token_checks(F.col("_tokens")))
    empty = F.col("value").isNull() | (F.col("value") == "")
    tagged = checked.withColumn("reason", F.when(empty, F.lit("empty")).otherwise(
        lines.reject_reason(F.col("_n"), F.col("_ts"), F.col("_price"))))
    return keep_where(tagged, F.col("reason").isNotNull(), *MESSAGE_ID, *columns, "reason")


def with_time_keys(orders: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``event_time`` and day, hour and minute keys of ``ts_ms`` in ``tz``."""
    ts = F.col("ts_ms")
    return orders.withColumns({
        "event_time": keys.event_time(ts),
        "day_key": keys.day_key(ts, tz),
        "hour_key": keys.hour_key(ts, tz),
        "minute_key": keys.minute_key(ts, tz),
    })


def with_day_key(orders: DataFrame) -> DataFrame:
    return orders.withColumn("day_key", keys.day_key(F.col("ts_ms")))


def with_hour_key(orders: DataFrame) -> DataFrame:
    return orders.withColumn("hour_key", keys.hour_key(F.col("ts_ms")))


def with_region_hour_key(orders: DataFrame) -> DataFrame:
    """Add ``region_hour_key`` = city_province_country_hour (UTC hour)."""
    hour = keys.hour_key(F.col("ts_ms"))
    return orders.withColumn("region_hour_key", keys.region_hour_key(
        F.col("city"), F.col("province"), F.col("country"), hour))
