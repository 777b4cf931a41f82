"""Daily totals that include the orders recovered from the shop's malformed lines.

The shop's own producer leaves out the space after the time and the product name::

    "ts_ms""consumer" "price" "country" "province" "city"

The parser rejects such a line, but everything that daily totals need is in it. Outputs,
under one folder:

* ``recovered/``: the recovered orders with their message id, product unknown. A rerun
  adds only messages that are not stored yet;
* ``daily_totals/``: the corrected totals, replaced as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally import schemas
from ordertally.functions import lines
from ordertally.operators import records, totals
from ordertally.plans.order_reports import AMOUNTS, orders
from ordertally.session import work_dir
from ordertally.sources import tables
from ordertally.sources.tables import read_or_empty
from ordertally.streaming.store import replace_table

# A whole line of six filled fields; the first two touch.
GLUED_LINE = r'^"[^" ]+""[^" ]+"( "[^" ]+"){4}\z'

RECOVERED = T.StructType([schemas.ORDER_LOG[name] for name in (*schemas.MESSAGE_ID, "sent_at")]
                         + list(records.order_struct_type().fields))


def recovered_orders(log: DataFrame) -> DataFrame:
    """The orders in glued lines whose time and price are valid, each message once."""
    # Split at quotes, the fields stand at every other place.
    parts = F.split("value", '"')
    glued = log.where(F.col("value").rlike(GLUED_LINE)).withColumn("_parts", parts)
    ts, price = F.get("_parts", F.lit(1)), F.get("_parts", F.lit(5))
    fields = {"ts_ms": F.when(lines.timestamp_token_valid(ts), ts.try_cast("bigint")),
              "consumer": F.get("_parts", F.lit(3)),
              "product_name": F.lit(None).cast("string"),
              "price": lines.price_token_value(price),
              "country": F.get("_parts", F.lit(7)),
              "province": F.get("_parts", F.lit(9)),
              "city": F.get("_parts", F.lit(11))}
    valid = glued.withColumns(fields).where(F.col("ts_ms").isNotNull() & F.col("price").isNotNull())
    return records.dedupe_messages(valid.select(*RECOVERED.names))


def read_recovered(spark: SparkSession, table_dir: str) -> DataFrame:
    """The recovered orders stored so far."""
    return read_or_empty(spark, f"{table_dir}/recovered", RECOVERED)


def repair_daily_totals(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Store the orders recovered from the log, publish the corrected totals of every day and
    return them. ``recovered_amount`` and ``recovered_count`` are the recovered share."""
    table_dir = table_dir or work_dir(spark, "repair_daily_totals")
    found = recovered_orders(tables.read_table(spark, folder, "order_log"))
    new = found.join(read_recovered(spark, table_dir).select(*schemas.MESSAGE_ID), schemas.MESSAGE_ID, "left_anti")
    new.select(*RECOVERED.names).write.mode("append").parquet(f"{table_dir}/recovered")

    recovered = read_recovered(spark, table_dir).select(*AMOUNTS, F.lit(True).alias("recovered"))
    accepted = orders(spark, folder, *AMOUNTS).select(*AMOUNTS, F.lit(False).alias("recovered"))
    share = F.sum(F.when(F.col("recovered"), F.col("price")))
    corrected = records.with_day_key(accepted.unionByName(recovered)).groupBy("day_key").agg(
        totals.sale_amount(), totals.order_count(),
        F.coalesce(share, F.lit(0)).cast(schemas.TOTAL).alias("recovered_amount"),
        F.count_if("recovered").alias("recovered_count"))
    return replace_table(corrected, f"{table_dir}/daily_totals")
