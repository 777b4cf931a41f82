"""Lookup calls answered as joins against published totals.

A call is a row ``(request_id, fn, args)``; ``args`` holds space-separated
keys. Calls are exploded into one row per key occurrence (``pos`` is the
0-based token index, repeats are answered once each) and joined on the exact
key. Nothing sorts the answer; ``(request_id, pos)`` identifies each row.

The request side is small per batch, but the totals side grows with the data
(region-hours, products x windows), so joins are plain equi-joins and the
planner chooses: broadcast below ``spark.sql.autoBroadcastJoinThreshold``
(checked from statistics, and again at runtime by adaptive execution), a
shuffled join above it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions import keys
from ordertally.schemas import TOTAL

SALE_AMOUNT_OF_DAY = "saleAmtOfDay"
ORDERS_OF_DAY = "numOrderOfDay"
SALE_AMOUNT_OF_REGION_HOUR = "saleTotalAmtOfAddrAndHour"
UNITS_OF_PRODUCT_LAST_MINUTE = "unitsOfProductLastMinute"

WINDOW_SLIDE_MS = 20_000
WINDOW_LENGTH_MS = 60_000


def split_request_keys(requests: DataFrame) -> DataFrame:
    """One row per key occurrence: ``request_id, fn, pos, request_key`` plus
    any other request columns."""
    extra = [c for c in requests.columns if c not in ("request_id", "fn", "args")]
    return requests.select(
        "request_id", "fn", *extra,
        F.posexplode(keys.request_keys(F.col("args"))).alias("pos", "request_key"))


def calls_of(requests: DataFrame, *fns: str) -> DataFrame:
    """Requests whose ``fn`` is exactly one of ``fns`` (case-sensitive)."""
    return requests.where(F.col("fn").isin(*fns))


def attach(key_rows: DataFrame, totals: DataFrame, total_key: str, value_cols: list[str],
           drop_missing: bool) -> DataFrame:
    """Left-join key rows to totals on the exact key; optionally drop misses.

    A left join followed by a not-null filter is planned as an inner join.
    """
    right = totals.select(F.col(total_key).alias("request_key"), *value_cols)
    joined = key_rows.join(right, "request_key", "left")
    if drop_missing:
        joined = joined.dropna(subset=value_cols)
    return joined


def state_lookup_join(key_rows: DataFrame, daily_amounts: DataFrame) -> DataFrame:
    """Each requested day with its current amount, null when unknown."""
    joined = attach(key_rows, daily_amounts, "day_key", ["sale_amount"], drop_missing=False)
    return joined.select("request_id", "pos", "request_key", "sale_amount")


def lookup_daily_sales(requests: DataFrame, daily_amounts: DataFrame) -> DataFrame:
    """saleAmtOfDay: amount per requested day; unknown days are omitted."""
    key_rows = split_request_keys(calls_of(requests, SALE_AMOUNT_OF_DAY))
    joined = attach(key_rows, daily_amounts, "day_key", ["sale_amount"], drop_missing=True)
    return joined.select("request_id", "pos", "request_key", "sale_amount")


def lookup_daily_orders(requests: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """numOrderOfDay: order count per requested day; unknown days are omitted."""
    key_rows = split_request_keys(calls_of(requests, ORDERS_OF_DAY))
    joined = attach(key_rows, daily_counts, "day_key", ["order_count"], drop_missing=True)
    return joined.select("request_id", "pos", "request_key", "order_count")


def daily_lookups(requests: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Both day functions in one join: amount for saleAmtOfDay, count for
    numOrderOfDay, the other measure null; unknown days omitted."""
    key_rows = split_request_keys(calls_of(requests, SALE_AMOUNT_OF_DAY, ORDERS_OF_DAY))
    right = daily_totals.select(F.col("day_key").alias("request_key"), "sale_amount", "order_count")
    joined = key_rows.join(right, "request_key", "inner")
    is_amount = F.col("fn") == SALE_AMOUNT_OF_DAY
    return joined.select(
        "request_id", "pos", "fn", "request_key",
        F.when(is_amount, F.col("sale_amount")).alias("sale_amount"),
        F.when(~is_amount, F.col("order_count")).alias("order_count"))


def region_hour_amounts_by_key(region_hour_totals: DataFrame) -> DataFrame:
    """Amounts summed again per joined key, since different groups can share one."""
    return (region_hour_totals.groupBy("region_hour_key")
            .agg(F.sum("sale_amount").cast(region_hour_totals.schema["sale_amount"].dataType)
                 .alias("sale_amount")))


def lookup_region_hour_sales(requests: DataFrame, region_hour_totals: DataFrame,
                             drop_missing: bool = False) -> DataFrame:
    """saleTotalAmtOfAddrAndHour: amount per requested key, misses kept as null
    unless ``drop_missing``."""
    key_rows = split_request_keys(calls_of(requests, SALE_AMOUNT_OF_REGION_HOUR))
    joined = attach(key_rows, region_hour_amounts_by_key(region_hour_totals),
                    "region_hour_key", ["sale_amount"], drop_missing)
    return joined.select("request_id", "pos", "request_key", "sale_amount")


def region_hour_key_amounts(orders: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Sales amount per region-hour key straight from orders.

    Summing the orders of a key equals summing the totals of the groups that
    share it. ``only`` (column ``region_hour_key``) restricts the sum to those
    keys with a semi-join before the aggregate.
    """
    keyed = orders.withColumn("region_hour_key", keys.region_hour_key(
        F.col("city"), F.col("province"), F.col("country"), keys.hour_key(F.col("ts_ms"))))
    if only is not None:
        keyed = keyed.join(only.select("region_hour_key"), "region_hour_key", "left_semi")
    return keyed.groupBy("region_hour_key").agg(
        F.sum("price").cast("decimal(28,2)").alias("sale_amount"))


def requested_region_hours(requests: DataFrame) -> DataFrame:
    """Distinct region-hour keys named by saleTotalAmtOfAddrAndHour calls."""
    key_rows = split_request_keys(calls_of(requests, SALE_AMOUNT_OF_REGION_HOUR))
    return key_rows.select(F.col("request_key").alias("region_hour_key")).distinct()


def lookup_region_hour_keys(requests: DataFrame, amounts_by_key: DataFrame,
                            drop_missing: bool = False) -> DataFrame:
    """saleTotalAmtOfAddrAndHour against amounts already summed per key."""
    key_rows = split_request_keys(calls_of(requests, SALE_AMOUNT_OF_REGION_HOUR))
    joined = attach(key_rows, amounts_by_key, "region_hour_key", ["sale_amount"], drop_missing)
    return joined.select("request_id", "pos", "request_key", "sale_amount")


def requested_product_windows(requests: DataFrame) -> DataFrame:
    """Distinct (product_name, window_end) probed by unitsOfProductLastMinute calls."""
    key_rows = split_request_keys(calls_of(requests, UNITS_OF_PRODUCT_LAST_MINUTE))
    return key_rows.select(F.col("request_key").alias("product_name"),
                           latest_window_end(F.col("requested_at")).alias("window_end")).distinct()


def latest_window_end(as_of: F.Column) -> F.Column:
    """End of the latest finished 20-second-aligned window at ``as_of`` (TIMESTAMP)."""
    as_of_ms = F.unix_millis(as_of)
    return F.timestamp_millis(as_of_ms - F.pmod(as_of_ms, F.lit(WINDOW_SLIDE_MS)))


def lookup_product_window(requests: DataFrame, sliding_counts: DataFrame) -> DataFrame:
    """unitsOfProductLastMinute: units of each named product in the window that
    ends at the latest 20-second boundary at or before the call time.

    Joined on (product_name, window_end): an equi-join on both, so only the
    one window per call is probed.
    """
    key_rows = (split_request_keys(calls_of(requests, UNITS_OF_PRODUCT_LAST_MINUTE))
                .withColumn("window_end", latest_window_end(F.col("requested_at"))))
    counts = sliding_counts.select(F.col("product_name").alias("request_key"),
                                   "window_start", "window_end", "units")
    joined = key_rows.join(counts, ["request_key", "window_end"], "inner")
    return joined.select("request_id", "pos", F.col("request_key").alias("product_name"),
                         "window_start", "window_end", "units")


def totals_as_of_calls(requests: DataFrame, sales: DataFrame,
                       keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Day and region-hour calls answered with the orders sent up to the time of each call.

    ``sales`` holds sums (``sale_amount``, ``order_count``) by ``day_key``, ``region_hour_key``
    and ``sent_at``. saleAmtOfDay and saleTotalAmtOfAddrAndHour give the amount, numOrderOfDay
    the count. Days without orders by then are omitted, such region-hours answered with null.

    A key's sales are added up minute by minute, and within the minute of a call up to the
    call. So neither a day's orders meet in one task, nor does each call meet each order. Only
    sales of a minute in which their own key was asked for are needed one by one.

    ``keep`` may store a result that is used again, and compute it at once. Its size is then
    known, so that a join with few keys does not shuffle the sales.
    """
    calls = keep(split_request_keys(calls_of(requests, SALE_AMOUNT_OF_DAY, ORDERS_OF_DAY, SALE_AMOUNT_OF_REGION_HOUR))
                 .withColumnRenamed("requested_at", "at").withColumn("minute", F.date_trunc("minute", "at")))
    of_region_hour = F.col("fn") == SALE_AMOUNT_OF_REGION_HOUR
    by_day = _sums_up_to_calls(calls.where(~of_region_hour), sales, "day_key", keep).where(F.col("orders") > 0)
    by_region_hour = _sums_up_to_calls(calls.where(of_region_hour), sales, "region_hour_key", keep)
    return by_day.unionByName(by_region_hour).select(
        "request_id", "pos", "fn", "request_key",
        F.when((F.col("fn") != ORDERS_OF_DAY) & (F.col("orders") > 0), F.col("amount")).cast(TOTAL).alias("sale_amount"),
        F.when(F.col("fn") == ORDERS_OF_DAY, F.col("orders")).alias("order_count"))


def _sums_up_to_calls(calls: DataFrame, sales: DataFrame, column: str, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each call's key (``request_key``, ``at``, ``minute``) with ``amount`` and ``orders`` of the
    sales that have it in ``column`` and were sent by then; 0 if there are none."""
    place = ["request_key", "minute"]
    sums = [F.sum("amount").cast(TOTAL).alias("amount"), F.sum("orders").alias("orders")]
    sold = sales.select(F.col(column).alias("request_key"), F.date_trunc("minute", "sent_at").alias("minute"),
                        F.col("sent_at").alias("at"), F.col("sale_amount").alias("amount"), F.col("order_count").alias("orders"))
    named = keep(calls.select("request_key").distinct())
    minutes = keep(named.join(sold, "request_key").groupBy(*place).agg(*sums))
    asked = calls.select(*place).distinct()
    shared = keep(asked.join(minutes, place, "left_semi"))

    # Rows of the same instant count as well: a range ends after its last equal row.
    in_minute = Window.partitionBy(*place).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("request_key").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (minutes.unionByName(asked, allowMissingColumns=True).groupBy(*place).agg(*sums)
               .select(*place, F.sum("amount").over(before).alias("amount_before"), F.sum("orders").over(before).alias("orders_before")))
    within = (shared.join(sold, place).unionByName(calls, allowMissingColumns=True)
              .withColumns({"amount": F.sum("amount").over(in_minute), "orders": F.sum("orders").over(in_minute)})
              .where(F.col("request_id").isNotNull()))
    total = lambda name: F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))
    return within.join(earlier, place).select(
        "request_id", "pos", "fn", "request_key", total("amount").alias("amount"), total("orders").alias("orders"))


# Which totals a lookup function reads.
KEY_KINDS = {
    SALE_AMOUNT_OF_DAY: "day",
    ORDERS_OF_DAY: "day",
    SALE_AMOUNT_OF_REGION_HOUR: "region_hour",
    UNITS_OF_PRODUCT_LAST_MINUTE: "product_window",
}


def key_kind(fn: F.Column) -> F.Column:
    """The kind of totals ``fn`` reads; null for an unknown function."""
    kind = F.lit(None).cast("string")
    for name, value in reversed(KEY_KINDS.items()):
        kind = F.when(fn == name, F.lit(value)).otherwise(kind)
    return kind


def probe_window_end_ms(fn: F.Column, requested_at: F.Column) -> F.Column:
    """Window end probed by a product lookup (epoch ms); 0 for other kinds."""
    as_of_ms = F.unix_millis(requested_at)
    return F.when(fn == UNITS_OF_PRODUCT_LAST_MINUTE,
                  as_of_ms - F.pmod(as_of_ms, F.lit(WINDOW_SLIDE_MS))).otherwise(F.lit(0))


def answerable_keys(orders: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Distinct ``(kind, key, window_end_ms)`` the published totals can answer.

    Each order contributes its day, its region-hour key and its product in
    each of its three sliding windows (by window end). ``only`` (same
    columns) keeps just those entries.

    Orders are first reduced to the distinct days, region-hours and 20-second
    slots of products, combined in every task before the shuffle. So the orders
    of a busy day never meet in one task.
    """
    ts = F.col("ts_ms")
    names = ["kind", "key", "slot_end_ms"]
    entry = lambda kind, key, slot_end: F.struct(*[c.alias(name) for c, name in zip(
        (F.lit(kind), key, slot_end.cast("bigint")), names)])
    sold = orders.select(F.inline(F.array(
        entry("day", keys.day_key(ts), F.lit(0)),
        entry("region_hour", keys.region_hour_key(F.col("city"), F.col("province"), F.col("country"),
                                                  keys.hour_key(ts)), F.lit(0)),
        entry("product_window", F.col("product_name"), ts - F.pmod(ts, F.lit(WINDOW_SLIDE_MS)) + F.lit(WINDOW_SLIDE_MS)),
    ))).distinct()

    def shifted(column: str, sign: int) -> F.Column:
        """The ends of a slot's windows, or of a window's slots; other kinds have none."""
        steps = range(0, WINDOW_LENGTH_MS, WINDOW_SLIDE_MS)
        return F.explode(F.when(F.col("kind") == "product_window", F.array(*[F.col(column) + F.lit(sign * s) for s in steps]))
                         .otherwise(F.array(F.col(column))))

    if only is None:
        return sold.select("kind", "key", shifted("slot_end_ms", 1).alias("window_end_ms")).distinct()
    wanted = only.select("kind", "key", "window_end_ms", shifted("window_end_ms", -1).alias("slot_end_ms"))
    return wanted.join(sold, names, "left_semi").select("kind", "key", "window_end_ms").distinct()
