"""Next-day hourly sales forecast per region from past region-hour totals.

The model is a multiplicative seasonal profile learned per region:

    forecast(region, day, hour) = level(region)
                                  x weekday_factor(region, weekday(day))
                                  x hour_share(region, hour)

* ``level``: median daily amount over the trailing ``level_days`` days; the
  median keeps one sale day from lifting every forecast;
* ``weekday_factor``: median daily amount on that weekday over the whole
  history, relative to the median of all days;
* ``hour_share``: the hour's part of the region's amount over the history.

Every figure is an aggregate over (region, day) or (region, hour) rows, so
the model is learned with grouped aggregations only; nothing per order
leaves the first aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions import keys
from ordertally.schemas import TOTAL

LEVEL_DAYS = 14


def hourly_region_amounts(orders: DataFrame, region: list[str]) -> DataFrame:
    """(region..., day, hour, amount, last_sent): sales per region, UTC day and hour of day,
    and when the last of these orders was sent."""
    ts = F.col("ts_ms")
    return (orders.withColumns({"day": F.to_date(keys.day_key(ts), "yyyyMMdd"),
                                "hour": F.hour(keys.wall_clock(ts)).cast("int")})
            .groupBy(*region, "day", "hour").agg(F.sum("price").alias("amount"), F.max("sent_at").alias("last_sent")))


def forecast_day(hourly: DataFrame, region: list[str], target: dt.date,
                 level_days: int = LEVEL_DAYS) -> DataFrame:
    """Hourly forecast of ``target`` from all days before it, for every region seen on them.

    ``history_days`` of a row tells on how many days its region had orders: the fewer, the
    less the forecast is worth.
    """
    past = hourly.where(F.col("day") < F.lit(target))
    daily = past.groupBy(*region, "day").agg(F.sum("amount").alias("day_amount"))
    level_from = target - dt.timedelta(days=level_days)
    level = (daily.where(F.col("day") >= F.lit(level_from)).groupBy(*region)
             .agg(F.percentile_approx("day_amount", 0.5).alias("level")))
    overall = (daily.groupBy(*region).agg(
        F.percentile_approx("day_amount", 0.5).alias("_all_median"),
        F.count(F.lit(1)).alias("history_days")))
    weekday = (daily.where(F.dayofweek("day") == F.dayofweek(F.lit(target))).groupBy(*region)
               .agg(F.percentile_approx("day_amount", 0.5).alias("_weekday_median")))
    shares = past.groupBy(*region, "hour").agg(F.sum("amount").alias("_hour_amount"))
    region_total = past.groupBy(*region).agg(F.sum("amount").alias("_region_amount"))
    factor = F.when(F.col("_all_median") > 0,
                    F.coalesce(F.col("_weekday_median"), F.col("_all_median")) / F.col("_all_median")
                    ).otherwise(F.lit(1))
    share = F.when(F.col("_region_amount") != 0, F.col("_hour_amount") / F.col("_region_amount")
                   ).otherwise(F.lit(0))
    model = (shares.join(region_total, region).join(level, region, "left")
             .join(overall, region).join(weekday, region, "left"))
    amount = F.coalesce(F.col("level"), F.col("_all_median")) * factor * share
    hour_ts = F.make_timestamp_ntz(F.lit(target.year), F.lit(target.month), F.lit(target.day),
                                   F.col("hour"), F.lit(0), F.lit(0))
    return model.select(
        *region, F.lit(target.strftime("%Y%m%d")).alias("forecast_day"),
        F.date_format(hour_ts, "yyyyMMddHH").alias("hour_key"),
        amount.cast("double").cast(TOTAL).alias("forecast_amount"),
        "history_days")
