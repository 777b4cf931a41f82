"""Sketch estimates against exact counts, and the forecast on a held-out day."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ordertally.operators import forecast
from ordertally.operators.records import with_day_key
from ordertally.plans.order_reports import orders


def test_forecast_beats_a_flat_guess_on_a_held_out_day(spark, medium_dir):
    o = orders(spark, medium_dir, "ts_ms", "sent_at", "price", "country")
    hourly = forecast.hourly_region_amounts(o, ["country"])
    held_out = hourly.agg(F.max("day")).first()[0] - dt.timedelta(days=1)
    predicted = forecast.forecast_day(hourly, ["country"], held_out)
    actual = (hourly.where(F.col("day") == F.lit(held_out))
              .select("country", F.date_format(F.make_timestamp_ntz(
                  F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.lit(0),
                  F.lit(0)), "yyyyMMddHH").alias("hour_key"), "amount"))
    joined = predicted.join(actual, ["country", "hour_key"], "full").fillna(0, ["amount"]) \
        .fillna(0, ["forecast_amount"])
    rows = joined.collect()
    model_error = sum(abs(float(r["forecast_amount"]) - float(r["amount"])) for r in rows)
    flat = sum(float(r["amount"]) for r in rows) / max(1, len(rows))
    flat_error = sum(abs(flat - float(r["amount"])) for r in rows)
    assert model_error < flat_error
