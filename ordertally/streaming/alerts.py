"""Countries that sell far more or far less than usual, reported while the order stream runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ordertally import schemas
from ordertally.operators import records

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
GRACE_MS = 10 * 60_000  # an hour is judged so long after it ends
DAYS = 7  # days before that make up what is usual
TIMES = 3  # how many times more or less than usual is worth an alert

ALERTS = "country string, hour_ms long, orders long, usual_orders double, alert string"


class HourWatch(StatefulProcessor):
    """Judges one clock hour of one country, day after day.

    The state holds the orders of each of the last days. An hour with orders sets a timer for its
    own end and for the same hour of the next days, which may turn out silent.
    """

    def __init__(self, first_hour_ms: int):
        """Hours that start before ``first_hour_ms`` are not judged."""
        self.first_hour_ms = first_hour_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getMapState("counts", "hour_ms long", "orders long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for part in rows:
            for hour, orders in part["hour_ms"].value_counts().items():
                known = self.counts.containsKey((hour,))
                before = self.counts.getValue((hour,))[0] if known else 0
                self.counts.updateValue((hour,), (before + int(orders),))
                if not known:
                    for judged in range(hour, hour + DAYS * DAY_MS + 1, DAY_MS):
                        if judged >= self.first_hour_ms:
                            self.handle.registerTimer(judged + HOUR_MS + GRACE_MS)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        hour = expiredTimerInfo.getExpiryTimeInMs() - HOUR_MS - GRACE_MS
        counts = {h: n for (h,), (n,) in self.counts.iterator()}
        orders = counts.get(hour, 0)
        usual = sum(counts.get(hour - day * DAY_MS, 0) for day in range(1, DAYS + 1)) / DAYS
        for old in [h for h in counts if h <= hour - DAYS * DAY_MS]:
            self.counts.removeKey((old,))
        alert = "high" if orders > TIMES * usual else "low" if TIMES * orders < usual else None
        if usual and alert:
            yield pd.DataFrame({"country": [key[0]], "hour_ms": [hour], "orders": [orders], "usual_orders": [usual], "alert": [alert]})

    def close(self) -> None:
        pass


def unusual_hours(log_stream: DataFrame, first_sent: dt.datetime) -> DataFrame:
    """Alerts (``ALERTS``) on hours in which a country has over three times, or under a third of, the
    orders it had on average in the same hour of the seven days before.

    Every hour is judged once, ten minutes after it ends; orders sent later never count. The clock
    is the send time of the messages, so they have to come in its order. Watching begins seven days
    after ``first_sent``, the send time of the topic's first message.
    """
    orders = (records.accepted_orders(log_stream, dedupe=False).withWatermark("sent_at", "0 seconds")
              .dropDuplicatesWithinWatermark(schemas.MESSAGE_ID))
    hour = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(HOUR_MS))
    timely = orders.withColumn("hour_ms", hour).where(
        F.unix_micros("sent_at") < 1000 * (F.col("hour_ms") + HOUR_MS + GRACE_MS))
    first_hour = int(first_sent.timestamp() * 1000) + DAYS * DAY_MS
    return (timely.select("country", F.pmod("hour_ms", F.lit(DAY_MS)).alias("clock"), "hour_ms")
            .groupBy("country", "clock")
            .transformWithStateInPandas(HourWatch(first_hour), ALERTS, "Append", "EventTime"))
