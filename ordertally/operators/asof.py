"""As-of joins: the latest earlier row of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def attach_latest(rows: DataFrame, marks: DataFrame, key: list[str], at: str, same_time: bool) -> DataFrame:
    """Add ``latest``, the latest of ``marks`` with the same key that lies before each row.

    Both frames have the columns ``key`` and ``at`` (epoch milliseconds); ``latest`` is a struct of
    ``at`` and the other columns of ``marks``, null if there is none. If several marks share the
    time, the one with the largest columns counts. With ``same_time`` a mark of the row's own time
    counts too. Rows with a null in their key get null.

    Rows and marks are merged in time order within a day. What a day begins with is carried over
    from the days before, of which each has one row. So a frequent key is spread over its days.
    """
    values = [name for name in marks.columns if name not in key]
    day = F.floor(F.col(at) / DAY_MS)
    # At equal times, what comes first in the order is seen by what comes later.
    marked = marks.dropna(subset=key).select(
        *key, F.col(at).alias("_at"), day.alias("_day"), F.lit(0 if same_time else 1).alias("_turn"),
        F.struct(at, *[name for name in values if name != at]).alias("_mark"))
    asked = rows.select(*key, F.col(at).alias("_at"), day.alias("_day"), F.lit(1 if same_time else 0).alias("_turn"),
                        F.struct(*rows.columns).alias("_row"))
    both = marked.unionByName(asked, allowMissingColumns=True)
    earlier_in_day = (Window.partitionBy(*key, "_day").orderBy("_at", "_turn", "_mark")
                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier_days = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    last = lambda column: F.last(column, ignorenulls=True)
    days = (marked.groupBy(*key, "_day").agg(F.max("_mark").alias("_newest"))
            .unionByName(asked.select(*key, "_day").distinct(), allowMissingColumns=True)
            .groupBy(*key, "_day").agg(F.max("_newest").alias("_newest"))
            .select(*key, "_day", last("_newest").over(earlier_days).alias("_before")))
    filled = both.withColumn("_mark", last("_mark").over(earlier_in_day)).where(F.col("_row").isNotNull())
    return (filled.join(days, [*key, "_day"], "left")
            .select("_row.*", F.coalesce("_mark", "_before").alias("latest")))
