"""ordertally: order-stream analytics on Spark.

Parses an online shop's order topic into typed orders, keeps running sales
amounts and order counts (per day, per region and hour, per seller), counts
product sales over sliding one-minute windows, publishes those totals to
replay-safe tables, and answers multi-key lookup calls against them.

Every transform is a plain ``DataFrame -> DataFrame`` function built from
``pyspark.sql.functions``; the same code runs on a table and on a stream.
"""

from ordertally.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
