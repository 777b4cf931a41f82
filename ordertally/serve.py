"""Run the live order job until it is stopped.

    python -m ordertally.serve /data/shop /data/service
    python -m ordertally.serve /data/shop /data/service --kafka broker:9092 --topic orders

Lookup calls are read from the folder's table ``lookup_requests``, orders from its table
``order_log`` or from Kafka. Both tables may grow while the job runs: new files are picked
up as they appear. Totals, answers, quarantine and checkpoints are kept under the second
folder; started again with it, the job goes on where it stopped.
"""

from __future__ import annotations

import argparse

from ordertally.session import build_session
from ordertally.sources import topic
from ordertally.streaming.service import OrderService


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ordertally.serve", description=__doc__.split("\n")[0])
    parser.add_argument("folder", help="folder holding the Parquet tables")
    parser.add_argument("root", help="shared folder for totals, answers and checkpoints")
    parser.add_argument("--kafka", help="bootstrap servers; the connector must be on the classpath")
    parser.add_argument("--topic", default="orders")
    parser.add_argument("--from-newest", action="store_true",
                        help="at the very first start, skip the messages that are there already")
    parser.add_argument("--versions", type=int, default=1000, help="stored versions of each total")
    parser.add_argument("--seconds", type=int, help="stop after this time instead of never")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    log = (topic.kafka_order_stream(spark, args.kafka, args.topic, start="earliest") if args.kafka
           else topic.table_stream(spark, args.folder, "order_log"))
    spark.streams.resetTerminated()
    queries = OrderService(spark, args.root, args.versions).start(
        log, topic.table_stream(spark, args.folder, "lookup_requests"), skip_backlog=args.from_newest)
    try:
        spark.streams.awaitAnyTermination(args.seconds)
    finally:
        for query in reversed(queries):  # calls wait for orders
            query.stop()


if __name__ == "__main__":
    main()
