"""Running streaming jobs over what a source holds now, also with stops and failures on the way."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}
# Back-to-back micro-batches for a query that keeps running.
CONTINUOUS = {"processingTime": "0 seconds"}

Job = Callable[[dict], StreamingQuery]


def run_to_end(job: Job, restarts: int = 0) -> None:
    """Run a job until it has consumed everything available. If it fails, it is started again
    from its checkpoint, up to ``restarts`` times."""
    for left in range(restarts, -1, -1):
        query = job(AVAILABLE_NOW)
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            if not left:
                raise
        finally:
            query.stop()


def run_with_stops(job: Job, stops: int) -> None:
    """Run a job to the end, but first stop it ``stops`` times, each time after a micro-batch or
    when there is nothing left to read."""
    for _ in range(stops):
        query = job(CONTINUOUS)
        try:
            while query.isActive and not any(p.numInputRows for p in query.recentProgress):
                if query.recentProgress and not query.status["isDataAvailable"]:
                    break
                time.sleep(0.1)
        finally:
            query.stop()
    run_to_end(job)
