"""Rows that running streams drop because they come too late.

Spark counts them in the progress of each micro-batch.  ``DropMonitor`` listens to
that progress:

    monitor = DropMonitor()
    spark.streams.addListener(monitor)

It warns of every batch that drops rows and keeps a total for each query.  A window
aggregate groups a batch's rows before it drops any, so rows of one group count once,
and it judges them by the watermark of the batch before.
``late.late_events`` finds the same events in the topic itself.
"""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql.streaming import StreamingQueryListener

log = logging.getLogger(__name__)


class DropMonitor(StreamingQueryListener):
    def __init__(self):
        #: Rows dropped so far, by query id.
        self.dropped: Counter[str] = Counter()
        #: The last batch reported, by query id.
        self.last_batch: dict[str, int] = {}
        #: Queries that have ended.
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        self.ended.discard(str(event.id))

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        query = str(progress.id)
        rows = sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
        self.last_batch[query] = progress.batchId
        if rows:
            self.dropped[query] += rows
            log.warning("%s dropped %d rows in batch %d behind the watermark %s", progress.name or query, rows,
                        progress.batchId, progress.eventTime.get("watermark"))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.id))
