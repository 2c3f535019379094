"""Structured logging of streaming query health metrics, one line per micro-batch."""

import json
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

logger = logging.getLogger(__name__)


def summarize_batch(progress: StreamingQueryProgress) -> dict[str, object]:
    """Return a batch's input row count, duration, watermark, dropped late row count and state size."""
    return {
        "query": progress.name,
        "batch": progress.batchId,
        "input_rows": progress.numInputRows,
        "duration_ms": progress.batchDuration,
        "watermark": progress.eventTime.get("watermark"),
        "dropped_as_late": sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ),
        "state_bytes": sum(
            operator.memoryUsedBytes for operator in progress.stateOperators
        ),
    }


class ProgressLogger(StreamingQueryListener):
    """Logs each batch summary as JSON, at WARNING if late rows were dropped, as that would otherwise be silent."""

    def __init__(self):
        self._running: dict[UUID, str | None] = {}
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info(json.dumps({"query": event.name, "event": "started"}))
        with self._changed:
            self._running[event.runId] = event.name

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        summary = summarize_batch(event.progress)
        logger.log(
            logging.WARNING if summary["dropped_as_late"] else logging.INFO,
            json.dumps(summary),
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            log_entry = {
                "query": self._running.pop(event.runId, None),
                "event": "stopped",
                "error": event.exception,
            }
            logger.log(
                logging.ERROR if event.exception else logging.INFO,
                json.dumps(log_entry),
            )
            self._changed.notify_all()

    def drain(self, timeout_s: float = 10) -> None:
        """Wait until all queries are logged as stopped. Listener events are delivered asynchronously."""
        with self._changed:
            self._changed.wait_for(lambda: not self._running, timeout_s)


@contextmanager
def progress_logged(spark: SparkSession) -> Iterator[None]:
    """Log the progress of the session's streaming queries while the context is active."""
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.drain()
        spark.streams.removeListener(listener)
