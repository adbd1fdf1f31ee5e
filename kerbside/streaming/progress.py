"""Logging for streaming query lifecycle and progress events."""

import threading
from collections.abc import Collection

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from kerbside.journal import STREAMING_LOGGER

_STAGE = "processing"


def extract_batch_metrics(progress: StreamingQueryProgress) -> dict[str, object]:
    """Return a micro-batch's metrics. Spark counts late rows after partial aggregation."""
    return {
        "query": progress.name,
        "batch_id": progress.batchId,
        "input_rows": progress.numInputRows,
        "input_rows_per_second": progress.inputRowsPerSecond,
        "processed_rows_per_second": progress.processedRowsPerSecond,
        "batch_duration_ms": progress.batchDuration,
        "watermark": progress.eventTime.get("watermark"),
        "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
        "late_rows": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ),
    }


class ProgressLogger(StreamingQueryListener):
    """Logs the start, non-empty batches and termination of the named queries only."""

    def __init__(self, query_names: Collection[str]) -> None:
        self._wanted = set(query_names)
        self._name_of: dict[str, str] = {}
        self._ended = {name: threading.Event() for name in query_names}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name in self._wanted:
            self._name_of[str(event.runId)] = event.name
            STREAMING_LOGGER.info(
                _STAGE, "query_started", query=event.name, query_id=event.id
            )

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.runId) in self._name_of and event.progress.numInputRows:
            STREAMING_LOGGER.info(
                _STAGE, "query_progress", **extract_batch_metrics(event.progress)
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        name = self._name_of.get(str(event.runId))
        if name is None:
            return
        log_fields = {"query": name, "query_id": event.id}
        if event.exception:
            STREAMING_LOGGER.error(
                _STAGE, "query_terminated", event.exception, **log_fields
            )
        else:
            STREAMING_LOGGER.info(_STAGE, "query_terminated", **log_fields)
        self._ended[name].set()

    def flush(self, timeout_seconds: float = 10) -> None:
        """Wait for each started query's termination event, which Spark delivers asynchronously."""
        for name in list(self._name_of.values()):
            self._ended[name].wait(timeout_seconds)
