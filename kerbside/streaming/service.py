"""Select the streams to run in a deployment by name."""

import time
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from kerbside.jobs.compaction import compact_events
from kerbside.streaming import earnings, ingest, profitability, states
from kerbside.streaming.runner import Batch, Stream
from kerbside.warehouse import Warehouse

# The daily close needs the ingest streams. Routine queries also need vehicle state and earnings.
INGEST_STREAMS = ("telemetry_events", "fleet_metrics", "vehicle_expenses")
ESSENTIAL_STREAMS = (*INGEST_STREAMS, "vehicle_state", "fleet_earnings")

# This stream writes events and claims too, so it replaces their streams: one writer per table.
_LIVE_PROFIT_STREAM = "vehicle_profitability"
_REPLACED_BY_LIVE_PROFIT = {"telemetry_events", "vehicle_expenses"}


def choose_streams(
    telemetry: DataFrame,
    claims: DataFrame,
    warehouse: Warehouse,
    names: Sequence[str] = ESSENTIAL_STREAMS,
) -> list[Stream]:
    """Build the named streams from the telemetry and claim topic messages."""
    builders = {
        "telemetry_events": (ingest.event_stream, [telemetry]),
        "fleet_metrics": (ingest.metrics_stream, [telemetry]),
        "vehicle_expenses": (ingest.expense_stream, [claims]),
        "distinct_events": (ingest.distinct_event_stream, [telemetry]),
        "vehicle_state": (states.vehicle_state_stream, [telemetry]),
        "fleet_earnings": (earnings.earnings_stream, [telemetry]),
        _LIVE_PROFIT_STREAM: (profitability.profitability_stream, [telemetry, claims]),
    }
    if unknown := set(names) - set(builders):
        raise ValueError(
            f"no stream is called {min(unknown)}; there are {', '.join(builders)}"
        )
    if _LIVE_PROFIT_STREAM in names and (
        conflicting := _REPLACED_BY_LIVE_PROFIT & set(names)
    ):
        raise ValueError(
            f"{_LIVE_PROFIT_STREAM} runs in place of {' and '.join(sorted(conflicting))}"
        )
    selected = [builders[name] for name in dict.fromkeys(names)]
    return [build(*sources, warehouse) for build, sources in selected]


def with_compaction(
    stream: Stream, warehouse: Warehouse, interval: timedelta
) -> Stream:
    """Make the event table's writer periodically compact past date partitions between batches.

    Other streams are returned unchanged, so the table still has a single writer.
    """
    next_compaction_time = time.monotonic()

    def process_batch(batch: Batch) -> None:
        nonlocal next_compaction_time
        stream.store(batch)
        if time.monotonic() >= next_compaction_time:
            compact_events(warehouse, first_open_day=datetime.now(UTC).date())
            next_compaction_time = time.monotonic() + interval.total_seconds()

    writes_events = stream.name in ("telemetry_events", _LIVE_PROFIT_STREAM)
    return replace(stream, store=process_batch) if writes_events else stream
