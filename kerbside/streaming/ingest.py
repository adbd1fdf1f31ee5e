"""Streams that ingest the telemetry and expense topics into event, metrics and expense tables.

Invalid messages are dropped. A batch with no remaining rows writes no files and is not logged.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    xxhash64,
)

from kerbside.domain import ALLOWED_LATENESS, METRICS_WINDOW
from kerbside.functions import times
from kerbside.operators import expenses, telemetry, windows
from kerbside.session import broadcast_limit, cached
from kerbside.sinks.database import JdbcSink
from kerbside.sinks.ledgers import LoadPartitionedTable
from kerbside.sinks.tables import Tally
from kerbside.streaming.runner import Batch, Stream
from kerbside.warehouse import Warehouse

# Name of the observed metrics that report the late event count in a query's progress.
LATENESS = "lateness"

_HASH_BYTES = 8


def parse_events(messages: DataFrame) -> DataFrame:
    return telemetry.clean(telemetry.decode(messages))


def parse_claims(messages: DataFrame) -> DataFrame:
    return expenses.get_valid_claims(
        expenses.decode(messages), expenses.ClaimSource.TOPIC
    )


def with_ingestion_time(events: DataFrame) -> DataFrame:
    """Add the `processed_at` ingestion timestamp that the event table expects."""
    return events.withColumn("processed_at", current_timestamp())


def store_events(batch: Batch, events: DataFrame, warehouse: Warehouse) -> None:
    """Append a batch's events to the event table and record the row count in a write receipt."""
    warehouse.event_receipts.add(
        batch.append(warehouse.events, with_ingestion_time(events)).rows
    )


def event_stream(messages: DataFrame, warehouse: Warehouse) -> Stream:
    """Append every valid message to the event table, regardless of lateness."""

    def process_batch(batch: Batch) -> None:
        store_events(batch, batch.rows, warehouse)

    return Stream("telemetry_events", parse_events(messages), process_batch)


def database_stream(
    messages: DataFrame, database: JdbcSink, table: str = "telemetry_events"
) -> Stream:
    """Write every valid message to a database table with at-least-once delivery."""

    def write_events(events: DataFrame) -> Tally:
        with cached(events):
            stats = Tally(events.count())
            if stats.rows:
                database.append(with_ingestion_time(events), table)
        return stats

    def process_batch(batch: Batch) -> None:
        batch.logged("write", f"database.{table}", lambda: write_events(batch.rows))

    return Stream("database_events", parse_events(messages), process_batch)


def metrics_stream(
    messages: DataFrame,
    warehouse: Warehouse,
    window: timedelta = METRICS_WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    closed_until: datetime | None = None,
) -> Stream:
    """Upsert each window's metrics once the latest valid event is `lateness` past the window end.

    The state store holds only the members of open windows. A window's members are all emitted in
    the same batch, so aggregating them needs no further state. If `closed_until` is set to the
    watermark the stream resumes from, it reports `events` and `late` counts as observed metrics.
    """
    events = parse_events(messages)
    if closed_until:
        late_count = count_if(
            times.period_end("event_timestamp", window) <= lit(closed_until)
        )
        events = events.observe(
            LATENESS, count("*").alias("events"), late_count.alias("late")
        )
    closed_members = windows.aggregate_closed_window_members(events, window, lateness)

    def process_batch(batch: Batch) -> None:
        batch.upsert(
            warehouse.fleet_metrics, windows.compute_window_totals(batch.rows, window)
        )

    return Stream("fleet_metrics", closed_members, process_batch)


def expense_stream(messages: DataFrame, warehouse: Warehouse) -> Stream:
    """Upsert the most recently received valid claim for each vehicle and day."""

    def process_batch(batch: Batch) -> None:
        batch.upsert(warehouse.expenses, batch.rows)

    return Stream("vehicle_expenses", parse_claims(messages), process_batch)


def distinct_event_stream(messages: DataFrame, warehouse: Warehouse) -> Stream:
    """Deduplicate events by ID, keeping the first message no matter how late duplicates arrive.

    No watermark can bound that delay, so the stream is stateless and deduplicates against the
    table. An event ID determines its timestamp, so a batch scans only the hours it affects.
    """
    table = warehouse.distinct_events

    def process_batch(batch: Batch) -> None:
        table.recover()
        with cached(table.condense(batch.rows)) as events:
            if hours := _count_events_per_hour(events, table):
                _upsert_first_arrivals(batch, events, table, hours)

    return Stream("distinct_events", parse_events(messages), process_batch)


def _count_events_per_hour(
    events: DataFrame, table: LoadPartitionedTable
) -> dict[str, int]:
    hour = times.period_start("event_timestamp", times.HOUR).alias("event_timestamp")
    counts = collect_list(struct(table.partitioning.column, "count")).alias("counts")
    return dict(
        table.tally(events.groupBy(hour).count().coalesce(1), counts).figures["counts"]
    )


def _upsert_first_arrivals(
    batch: Batch, events: DataFrame, table: LoadPartitionedTable, hours: dict[str, int]
) -> None:
    """Append new events, and replace stored ones whose incoming duplicate arrived earlier."""
    stored_hours = {hour: hours[hour] for hour in table.partitions() if hour in hours}
    with _find_duplicate_candidates(batch, events, table, stored_hours) as candidates:
        batch.append(
            table, table.gathered(events.join(candidates, "event_id", "left_anti"))
        )
        if stored_hours:
            updates = events.join(candidates, "event_id").filter(
                _arrival_sort_key() < col("known")
            )
            batch.logged("upsert", table.name, lambda: table.amend(updates, "event_id"))
    table.tidy(hours)


def _arrival_sort_key() -> Column:
    return struct(*telemetry.ARRIVAL_ORDER)


@contextmanager
def _find_duplicate_candidates(
    batch: Batch, events: DataFrame, table: LoadPartitionedTable, hours: dict[str, int]
) -> Iterator[DataFrame]:
    """Yield the ID, load and arrival order (`known`) of stored events matching a batch ID hash.

    Duplicates are rare. Prefiltering on short hashes leaves few candidates to compare by full ID,
    so Spark can broadcast them regardless of batch size. Low-volume hours are scanned once against
    the batch's hashes. High-volume hours have too many hashes to broadcast, so an extra scan
    narrows them down first, which avoids shuffling full IDs.
    """
    id_hash = xxhash64("event_id").alias("id_hash")

    def build_join_inputs(partitions: list[str]) -> tuple[DataFrame, DataFrame]:
        stored = table.read_without(batch.label, partitions)
        existing = stored.select(
            id_hash, "event_id", "load", _arrival_sort_key().alias("known")
        )
        return existing, table.falling_into(events, partitions).select(id_hash)

    low_volume, high_volume = _split_hours_by_volume(
        hours, broadcast_limit(events.sparkSession) // _HASH_BYTES
    )
    existing, hashes = build_join_inputs(low_volume)
    candidates = existing.join(broadcast(hashes), "id_hash", "left_semi")
    with ExitStack() as stack:
        if high_volume:
            existing, hashes = build_join_inputs(high_volume)
            matched = table.set_aside(
                hashes.join(existing.select("id_hash"), "id_hash")
            )
            candidates = candidates.union(
                existing.join(stack.enter_context(matched), "id_hash", "left_semi")
            )
        # With no hours, skip staging: Spark knows the result is empty and optimizes the joins away.
        yield stack.enter_context(table.set_aside(candidates)) if hours else candidates


def _split_hours_by_volume(
    hours: dict[str, int], max_events: int
) -> tuple[list[str], list[str]]:
    """Split hours into the lowest-volume ones, up to `max_events` in total, and the rest."""
    sorted_hours = sorted(hours, key=hours.get)
    split_index = sum(
        total <= max_events for total in accumulate(map(hours.get, sorted_hours))
    )
    return sorted_hours[:split_index], sorted_hours[split_index:]
