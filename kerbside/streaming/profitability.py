"""Incrementally update the profitability table from streaming events and corrected claims."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnotnull, struct

from kerbside.jobs import claims as claim_jobs
from kerbside.jobs import reconciliation
from kerbside.operators import profitability, trips
from kerbside.operators.expenses import CLAIM_KEY
from kerbside.operators.profitability import VEHICLE_DAY_KEY
from kerbside.operators.rows import union_all
from kerbside.session import cached, side_by_side
from kerbside.streaming import ingest
from kerbside.streaming.runner import Batch, Stream
from kerbside.warehouse import Warehouse

# Marks the fares table as backfilled from all events stored before the stream started.
_BACKFILL_MARKER = "_taken-over"


def _extract_daily_fares(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.daily_fares.gathered(
        trips.daily_fares(trips.filter_trip_events(events))
    )


def _reconcile_fares(top_fares: DataFrame, claims: DataFrame) -> DataFrame:
    return profitability.compute_profitability(trips.revenue(top_fares), claims)


def load_history(events: DataFrame, claims: DataFrame, warehouse: Warehouse) -> None:
    """Backfill the event, expense, fare and profitability tables from the archives."""
    event_stats, _ = side_by_side(
        warehouse.spark,
        lambda: warehouse.events.append_load(
            ingest.with_ingestion_time(events), "archive"
        ),
        lambda: claim_jobs.store(claims, warehouse),
    )
    warehouse.event_receipts.add(event_stats.rows)
    fares = warehouse.daily_fares
    fares.recover()
    had_fares = bool(fares.partitions())
    _backfill_daily_fares(warehouse)
    # A single load has only the top fare per trip and day, so deduplicate only if loads existed.
    top_fares = trips.top_fares(fares.read()) if had_fares else fares.read()
    reconciliation.store(
        _reconcile_fares(top_fares, warehouse.expenses.read()), warehouse
    )


def _backfill_daily_fares(warehouse: Warehouse) -> None:
    fares = warehouse.daily_fares
    fares.append_load(
        _extract_daily_fares(warehouse.events.read(), warehouse), "history"
    )
    (fares.folder / _BACKFILL_MARKER).create()


def _recompute_vehicle_days(affected: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Recompute the affected vehicle-days, reading only their claim partitions and fare buckets."""
    days = collect_set(col("report_date").cast("string")).alias("days")
    stats = warehouse.daily_fares.tally(affected, days)
    keys = affected.select(*VEHICLE_DAY_KEY)
    fares = warehouse.daily_fares.read(stats.partitions).join(
        keys, VEHICLE_DAY_KEY, "left_semi"
    )
    claims = warehouse.expenses.read(stats.figures["days"])
    matched_claims = claims.join(keys.toDF(*CLAIM_KEY), list(CLAIM_KEY), "left_semi")
    return _reconcile_fares(trips.top_fares(fares), matched_claims)


def profitability_stream(
    telemetry_messages: DataFrame, expense_messages: DataFrame, warehouse: Warehouse
) -> Stream:
    """Store each batch's events and claims, then recompute the affected vehicle-days.

    Earnings come from a table of each trip's highest fare per day, so stored events are not read
    after the first batch backfills it. Both topics share one query, so each table has a single
    writer and no reconciliation is overwritten by one that started earlier.
    """
    fares = warehouse.daily_fares

    def process_batch(batch: Batch) -> None:
        if not (fares.folder / _BACKFILL_MARKER).exists():
            _backfill_daily_fares(warehouse)
        with cached(batch.rows) as batch_df:
            events = _unpack_struct(batch_df, "event")
            claims = _unpack_struct(batch_df, "claim")
            # This write populates the cache. A concurrent write would parse the messages again.
            ingest.store_events(batch, events, warehouse)
            _, fare_stats = side_by_side(
                warehouse.spark,
                lambda: batch.upsert(warehouse.expenses, claims),
                lambda: batch.append(fares, _extract_daily_fares(events, warehouse)),
            )
            trip_days = trips.filter_trip_events(events).select(
                "vehicle_id", trips.report_date()
            )
            with cached(
                trip_days.union(claims.select(*CLAIM_KEY)).distinct()
            ) as affected:
                reconciled = reconciliation.with_write_timestamp(
                    _recompute_vehicle_days(affected, warehouse)
                )
                upsert_stats = batch.upsert(warehouse.profitability, reconciled)
        warehouse.reconciliation_receipts.add(upsert_stats.rows)
        fares.tidy(fare_stats.partitions)

    sources = [
        _pack_struct(ingest.parse_events(telemetry_messages), "event"),
        _pack_struct(ingest.parse_claims(expense_messages), "claim"),
    ]
    return Stream("vehicle_profitability", union_all(sources), process_batch)


def _pack_struct(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(struct("*").alias(name))


def _unpack_struct(rows: DataFrame, name: str) -> DataFrame:
    return rows.filter(isnotnull(name)).select(f"{name}.*")
