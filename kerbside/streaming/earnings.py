"""Live trip counts and earnings by zone and time of day, including trips in progress.

Each trip contributes its best fare reading so far, so an update must retract it from its previous
group. The stream is stateless: the best readings are stored in a table bucketed by trip. Each
micro-batch looks up its trips, applies the deltas to the totals and appends the updated readings.
Historical events are never read, and unaffected trips are neither re-aggregated nor rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from kerbside.functions import money
from kerbside.operators import trips
from kerbside.session import cached
from kerbside.streaming.ingest import parse_events
from kerbside.streaming.runner import Batch, Stream
from kerbside.warehouse import Warehouse

_EARNINGS_KEY = ("zone", "time_of_day")


def earnings_stream(messages: DataFrame, warehouse: Warehouse) -> Stream:
    """Maintain each trip's best fare reading and the totals across all trips.

    The totals are written first and tagged with the batch label, so a retry does not double count.
    """
    readings_table = warehouse.best_readings
    totals_table = warehouse.earnings

    def process_batch(batch: Batch) -> None:
        readings_table.recover()
        with cached(trips.best_readings(batch.rows, *_EARNINGS_KEY)) as readings:
            buckets = readings_table.tally(readings).partitions
            if not buckets:
                return
            existing = readings_table.read(buckets).join(
                readings.select("trip_id"), "trip_id", "left_semi"
            )
            with cached(
                _find_fare_updates(readings, readings_table.condense(existing))
            ) as updates:
                if totals_table.label() != batch.label:
                    batch.replace(
                        totals_table, _apply_fare_updates(totals_table.read(), updates)
                    )
                batch.append(readings_table, readings_table.gathered(updates))
        readings_table.tidy(buckets)

    return Stream("fleet_earnings", parse_events(messages), process_batch)


def _find_fare_updates(readings: DataFrame, existing: DataFrame) -> DataFrame:
    """Return readings that supersede their trip's `earlier` one, which is null for a new trip."""
    reading = struct(*trips.FARE_ORDER, *_EARNINGS_KEY)
    joined = readings.join(
        existing.select("trip_id", reading.alias("earlier")), "trip_id", "left"
    )
    return joined.filter(isnull("earlier") | (reading > col("earlier")))


def _apply_fare_updates(totals: DataFrame, updates: DataFrame) -> DataFrame:
    addition = "zone, time_of_day, 1L, fare"
    retraction = "earlier.zone, earlier.time_of_day, -1L, -earlier.fare"
    return (
        totals.union(updates.selectExpr(f"stack(2, {addition}, {retraction})"))
        .groupBy(*_EARNINGS_KEY)
        .agg(F.sum("trips").alias("trips"), money.total("earnings").alias("earnings"))
        .filter(col("trips") > 0)
    )


def current_earnings(warehouse: Warehouse) -> DataFrame:
    """Return the totals as of the last completed batch, with earnings rounded to cents."""
    return warehouse.earnings.read().withColumn(
        "earnings", money.round_to_cents("earnings")
    )
