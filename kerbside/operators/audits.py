"""Data quality checks for telemetry: late events, duplicates, data loss and inconsistent trips."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lit,
    max_by,
    struct,
    try_subtract,
)

from kerbside.domain import (
    ALLOWED_LATENESS,
    ENROUTE,
    METRICS_WINDOW,
    ON_TRIP,
    STALE_AFTER,
)
from kerbside.functions import times
from kerbside.functions.numbers import percentiles
from kerbside.operators.rows import union_all
from kerbside.operators.sequences import (
    sample_for_slicing,
    pair_consecutive_rows,
    sum_consecutive_pairs,
    with_even_slices,
    with_max_before,
)
from kerbside.operators.telemetry import ARRIVAL_ORDER, EVENT_ORDER, clean
from kerbside.operators.trips import filter_trip_events

OFFSETS_PER_SLICE = 20_000


def window_end() -> Column:
    """Return the end of the metrics window that contains the event."""
    return times.period_end("event_timestamp", METRICS_WINDOW)


def late_events(
    raw: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the valid, deduplicated messages that arrived after their window closed.

    An event's watermark is the maximum event time among all earlier arrivals minus the allowed
    lateness, which requires a global running maximum. Arrivals come in bursts after an outage, so
    the feed is sliced by quantiles rather than fixed time intervals to avoid skew.
    """
    messages = (
        clean(raw).select(*ARRIVAL_ORDER, "vehicle_id", "event_timestamp").distinct()
    )
    arrivals = with_even_slices(messages, *ARRIVAL_ORDER, sample_for_slicing(raw))
    return (
        with_max_before(arrivals, [], ARRIVAL_ORDER, col("slice"), "event_timestamp")
        .select(
            "message_id",
            "vehicle_id",
            "event_timestamp",
            window_end().alias("window_end"),
            times.shift_timestamp("max_before", -allowed_lateness).alias("watermark"),
        )
        .filter(col("window_end") <= col("watermark"))
        .withColumn(
            "behind_seconds",
            times.elapsed("event_timestamp", "watermark", times.SECOND),
        )
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Summarize the distribution of event-to-arrival latency per UTC arrival date."""
    delay = times.elapsed("event_timestamp", "received_at", times.SECOND)
    return events.groupBy(times.utc_date("received_at").alias("received_date")).agg(
        count("*").alias("events"),
        count_if(delay > ALLOWED_LATENESS.total_seconds()).alias("over_ten_minutes"),
        *percentiles(delay, "seconds", 50, 95, 99),
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Return the event IDs that occur more than once.

    More rows than messages indicates replays, multiple messages indicate resends, and multiple
    variants indicate conflicting readings.
    """
    reading = struct("driver_id", "latitude", "longitude", "speed", "fare")
    return (
        events.groupBy("event_id")
        .agg(
            F.min("vehicle_id").alias("vehicle_id"),
            count("*").alias("row_count"),
            count_distinct("message_id").alias("messages"),
            count_distinct(reading).alias("variants"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(col("row_count") > 1)
    )


def offset_gaps(
    topics: dict[str, DataFrame], slice_size: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each topic partition."""
    messages = union_all(
        topic.select(
            lit(name).alias("topic_name"),
            "topic_partition",
            "topic_offset",
            "received_at",
        )
        for name, topic in topics.items()
    )
    keys = ["topic_name", "topic_partition"]
    offsets = messages.groupBy(*keys, "topic_offset").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    slice_key = floor(col("topic_offset") / slice_size)
    previous_offset = col("previous.topic_offset")
    current_offset = col("current.topic_offset")
    return (
        pair_consecutive_rows(offsets, keys, ["topic_offset"], slice_key)
        .filter(previous_offset + 1 < current_offset)
        .select(
            *keys,
            (previous_offset + 1).alias("first_missing"),
            (current_offset - 1).alias("last_missing"),
            try_subtract(current_offset - 1, previous_offset).alias("missing_messages"),
            col("previous.last_at").alias("before_at"),
            col("current.first_at").alias("after_at"),
        )
    )


def feed_outages(events: DataFrame, max_gap: timedelta = STALE_AFTER) -> DataFrame:
    """Return the periods longer than `max_gap` in which no valid event arrived from any vehicle.

    An outage cannot fit inside a time bucket of length `max_gap`, so only the first and last arrival
    in each bucket are needed.
    """
    buckets = events.groupBy(
        times.period_number("received_at", max_gap).alias("span")
    ).agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    return (
        pair_consecutive_rows(
            buckets, [], ["span"], times.period_number("first_at", times.DAY)
        )
        .selectExpr(
            "previous.last_at AS silent_since", "current.first_at AS resumed_at"
        )
        .filter(~times.is_within("silent_since", "resumed_at", max_gap))
        .withColumn(
            "silent_seconds", times.elapsed("silent_since", "resumed_at", times.SECOND)
        )
    )


def inconsistent_trips(
    events: DataFrame, event_sample: DataFrame | None = None
) -> DataFrame:
    """Return the trips with a fare decrease, a status reversal or more than one vehicle.

    Trips that are hot keys in `event_sample` are sliced by time and message to reduce skew.
    """
    event_sample = filter_trip_events(
        sample_for_slicing(events) if event_sample is None else event_sample
    )
    status_flags = [
        (col("status") == status).alias(status) for status in (ENROUTE, ON_TRIP)
    ]
    messages = filter_trip_events(events).select(
        "trip_id", "vehicle_id", *EVENT_ORDER, *status_flags, "fare"
    )
    messages = messages.distinct()
    readings = with_even_slices(
        messages.drop("vehicle_id"), *EVENT_ORDER, event_sample, "trip_id"
    )
    violations = {
        "fare_drops": expr("bigint(current.fare < previous.fare)"),
        "status_reversals": expr(f"bigint(previous.{ON_TRIP} AND current.{ENROUTE})"),
    }
    max_fare = F.max("current.fare").alias("max_fare")
    trip_stats = (
        sum_consecutive_pairs(
            readings, ["trip_id"], EVENT_ORDER, col("slice"), violations, [max_fare]
        )
        .groupBy("trip_id")
        .agg(
            F.sum("fare_drops").alias("fare_drops"),
            F.sum("status_reversals").alias("status_reversals"),
            F.max("max_fare").alias("max_fare"),
            max_by("last.fare", "last.slice").alias("last_fare"),
        )
    )
    # Counting the messages lets both branches reuse one shuffle, so the input is scanned once.
    message_counts = messages.groupBy("trip_id", "vehicle_id").count()
    vehicle_counts = message_counts.groupBy("trip_id").agg(
        count_if(col("count") > 0).alias("vehicles")
    )
    return (
        trip_stats.join(vehicle_counts, "trip_id")
        .filter("fare_drops > 0 OR status_reversals > 0 OR vehicles > 1")
        .select(
            "trip_id",
            "fare_drops",
            "status_reversals",
            "vehicles",
            "max_fare",
            "last_fare",
        )
    )
