"""Batch and streaming fleet metrics per tumbling window, zone and time of day.

Aggregation has two stages. `aggregate_members` keeps one row per member (vehicle or trip) in each
window and is the only stateful stage when streaming. `compute_window_totals` counts those rows.
Keying the first stage by member avoids skew from a busy window or zone, and no join is needed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    when,
    window,
)

from kerbside.domain import METRICS_WINDOW, VEHICLE_STATUSES
from kerbside.functions import money, times
from kerbside.operators.telemetry import event_sort_key, status_ordinal

METRICS_KEY = ("window_start", "window_end", "zone", "time_of_day")


def aggregate_members(
    events: DataFrame, window_duration: timedelta, *extra_keys: str
) -> DataFrame:
    """Return each vehicle's last status and each trip's max fare by window, zone and time of day."""
    trip_flags = expr("explode(if(trip_id IS NULL, array(false), array(false, true)))")
    member_events = events.withColumn("is_trip", trip_flags).withColumns(
        {
            "member": expr("if(is_trip, trip_id, vehicle_id)"),
            "window_start": times.period_start("event_timestamp", window_duration),
        }
    )
    is_trip = col("is_trip")
    group_keys = [
        "window_start",
        "zone",
        "time_of_day",
        "is_trip",
        "member",
        *extra_keys,
    ]
    return member_events.groupBy(*group_keys).agg(
        max_by(status_ordinal(), when(~is_trip, event_sort_key())).alias(
            "status_number"
        ),
        F.max(when(is_trip, col("fare"))).alias("fare"),
    )


def aggregate_closed_window_members(
    events: DataFrame, window_duration: timedelta, watermark_delay: timedelta
) -> DataFrame:
    """Apply `aggregate_members` to a stream, emitting each window once the watermark passes its end.

    Spark's watermark starts at the Unix epoch and would drop events from a clock reset to before
    1970. Those events' windows close together with the first window of 1970 instead.
    """
    watermarked = (
        events.withColumn("clock", greatest("event_timestamp", lit(times.EPOCH)))
        .withWatermark("clock", times.format_interval(watermark_delay))
        .withColumn("window", window("clock", times.format_interval(window_duration)))
    )
    return aggregate_members(watermarked, window_duration, "window")


def compute_window_totals(
    window_members: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Compute vehicle counts by status, trips and earnings. Expects all members of each window."""
    window_end = times.shift_timestamp("window_start", window_duration).alias(
        "window_end"
    )
    return window_members.groupBy(
        "window_start", window_end, "zone", "time_of_day"
    ).agg(
        count_if(~col("is_trip")).alias("active_vehicles"),
        *[
            count_if(col("status_number") == ordinal).alias(f"{status}_vehicles")
            for ordinal, status in enumerate(VEHICLE_STATUSES, start=1)
        ],
        count_if("is_trip").alias("trips"),
        money.total("fare").alias("earnings"),
    )


def fleet_metrics(
    events: DataFrame, window_duration: timedelta = METRICS_WINDOW
) -> DataFrame:
    """Compute windowed fleet metrics for a batch of events.

    A vehicle or trip is counted in every window and zone where it appears, and a trip contributes
    its meter reading in each. These figures therefore don't sum to the fleet's revenue.
    """
    return compute_window_totals(
        aggregate_members(events, window_duration), window_duration
    )
