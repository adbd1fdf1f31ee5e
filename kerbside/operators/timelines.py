"""Metrics over a vehicle's consecutive events: time in status, telemetry gaps and distance.

Unconfigured trackers share one vehicle id, which makes it a hot key, so no operator here sorts a
vehicle's events in one task. Each processes time slices separately and then merges the results.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    stack,
    struct,
    unix_micros,
    when,
)

from kerbside.domain import (
    IDLE,
    IDLE_ALERT_MINUTES,
    MAX_SILENCE,
    ON_TRIP,
    VEHICLE_STATUSES,
)
from kerbside.functions import geo, times
from kerbside.operators.rows import aggregate_by_id
from kerbside.operators.sequences import (
    preceding_frame,
    sample_for_slicing,
    cumulative_frame,
    sum_consecutive_pairs,
    with_even_slices,
)
from kerbside.operators.telemetry import EVENT_ORDER, status_ordinal
from kerbside.operators.trips import report_date
from kerbside.operators.vehicles import check_idle_threshold

MAX_PLAUSIBLE_KMH = 200
OVERCLAIM_FACTOR = 1.5

_BEGAN = "previous.event_timestamp"
_ENDED = "current.event_timestamp"


def _status_durations() -> dict[str, Column]:
    """Return an interval's microseconds per status, split into its end date and the day before."""
    start = unix_micros(_BEGAN)
    end = unix_micros(_ENDED)
    split_at = greatest(start, unix_micros(times.period_start(_ENDED, times.DAY)))
    interval_status = when(
        times.is_within(_BEGAN, _ENDED, MAX_SILENCE), col("previous.status_number")
    )
    durations = {"": end - split_at, "_the_day_before": split_at - start}
    return {
        status + suffix: when(interval_status == ordinal, duration)
        for ordinal, status in enumerate(VEHICLE_STATUSES, start=1)
        for suffix, duration in durations.items()
    }


def _aggregate_by_timestamp(
    events: DataFrame, sample_df: DataFrame | None, *aggregates: Column
) -> DataFrame:
    """Aggregate by vehicle and timestamp, slicing only the hot vehicle ids in `sample_df`."""
    per_timestamp = events.groupBy("vehicle_id", "event_timestamp").agg(*aggregates)
    sample_df = sample_for_slicing(events) if sample_df is None else sample_df
    # Timestamps are now unique per vehicle, so a constant tie-breaker is enough.
    full_df, sample_df = (
        df.withColumn("part", lit(0)) for df in (per_timestamp, sample_df)
    )
    return with_even_slices(
        full_df, "event_timestamp", "part", sample_df, "vehicle_id"
    ).drop("part")


def compute_time_in_status(
    events: DataFrame, sample_df: DataFrame | None = None
) -> DataFrame:
    """Compute minutes in each status and utilization (on-trip share) per vehicle and UTC day.

    A status lasts until the vehicle's next event. Gaps longer than `MAX_SILENCE` are excluded. Pass
    a sample of the events as `sample_df` if that is cheaper than sampling `events` directly.
    """
    last_status = max_by(status_ordinal(), "message_id").alias("status_number")
    per_timestamp = _aggregate_by_timestamp(events, sample_df, last_status)
    # Both terms are non-decreasing, so the sum changes when either does and no slice spans days.
    slice_of = times.period_number("event_timestamp", times.DAY) + col("slice")
    same_day_cols = ["report_date", *VEHICLE_STATUSES]
    previous_day_cols = [
        date_sub("report_date", 1),
        *[f"{s}_the_day_before" for s in VEHICLE_STATUSES],
    ]
    daily_durations = (
        sum_consecutive_pairs(
            per_timestamp,
            ["vehicle_id"],
            ["event_timestamp"],
            slice_of,
            _status_durations(),
        )
        .withColumn("report_date", times.utc_date("last.event_timestamp"))
        .select(
            "vehicle_id",
            stack(lit(2), *same_day_cols, *previous_day_cols).alias(*same_day_cols),
        )
        .groupBy("vehicle_id", "report_date")
        .agg(*[F.sum(status).alias(status) for status in VEHICLE_STATUSES])
    )
    total_micros = sum(map(col, VEHICLE_STATUSES))
    micros_per_minute = times.to_micros(times.MINUTE)
    return daily_durations.filter(total_micros > 0).select(
        "vehicle_id",
        "report_date",
        *[
            (col(status) / micros_per_minute).alias(f"{status}_minutes")
            for status in VEHICLE_STATUSES
        ],
        (col(ON_TRIP) / total_micros).alias("utilization"),
    )


def _leg_distance() -> dict[str, Column]:
    km = geo.great_circle_km(
        "previous.last_lat",
        "previous.last_lon",
        "current.first_lat",
        "current.first_lon",
    )
    is_plausible = km <= MAX_PLAUSIBLE_KMH * times.elapsed(_BEGAN, _ENDED, times.HOUR)
    return {
        "km": km
        * (times.is_within(_BEGAN, _ENDED, MAX_SILENCE) & is_plausible).cast("int")
    }


def compute_tracked_distance(
    events: DataFrame, sample_df: DataFrame | None = None
) -> DataFrame:
    """Sum the kilometres between consecutive positions per vehicle and UTC day.

    Legs that span a telemetry gap, cross midnight or imply an implausible speed are excluded.
    """
    group_keys = ["vehicle_id", "report_date"]
    positions = _aggregate_by_timestamp(
        events,
        sample_df,
        min_by("latitude", "message_id").alias("first_lat"),
        min_by("longitude", "message_id").alias("first_lon"),
        max_by("latitude", "message_id").alias("last_lat"),
        max_by("longitude", "message_id").alias("last_lon"),
    ).withColumn("report_date", report_date())
    slice_distances = sum_consecutive_pairs(
        positions, group_keys, ["event_timestamp"], col("slice"), _leg_distance()
    )
    return slice_distances.groupBy(*group_keys).agg(F.sum("km").alias("tracked_km"))


def distance_check(
    events: DataFrame, claims: DataFrame, sample_df: DataFrame | None = None
) -> DataFrame:
    """Compare each current claim's distance to the tracked one, which is null without telemetry."""
    daily_distances = compute_tracked_distance(events, sample_df)
    tracked = daily_distances.withColumnRenamed("report_date", "expense_date")
    return (
        claims.select(
            "vehicle_id", "expense_date", col("distance_covered").alias("claimed_km")
        )
        .join(tracked, ["vehicle_id", "expense_date"], "left")
        .withColumn(
            "overclaimed", col("claimed_km") > OVERCLAIM_FACTOR * col("tracked_km")
        )
    )


def find_telemetry_gaps(
    events: DataFrame, threshold: timedelta = MAX_SILENCE
) -> DataFrame:
    """Find gaps longer than `threshold` that began while a vehicle was enroute or on a trip.

    Slices are as long as the threshold, so every such gap crosses a slice boundary. Only the first
    and last event of each slice are needed, and the others are aggregated away before the shuffle.
    """
    slice_bounds = aggregate_by_id(
        events.withColumn("slice", times.period_number("event_timestamp", threshold)),
        ["vehicle_id", "slice"],
        F.min(struct(*EVENT_ORDER, "trip_id")).alias("first"),
        F.max(struct(*EVENT_ORDER, "trip_id", "status", "zone", "fare")).alias("last"),
    )
    previous_event = lag("last").over(Window.partitionBy("vehicle_id").orderBy("slice"))
    start = "earlier.event_timestamp"
    end = "first.event_timestamp"
    is_same_trip = nullif("earlier.trip_id", lit("")) == col("first.trip_id")
    return (
        slice_bounds.withColumn("earlier", previous_event)
        .filter(
            (col("earlier.status") != IDLE) & ~times.is_within(start, end, threshold)
        )
        .select(
            "vehicle_id",
            col(start).alias("gap_start"),
            col(end).alias("gap_end"),
            times.elapsed(start, end, times.MINUTE).alias("gap_minutes"),
            "earlier.trip_id",
            "earlier.zone",
            col("earlier.fare").alias("last_fare"),
            is_same_trip.eqNullSafe(True).alias("trip_resumed"),
        )
    )


def find_idle_episodes(
    events: DataFrame, threshold_minutes: float = IDLE_ALERT_MINUTES
) -> DataFrame:
    """Find all idle episodes, past or ongoing, that lasted strictly longer than the threshold.

    Slices are as long as the threshold, so an idle event can only exceed it before the first active
    event of its slice. Each slice is annotated with the vehicle's previous and next active
    timestamps, and only the idle events of slices that exceed the threshold are checked again.
    """
    check_idle_threshold(threshold_minutes)
    threshold = timedelta(minutes=threshold_minutes)
    slice_of = times.period_number("event_timestamp", max(threshold, times.MICROSECOND))
    sliced = events.withColumn("slice", slice_of)
    is_active = col("status") != IDLE
    sort_key = struct(*EVENT_ORDER)

    asc_window = Window.partitionBy("vehicle_id").orderBy("slice")
    desc_window = Window.partitionBy("vehicle_id").orderBy(desc("slice"))
    candidate_slices = (
        aggregate_by_id(
            sliced,
            ["vehicle_id", "slice"],
            F.min(when(is_active, sort_key)).alias("first_work"),
            F.max(when(is_active, col("event_timestamp"))).alias("last_work_at"),
            F.max(when(~is_active, col("event_timestamp"))).alias("last_idle_at"),
        )
        .withColumn(
            "idle_since", F.max("last_work_at").over(preceding_frame(asc_window))
        )
        .withColumn(
            "resumed_at",
            F.min("first_work.event_timestamp").over(cumulative_frame(desc_window)),
        )
        .filter(
            ~times.is_within("idle_since", "least(last_idle_at, resumed_at)", threshold)
        )
        .select("vehicle_id", "slice", "first_work", "idle_since", "resumed_at")
    )
    return (
        sliced.filter(~is_active)
        .join(candidate_slices, ["vehicle_id", "slice"])
        .filter(isnull("first_work") | (sort_key < col("first_work")))
        .filter(~times.is_within("idle_since", "event_timestamp", threshold))
        .groupBy("vehicle_id", "idle_since", "resumed_at")
        .agg(F.max(struct(*EVENT_ORDER, "zone")).alias("last"))
        .select(
            "vehicle_id",
            "idle_since",
            col("last.event_timestamp").alias("last_idle_at"),
            "last.zone",
            times.elapsed("idle_since", "last.event_timestamp", times.MINUTE).alias(
                "idle_minutes"
            ),
            "resumed_at",
        )
    )
