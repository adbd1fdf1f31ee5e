"""Vehicle location and status, based on the latest event for each vehicle."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    sequence,
    stack,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from kerbside import schemas
from kerbside.domain import IDLE, IDLE_ALERT_MINUTES, VEHICLE_STATUSES
from kerbside.functions import money, times
from kerbside.operators import trips
from kerbside.operators.rows import aggregate_by_id, last_per_key, union_all
from kerbside.operators.sequences import cumulative_frame
from kerbside.operators.telemetry import (
    EVENT_ORDER,
    count_by_status,
    event_sort_key,
    status_ordinal,
)

# Sketches keep the 2**13 smallest hashes: exact up to that cardinality, about 1% error above it.
_SKETCH_SIZE_LOG2 = 13


def get_latest_state(events: DataFrame) -> DataFrame:
    """Return each vehicle's latest driver, trip, status, position and speed by event time."""
    state_columns = (
        "driver_id",
        "trip_id",
        "status",
        "zone",
        "latitude",
        "longitude",
        "speed",
    )
    projected = events.select("vehicle_id", *state_columns, *EVENT_ORDER)
    return last_per_key(projected, ["vehicle_id"], EVENT_ORDER).drop("message_id")


def compute_last_seen(events: DataFrame) -> DataFrame:
    """Compute the last-seen time per vehicle, zone and status (at most 12 rows per vehicle)."""
    last_seen = events.groupBy("vehicle_id", "zone", "status").agg(
        F.max("event_timestamp").alias("last_seen_at"),
        max_by("message_id", event_sort_key()).alias("message_id"),
    )
    return last_seen.selectExpr(
        "*", f"if(status = '{IDLE}', NULL, last_seen_at) AS last_active_at"
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge `compute_last_seen` rows and prior results into one state per vehicle, with idle time.

    Both aggregates are maxima, so the result is unaffected by input order or duplicates.
    """
    merged = aggregate_by_id(
        states,
        ["vehicle_id"],
        expr("max(struct(last_seen_at, message_id, zone, status)) AS latest"),
        expr("max(last_active_at) AS last_active_at"),
    ).select("vehicle_id", "latest.*", "last_active_at")
    return _with_idle_minutes(merged)


def _with_idle_minutes(states: DataFrame) -> DataFrame:
    minutes_since_active = times.elapsed("last_active_at", "last_seen_at", times.MINUTE)
    return states.withColumn("idle_minutes", zeroifnull(minutes_since_active))


def aggregate_vehicles_and_trips(events: DataFrame) -> DataFrame:
    """Return each vehicle's latest event and each trip's highest-fare reading in a single scan."""
    candidates = trips.select_max_fare_candidates(
        trips.explode_vehicle_and_trip_rows(events),
        ["is_trip", "member", "zone"],
        max_by(status_ordinal(), "rank").alias("status_number"),
        expr(f"max(if(status = '{IDLE}', NULL, event_timestamp)) AS last_active_at"),
    )
    return aggregate_by_id(
        candidates,
        ["is_trip", "member"],
        F.max(struct(*trips.FARE_ORDER, "zone", "status_number")).alias("reading"),
        F.max("last_active_at").alias("last_active_at"),
    ).select(
        "is_trip",
        "member",
        *[f"reading.{name}" for name in (*trips.FARE_ORDER, "zone")],
        expr(f"array{VEHICLE_STATUSES}[reading.status_number - 1] AS status"),
        times.time_of_day("reading.event_timestamp").alias("time_of_day"),
        "last_active_at",
    )


def extract_vehicle_states(aggregated: DataFrame) -> DataFrame:
    """Extract vehicle rows from `aggregate_vehicles_and_trips`, matching `compute_idle_times`."""
    renames = {"member": "vehicle_id", "event_timestamp": "last_seen_at"}
    states = _with_idle_minutes(
        aggregated.filter("NOT is_trip").withColumnsRenamed(renames)
    )
    return states.selectExpr(*schemas.names(schemas.IDLE_TIME))


def extract_earnings(aggregated: DataFrame) -> DataFrame:
    """Return trip counts and unrounded earnings by zone and time of day.

    Expects the output of `aggregate_vehicles_and_trips`.
    """
    return (
        aggregated.filter("is_trip")
        .groupBy("zone", "time_of_day")
        .agg(*trips.trips_and_earnings())
    )


def compute_idle_times(events: DataFrame) -> DataFrame:
    """Compute each vehicle's idle time as of its latest event.

    Idle time is measured from the last non-idle event. It is 0 if the vehicle is not idle or has
    no non-idle events.
    """
    return merge_states(compute_last_seen(events)).selectExpr(
        *schemas.names(schemas.IDLE_TIME)
    )


def count_by_zone(states: DataFrame) -> DataFrame:
    """Count vehicles per zone, in total and by status. Expects one row per vehicle."""
    return states.groupBy("zone").agg(
        count("*").alias("active_vehicles"), *count_by_status("vehicles")
    )


def compute_state_by_zone(events: DataFrame) -> DataFrame:
    """Compute current vehicle counts per zone, with the fleet-wide idle percentage on each row."""
    zone_counts = count_by_zone(compute_idle_times(events))
    idle_percent = try_divide(100 * F.sum("idle_vehicles"), F.sum("active_vehicles"))
    fleet_summary = zone_counts.agg(
        collect_list(struct(*zone_counts.columns)).alias("zones"),
        idle_percent.alias("fleet_idle_percent"),
    )
    return fleet_summary.select(inline("zones"), "fleet_idle_percent")


def compute_utilization(events: DataFrame) -> DataFrame:
    """Compute current vehicle counts and idle ratio per zone, with total trips and earnings."""
    metric_exprs = (
        "if(is_trip, NULL, status) AS status",
        "bigint(is_trip) AS trips",
        "fare AS earnings",
    )
    return _aggregate_by_zone(
        aggregate_vehicles_and_trips(events).selectExpr("zone", *metric_exprs)
    )


def compute_utilization_from_states(
    states: DataFrame, earnings: DataFrame
) -> DataFrame:
    """Compute utilization from one state row per vehicle and per-zone trips and earnings."""
    return _aggregate_by_zone(union_all([states.select("zone", "status"), earnings]))


def _aggregate_by_zone(states_and_earnings: DataFrame) -> DataFrame:
    return (
        states_and_earnings.groupBy("zone")
        .agg(
            count("status").alias("active_vehicles"),
            *count_by_status("vehicles"),
            F.round(avg(expr(f"int(status = '{IDLE}')")), 4).alias("idle_ratio"),
            zeroifnull(F.sum("trips")).alias("trips"),
            money.total("earnings").alias("earnings"),
        )
        .filter(col("active_vehicles") > 0)
    )


def check_idle_threshold(minutes: float) -> None:
    if not minutes >= 0:
        raise ValueError(f"the idle threshold must be 0 minutes or more, not {minutes}")


def idle_alerts(
    events: DataFrame, threshold_minutes: float = IDLE_ALERT_MINUTES
) -> DataFrame:
    """Return vehicles idle strictly longer than the threshold, with their count on each row."""
    return find_idle_alerts_from_states(compute_idle_times(events), threshold_minutes)


def find_idle_alerts_from_states(
    states: DataFrame, threshold_minutes: float = IDLE_ALERT_MINUTES
) -> DataFrame:
    """Return the same alerts as `idle_alerts`, given the output of `compute_idle_times`."""
    check_idle_threshold(threshold_minutes)
    over_threshold = states.filter(col("idle_minutes") > threshold_minutes)
    return over_threshold.select(
        "vehicle_id",
        "zone",
        "status",
        "last_seen_at",
        col("last_active_at").alias("idle_since"),
        F.round("idle_minutes", 1).alias("idle_minutes"),
        over_threshold.agg(count("*")).scalar().alias("vehicles_idle_too_long"),
    )


def build_state_history(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Build snapshots of vehicle counts by zone and status at each full hour from `start` to `end`.

    Avoids a cross join of vehicles and snapshots: each state change emits +1 for the new zone and
    status and -1 for the previous ones, and the counts are running sums of those deltas. A vehicle
    has at most one change per snapshot, which bounds its window partition at any event volume.
    """
    adjusted_timestamp = f"greatest(event_timestamp, {times.timestamp_literal(start)}) - INTERVAL 1 MICROSECOND"
    last_hour = times.period_number(times.timestamp_literal(end), times.HOUR)
    snapshot_events = events.select(
        "vehicle_id",
        (times.period_number(adjusted_timestamp, times.HOUR) + 1).alias("hour"),
        struct("zone", "status").alias("state"),
        *EVENT_ORDER,
    ).filter(col("hour") <= last_hour)

    previous_state = lag("state").over(Window.partitionBy("vehicle_id").orderBy("hour"))
    deltas = (
        last_per_key(snapshot_events, ["vehicle_id", "hour"], EVENT_ORDER)
        .withColumn("left_behind", previous_state)
        .select("hour", stack(lit(2), "state", lit(1), "left_behind", lit(-1)))
        .toDF("hour", "state", "change")
        .filter(isnotnull("state"))
        .groupBy("hour", col("state.zone").alias("zone"))
        .agg(
            *[
                F.sum(when(col("state.status") == s, col("change")).otherwise(0)).alias(
                    s
                )
                for s in VEHICLE_STATUSES
            ]
        )
    )

    zone_window = Window.partitionBy("zone").orderBy("hour")
    count_columns = [f"{status}_vehicles" for status in VEHICLE_STATUSES]
    running_counts = deltas.select(
        "zone",
        sequence("hour", coalesce(lead("hour").over(zone_window) - 1, last_hour)).alias(
            "hours"
        ),
        *[
            F.sum(s).over(cumulative_frame(zone_window)).alias(f"{s}_vehicles")
            for s in VEHICLE_STATUSES
        ],
    )
    return (
        running_counts.withColumn("hour", explode("hours"))
        .select(
            timestamp_micros(col("hour") * times.to_micros(times.HOUR)).alias(
                "snapshot_at"
            ),
            "zone",
            sum(col(name) for name in count_columns).alias("active_vehicles"),
            *count_columns,
        )
        .filter(col("active_vehicles") > 0)
    )


def estimate_distinct_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct vehicles, drivers and trips by day and zone, with all subtotals.

    Sketches are built once per day and zone, then merged for the subtotals. A theta sketch depends
    only on the set of values, so estimates are unaffected by input order or duplicates.
    """
    id_columns = {"vehicles": "vehicle_id", "drivers": "driver_id", "trips": "trip_id"}
    sketches = events.groupBy(trips.report_date(), "zone").agg(
        count("*").alias("events"),
        *[
            theta_sketch_agg(nullif(column, lit("")), _SKETCH_SIZE_LOG2).alias(name)
            for name, column in id_columns.items()
        ],
    )
    estimates = sketches.cube("report_date", "zone").agg(
        F.sum("events").alias("events"),
        *[
            theta_sketch_estimate(theta_union_agg(name, _SKETCH_SIZE_LOG2)).alias(name)
            for name in id_columns
        ],
    )
    return estimates.select(
        coalesce(col("report_date").cast("string"), lit("all")).alias("period"),
        coalesce("zone", lit("all")).alias("zone"),
        "events",
        *id_columns,
    )
