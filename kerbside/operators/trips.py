"""Trip and earnings aggregations.

An event's fare is a cumulative meter reading, so a trip's fare is its maximum reading and fares are
never summed across events. Idle events repeat the last reading but have no trip id.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    nullif,
    pmod,
    struct,
    try_divide,
    unix_micros,
    when,
)

from kerbside.domain import METRICS_WINDOW, ON_TRIP, UNKNOWN
from kerbside.functions import money, times
from kerbside.functions.numbers import percentiles
from kerbside.operators.rows import aggregate_by_id, last_per_key, union_all
from kerbside.operators.telemetry import EVENT_ORDER

# A trip's final fare comes from its last reading in this sort order.
FARE_ORDER = ("fare", *EVENT_ORDER)

# Cent amounts below this limit can be packed into 18 digits with the microsecond of the day.
_PACKED_CENTS = 10**7


def filter_trip_events(events: DataFrame) -> DataFrame:
    """Return the events whose trip id is neither null nor empty."""
    return events.filter(col("trip_id") != "")


def explode_vehicle_and_trip_rows(events: DataFrame) -> DataFrame:
    """Explode each event into a vehicle row with a null fare and, if it has a trip, a trip row.

    `member` holds the vehicle id or trip id. This lets one aggregation in `FARE_ORDER`, over one
    scan, find both the latest event per vehicle and the highest-fare reading per trip.
    """
    is_trip = expr("explode(if(trip_id != '', array(false, true), array(false)))")
    member_id = expr("if(is_trip, trip_id, vehicle_id)")
    fare = expr("if(is_trip, fare, NULL)")
    return events.withColumn("is_trip", is_trip).withColumns(
        {"member": member_id, "fare": fare}
    )


def select_max_fare_candidates(
    readings: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Reduce each key to a few candidate readings that include its maximum in `FARE_ORDER`.

    The maximum of a struct needs a sort aggregation, while that of a number can use a hash
    aggregation. So a day's readings are compared by one numeric key, `rank`, which packs cents,
    time and message id. Fares that can't be packed are compared only with equal fares.
    `aggregates` are computed over all readings in a candidate's group, and may reference `rank`.
    """
    cents = money.to_exact_cents("fare")
    micros = unix_micros("event_timestamp")
    is_packable = F.abs(cents) < _PACKED_CENTS
    micros_per_day = lit(times.to_micros(times.DAY))
    helper_cols = {
        "packed_day": when(is_packable, times.utc_date("event_timestamp")),
        "other_fare": when(is_packable, None).otherwise(col("fare")),
        "height": when(
            is_packable, cents * micros_per_day + pmod(micros, micros_per_day)
        ).otherwise(micros),
    }
    rank_expr = f"CAST(height AS DECIMAL(18, 0)) * {2**65}BD + coalesce(message_id, {-(2**64)}BD)"
    return (
        readings.withColumns(helper_cols)
        .withColumn("rank", expr(rank_expr))
        .groupBy(*keys, "packed_day", "other_fare")
        .agg(
            F.max("fare").alias("fare"),
            max_by("event_timestamp", "height").alias("event_timestamp"),
            max_by("message_id", "rank").alias("message_id"),
            *aggregates,
        )
        .drop(*helper_cols)
    )


def report_date() -> Column:
    return times.utc_date("event_timestamp").alias("report_date")


def trips_and_earnings(prefix: str = "") -> list[Column]:
    """Return count and sum aggregates over the column <prefix>fare. Expects one row per trip."""
    fare_col = f"{prefix}fare"
    return [
        count(fare_col).alias(f"{prefix}trips"),
        money.total(fare_col).alias(f"{prefix}earnings"),
    ]


def _highest_fare() -> Column:
    """Return the maximum fare of a group with one trip id, or null for events without a trip."""
    return expr("max(if(trip_id != '', fare, NULL)) AS fare")


def best_readings(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each trip's highest-fare event, keeping the trip id, `FARE_ORDER` and `extra_cols`."""
    readings = filter_trip_events(events).select("trip_id", *FARE_ORDER, *extra_cols)
    return last_per_key(readings, ["trip_id"], FARE_ORDER)


def get_final_fares(events: DataFrame) -> DataFrame:
    """Return each trip's final fare, with the vehicle, zone and time of that reading."""
    extra_cols = ("vehicle_id", "zone", "time_of_day")
    return best_readings(events, *extra_cols).select(
        "trip_id", *extra_cols, "fare", "event_timestamp"
    )


def aggregate_earnings(events: DataFrame, *labels: str) -> DataFrame:
    """Aggregate trips and unrounded earnings by the `labels` columns of each final-fare event."""
    return best_readings(events, *labels).groupBy(*labels).agg(*trips_and_earnings())


def fleet_earnings(events: DataFrame) -> DataFrame:
    """Count trips and sum their final fares by zone and time of day, rounding totals to cents."""
    earnings = aggregate_earnings(events, "zone", "time_of_day")
    return earnings.withColumn("earnings", money.round_to_cents("earnings"))


def compute_fare_percentiles(events: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and maximum final fare of paid trips by zone and time of day."""
    paid_trips = best_readings(events.filter(col("fare") > 0), "zone", "time_of_day")
    return paid_trips.groupBy("zone", "time_of_day").agg(
        count("*").alias("trips"),
        F.max("fare").alias("max_fare"),
        *percentiles("fare", "fare", 50, 90, 99),
    )


def top_fares(fares: DataFrame) -> DataFrame:
    """Return the maximum fare per vehicle, `report_date` and trip."""
    return fares.groupBy("vehicle_id", "report_date", "trip_id").agg(_highest_fare())


def daily_fares(events: DataFrame) -> DataFrame:
    """Apply `top_fares` to events, using each event's UTC date as its `report_date`."""
    return top_fares(events.withColumn("report_date", report_date()))


def revenue(fares: DataFrame) -> DataFrame:
    """Aggregate the output of `top_fares` into trips and earnings per vehicle and day."""
    return fares.groupBy("vehicle_id", "report_date").agg(*trips_and_earnings())


def compute_daily_activity(events: DataFrame) -> DataFrame:
    """Compute trips and earnings for each vehicle and UTC day with at least one event.

    Days are independent: a trip that spans midnight counts on both days, each with that day's
    highest reading. Grouping by trip first distributes a hot vehicle id across all tasks.
    """
    return revenue(daily_fares(events))


def compute_daily_revenue(events: DataFrame) -> DataFrame:
    """Return `compute_daily_activity` for the vehicle-days with at least one trip."""
    return compute_daily_activity(filter_trip_events(events))


def _hour_start() -> Column:
    return times.period_start("event_timestamp", times.HOUR).alias("hour_start")


def compute_hourly_demand(events: DataFrame) -> DataFrame:
    """Compute trips and earnings by the hour and zone in which each final fare was recorded."""
    return (
        best_readings(events, "zone")
        .groupBy(_hour_start(), "zone")
        .agg(*trips_and_earnings())
    )


def compute_hourly_activity(events: DataFrame) -> DataFrame:
    """Compute reporting vehicles, trips, earnings and trips per vehicle for each hour and zone."""
    exploded = explode_vehicle_and_trip_rows(events).select(
        "is_trip", "member", _hour_start(), "zone", *FARE_ORDER
    )
    candidates = select_max_fare_candidates(
        exploded, ["is_trip", "member", "hour_start", "zone"]
    )
    # Count a vehicle in every hour and zone in which it reports, but count each trip only once.
    keyed_candidates = candidates.selectExpr(
        "*", "if(is_trip, NULL, struct(hour_start, zone)) AS place"
    )
    return (
        last_per_key(keyed_candidates, ["is_trip", "member", "place"], FARE_ORDER)
        .groupBy("hour_start", "zone")
        .agg(count_if(~col("is_trip")).alias("vehicles"), *trips_and_earnings())
        .withColumn("trips_per_vehicle", col("trips") / col("vehicles"))
    )


def compute_milestones(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute dispatch time, fare, wait and ride time, `pickup` and `dropoff` per vehicle and trip.

    `pickup` and `dropoff` are the first and last on_trip events, as structs that include
    `extra_cols`. Both are null for a trip that never picked up a passenger.
    """
    on_trip_event = when(col("status") == ON_TRIP, struct(*EVENT_ORDER, *extra_cols))
    pickup_at = "pickup.event_timestamp"
    dropoff_at = "dropoff.event_timestamp"
    return aggregate_by_id(
        filter_trip_events(events),
        ["vehicle_id", "trip_id"],
        F.min("event_timestamp").alias("dispatched_at"),
        F.min(on_trip_event).alias("pickup"),
        F.max(on_trip_event).alias("dropoff"),
        F.max("fare").alias("fare"),
    ).withColumns(
        {
            "wait_minutes": times.elapsed("dispatched_at", pickup_at, times.MINUTE),
            "ride_minutes": times.elapsed(pickup_at, dropoff_at, times.MINUTE),
        }
    )


def get_pickups_and_dropoffs(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return only `pickup` and `dropoff` for the trips that had a passenger."""
    on_trip_events = events.filter(col("status") == ON_TRIP)
    return compute_milestones(on_trip_events, *extra_cols).select("pickup", "dropoff")


def summarize_trips(events: DataFrame) -> DataFrame:
    """Return one flat record per vehicle and trip, even if it spans midnight or a telemetry gap."""
    return compute_milestones(events, "zone").select(
        "vehicle_id",
        "trip_id",
        "dispatched_at",
        col("pickup.event_timestamp").alias("pickup_at"),
        col("pickup.zone").alias("pickup_zone"),
        col("dropoff.event_timestamp").alias("dropoff_at"),
        col("dropoff.zone").alias("dropoff_zone"),
        "wait_minutes",
        "ride_minutes",
        "fare",
    )


def compute_zone_flows(events: DataFrame) -> DataFrame:
    """Aggregate zone-to-zone rides by pickup time of day, with each destination's share."""
    flows = (
        compute_milestones(events, "zone", "time_of_day")
        .filter(isnotnull("pickup"))
        .groupBy(
            col("pickup.time_of_day").alias("time_of_day"),
            col("pickup.zone").alias("pickup_zone"),
            col("dropoff.zone").alias("dropoff_zone"),
        )
        .agg(
            count("*").alias("rides"),
            money.total("fare").alias("earnings"),
            avg("wait_minutes").alias("mean_wait_minutes"),
            avg("ride_minutes").alias("mean_ride_minutes"),
        )
    )
    total_departures = F.sum("rides").over(
        Window.partitionBy("time_of_day", "pickup_zone")
    )
    return flows.withColumn("share", col("rides") / total_departures)


def summarize_driver_days(events: DataFrame) -> DataFrame:
    """Compute vehicles used, trips, earnings, working span and mean trip speed per driver-day."""
    group_keys = ["driver_id", "report_date"]
    driver_id = coalesce(nullif("driver_id", lit("")), lit(UNKNOWN))
    driver_events = events.withColumns(
        {"driver_id": driver_id, "report_date": report_date()}
    )
    # Duplicates only affect the mean speed, so only on_trip events are deduplicated by message id.
    is_on_trip = col("status") == ON_TRIP
    return (
        driver_events.groupBy(
            *group_keys, "vehicle_id", "trip_id", when(is_on_trip, col("message_id"))
        )
        .agg(
            _highest_fare(),
            F.min("event_timestamp").alias("began"),
            F.max("event_timestamp").alias("ended"),
            F.max(when(is_on_trip, col("speed"))).alias("speed"),
        )
        .groupBy(*group_keys, "vehicle_id", "trip_id")
        .agg(
            _highest_fare(),
            F.min("began").alias("began"),
            F.max("ended").alias("ended"),
            F.sum("speed").alias("speeds"),
            count("speed").alias("readings"),
        )
        .groupBy(*group_keys)
        .agg(
            count_distinct("vehicle_id").alias("vehicles"),
            *trips_and_earnings(),
            F.min("began").alias("first_seen_at"),
            F.max("ended").alias("last_seen_at"),
            try_divide(F.sum("speeds"), F.sum("readings")).alias("mean_trip_speed"),
        )
    )


def compare_grains(events: DataFrame) -> DataFrame:
    """Compare each day's trips and earnings across window metrics, final fares and daily revenue."""
    window_number = times.period_number("event_timestamp", METRICS_WINDOW).alias(
        "window"
    )
    group_keys = [report_date(), "trip_id", "vehicle_id", window_number, "zone"]
    # All three grains derive from this aggregation, so Spark reuses its shuffle.
    base_grain = events.groupBy(*group_keys).agg(
        expr("max(nvl2(trip_id, fare, NULL)) AS fare")
    )
    by_window = base_grain.groupBy("report_date", "window", "zone", "trip_id")
    by_day = top_fares(base_grain).drop("vehicle_id")
    grains = {
        "window_": by_window.agg(F.max("fare").alias("fare")),
        "final_": last_per_key(by_day, ["trip_id"], ["fare", "report_date"]),
        "daily_": by_day,
    }
    fares = union_all(
        grains[prefix].selectExpr("report_date", f"fare AS {prefix}fare")
        for prefix in grains
    )
    return fares.groupBy("report_date").agg(*chain(*map(trips_and_earnings, grains)))
