"""Fleet KPIs as metric samples with the columns `metric`, `label_set` and `sample_value`."""

from datetime import datetime, timedelta
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from kerbside.domain import IDLE_ALERT_MINUTES, PROFITABILITY_STATUSES
from kerbside.functions import money, times
from kerbside.operators import reports, vehicles
from kerbside.operators.expenses import needs_service
from kerbside.operators.rows import union_all

RECENT_WINDOW = timedelta(seconds=60)

# Metric names by gauge group. Each group has a single source and succeeds or fails as a unit.
GAUGE_GROUPS = {
    "vehicles": """
        fleet_active_vehicles fleet_idle_vehicles fleet_enroute_vehicles fleet_on_trip_vehicles
        vehicle_idle_minutes vehicles_idle_too_long idle_alert_threshold_minutes""".split(),
    "earnings": ["fleet_trips_total", "fleet_earnings_total"],
    "profitability": """
        vehicle_profit vehicle_profit_margin vehicles_by_profitability_status
        vehicles_service_required fleet_daily_earnings fleet_daily_operating_cost
        profitability_report_date_timestamp""".split(),
    "telemetry_age": [
        "telemetry_last_event_age_seconds",
        "telemetry_events_last_minute",
    ],
    "report_age": ["profitability_last_run_age_seconds"],
}


def _build_sample(metric: str, value: Column, **labels: Column) -> Column:
    pairs = [concat(lit(f"{name}="), labels[name]) for name in sorted(labels)]
    return struct(
        lit(metric).alias("metric"),
        concat_ws(",", *pairs).alias("label_set"),
        value.cast("double").alias("sample_value"),
    )


def _select_samples(df: DataFrame, *samples: Column) -> DataFrame:
    return df.select(inline(array(*samples))).filter(isnotnull("sample_value"))


def _aggregate_samples(df: DataFrame, *samples: Column) -> DataFrame:
    aggregated = df.agg(array(*samples).alias("samples"))
    return aggregated.select(inline("samples")).filter(isnotnull("sample_value"))


def build_vehicle_gauges(
    states: DataFrame, threshold_minutes: float = IDLE_ALERT_MINUTES
) -> DataFrame:
    """Build gauges for vehicle counts by zone and status, idle minutes and the idle alert.

    `states` is the output of `vehicles.compute_idle_times`.
    """
    zones = vehicles.count_by_zone(states)
    zone = col("zone")
    minutes = col("idle_minutes")
    counts = [
        _build_sample(f"fleet_{n}", col(n), zone=zone)
        for n in zones.columns
        if n != "zone"
    ]
    idle = _build_sample(
        "vehicle_idle_minutes", minutes, vehicle_id=col("vehicle_id"), zone=zone
    )
    alert = [
        _build_sample("vehicles_idle_too_long", count_if(minutes > threshold_minutes)),
        _build_sample("idle_alert_threshold_minutes", lit(threshold_minutes)),
    ]
    return union_all(
        [
            _select_samples(zones, *counts),
            _select_samples(states, idle),
            _aggregate_samples(states, *alert),
        ]
    )


def earnings(totals: DataFrame) -> DataFrame:
    """Build gauges from trip counts and unrounded earnings per zone and time of day."""
    labels = {name: col(name) for name in ("zone", "time_of_day")}
    return _select_samples(
        totals,
        _build_sample("fleet_trips_total", col("trips"), **labels),
        _build_sample("fleet_earnings_total", col("earnings"), **labels),
    )


def profitability(daily_profit: DataFrame) -> DataFrame:
    """Build per-vehicle profit and margin gauges and fleet totals for one reconciled day.

    Counts and sums are emitted even for empty input, so that alerts on them can resolve.
    """
    vehicle_samples = _select_samples(
        daily_profit,
        _build_sample("vehicle_profit", col("profit"), vehicle_id=col("vehicle_id")),
        _build_sample(
            "vehicle_profit_margin", col("profit_margin"), vehicle_id=col("vehicle_id")
        ),
    )
    status_samples = [
        _build_sample(
            "vehicles_by_profitability_status",
            count_if(reports.has_status(status)),
            status=lit(status),
        )
        for status in PROFITABILITY_STATUSES
    ]
    day_start = unix_seconds(times.start_of_day(F.max("report_date")))
    fleet_samples = _aggregate_samples(
        daily_profit,
        *status_samples,
        _build_sample("vehicles_service_required", count_if(needs_service())),
        _build_sample("fleet_daily_earnings", money.total("earnings")),
        _build_sample("fleet_daily_operating_cost", money.total("operating_cost")),
        _build_sample("profitability_report_date_timestamp", day_start),
    )
    return vehicle_samples.unionByName(fleet_samples)


def freshness(
    stored_at: DataFrame, reconciled_at: DataFrame, now: datetime
) -> DataFrame:
    """Return one row with the latest event and reconciliation ages and last minute's event count.

    The first column of each DataFrame holds timestamps; those after `now` are ignored. If there are
    none, the age is infinite, so stale-data alerts fire on a system that has never received data.
    Each `stored_at` row counts as one event, unless a `rows` column provides the event count.
    """
    now_literal = times.timestamp_literal(now)
    event_count = col("rows") if "rows" in stored_at.columns else lit(1)
    stored = stored_at.select(
        stored_at[0].alias("stored_at"), event_count.alias("events")
    )
    timestamps = union_all(
        [stored, reconciled_at.select(reconciled_at[0].alias("reconciled_at"))]
    )
    recent_events = when(col("stored_at") > lit(now - RECENT_WINDOW), col("events"))

    def age_seconds(column: str) -> Column:
        return coalesce(
            times.elapsed(f"max({column})", now_literal, times.SECOND), lit(inf)
        )

    return timestamps.filter(
        f"coalesce(stored_at, reconciled_at) <= {now_literal}"
    ).agg(
        age_seconds("stored_at").alias("telemetry_last_event_age_seconds"),
        zeroifnull(F.sum(recent_events)).alias("telemetry_events_last_minute"),
        age_seconds("reconciled_at").alias("profitability_last_run_age_seconds"),
    )


def unpivot_to_gauges(df: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame, such as the `freshness` output, into unlabelled samples."""
    return _select_samples(df, *[_build_sample(name, col(name)) for name in df.columns])


def to_metric_samples(gauges: DataFrame, site: str, now: datetime) -> DataFrame:
    """Add the site and scrape time to gauges so that alert rules can be evaluated on them."""
    return gauges.withColumns({"site": lit(site), "sampled_at": lit(now)})
