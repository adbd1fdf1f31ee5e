"""Utilization, idle vehicle, trip and earnings queries over the telemetry archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import IDLE_ALERT_MINUTES
from kerbside.operators import timelines, trips, vehicles, windows
from kerbside.plans import period
from kerbside.sources.archive import Archive
from kerbside.warehouse import Warehouse


def fleet_metrics_backfill(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Recompute and upsert the five-minute metrics from all events, including late arrivals."""
    table = Warehouse.at(spark, warehouse).fleet_metrics
    table.upsert(windows.fleet_metrics(Archive(spark, data_dir).events()))
    return table.read()


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current vehicle counts by status, idle ratio, trips and earnings per zone."""
    return vehicles.compute_utilization(Archive(spark, data_dir).events())


def fleet_state_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current vehicle counts by zone and status, with the fleet-wide idle percentage."""
    return vehicles.compute_state_by_zone(Archive(spark, data_dir).events())


def fleet_state_history(
    spark: SparkSession,
    data_dir: str,
    first: datetime = period.FIRST_SNAPSHOT,
    last: datetime = period.END,
) -> DataFrame:
    """Return vehicle counts by zone and status as of each full hour from `first` to `last`."""
    return vehicles.build_state_history(Archive(spark, data_dir).events(), first, last)


def vehicle_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known position and status of each vehicle."""
    return vehicles.get_latest_state(Archive(spark, data_dir).events())


def vehicle_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's idle time as of its latest event."""
    return vehicles.compute_idle_times(Archive(spark, data_dir).events())


def idle_alerts(
    spark: SparkSession, data_dir: str, threshold: float = IDLE_ALERT_MINUTES
) -> DataFrame:
    """Find vehicles that have been idle for more than `threshold` minutes."""
    return vehicles.idle_alerts(Archive(spark, data_dir).events(), threshold)


def idle_episodes(
    spark: SparkSession, data_dir: str, threshold: float = IDLE_ALERT_MINUTES
) -> DataFrame:
    """Find past and ongoing idle episodes longer than `threshold` minutes."""
    return timelines.find_idle_episodes(Archive(spark, data_dir).events(), threshold)


def vehicle_time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes each vehicle spent idle, en route and on trips per day."""
    archive = Archive(spark, data_dir)
    return timelines.compute_time_in_status(archive.events(), archive.event_probes())


def distinct_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles, drivers and trips by day and zone, with all subtotals."""
    return vehicles.estimate_distinct_counts(Archive(spark, data_dir).events())


def trip_final_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's final fare, with the zone and time of day of that reading."""
    return trips.get_final_fares(Archive(spark, data_dir).events())


def fleet_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trips and earnings by zone and time of day, counting each trip once at its final fare."""
    return trips.fleet_earnings(Archive(spark, data_dir).events())


def trip_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final fare percentiles by zone and time of day."""
    return trips.compute_fare_percentiles(Archive(spark, data_dir).events())


def vehicle_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trips and earnings per vehicle, the revenue input to reconciliation."""
    return trips.compute_daily_revenue(Archive(spark, data_dir).events())


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip with dispatch, pickup, drop-off, wait time, ride time and fare."""
    return trips.summarize_trips(Archive(spark, data_dir).events())


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, earnings and reporting vehicles by hour and zone."""
    return trips.compute_hourly_activity(Archive(spark, data_dir).events())


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides and earnings by origin zone, destination zone and time of day."""
    return trips.compute_zone_flows(Archive(spark, data_dir).events())


def driver_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize vehicles used, trips, earnings, working span and speed per driver and day."""
    return trips.summarize_driver_days(Archive(spark, data_dir).events())


def earnings_grain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily totals at window, trip and vehicle-day grain to explain dashboard mismatches."""
    return trips.compare_grains(Archive(spark, data_dir).events())
