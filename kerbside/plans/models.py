"""Clustering, forecasting and other fleet models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import IDLE_ALERT_MINUTES
from kerbside.models import demand, drift, fuel, hotspots, loss_risk, rebalancing
from kerbside.operators import trips
from kerbside.plans import period
from kerbside.sources.archive import Archive


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups into nine hotspots, finer-grained than zones, for staging idle vehicles."""
    points = hotspots.pickup_points(Archive(spark, data_dir).events())
    return hotspots.cluster(points, hotspots.initial_centres())


def fleet_drift_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the steady-state vehicle distribution without rebalancing to pickup demand."""
    return drift.steady_state(Archive(spark, data_dir).events())


def idle_vehicle_rebalancing(
    spark: SparkSession, data_dir: str, threshold: float = IDLE_ALERT_MINUTES
) -> DataFrame:
    """Propose a busier zone for each vehicle idle past `threshold`, without oversupplying zones."""
    return rebalancing.propose_moves(Archive(spark, data_dir).events(), threshold)


def unprofitable_next_day_model(
    spark: SparkSession, data_dir: str, first_scored: date = period.FIRST_SCORED_DAY
) -> DataFrame:
    """Predict loss probability per vehicle-day from `first_scored` on, training on earlier days."""
    return loss_risk.predict(Archive(spark, data_dir).profitability(), first_scored)


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_from: datetime = period.START,
    forecast_from: datetime = period.FORECAST_FROM,
    hours: int = demand.HORIZON_HOURS,
) -> DataFrame:
    """Forecast hourly trips per zone, alongside actuals. The default horizon is two days."""
    observed = trips.compute_hourly_demand(Archive(spark, data_dir).events())
    return demand.forecast(observed, learn_from, forecast_from, hours)


def fuel_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each claim's fuel cost to the fleet baseline for its distance; flag high outliers."""
    return fuel.flag_outliers(Archive(spark, data_dir).claims())
