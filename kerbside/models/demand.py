"""Forecast trips per zone and hour as zone level x hour-of-day factor x weekday factor.

Both seasonal factors are estimated across all zones, which keeps them stable in low-volume zones.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    timestamp_micros,
    try_divide,
    when,
)

from kerbside.domain import COLOMBO
from kerbside.functions import times
from kerbside.journal import BATCH_LOGGER
from kerbside.session import materialize

HORIZON_HOURS = 48


def forecast(
    demand: DataFrame,
    training_start: datetime,
    forecast_start: datetime,
    horizon_hours: int = HORIZON_HOURS,
    zones: Sequence[str] = COLOMBO.zones,
) -> DataFrame:
    """Return predicted and actual hourly trips per zone for `horizon_hours` from `forecast_start`.

    `demand` is the output of `trips.compute_hourly_demand`; missing hours count as zero trips. The
    training period is [`training_start`, `forecast_start`). Logs the mean absolute error of the
    model and of a zone-mean baseline. After the join there is only one row per zone and hour.
    """
    if training_start >= forecast_start or horizon_hours < 1:
        raise ValueError(
            "there must be at least one hour to learn from and one to forecast"
        )
    first_hour = times.period_number(
        times.timestamp_literal(training_start), times.HOUR
    )
    training_hours = (forecast_start - training_start) // times.HOUR
    grid = demand.sparkSession.range(training_hours + horizon_hours).select(
        (first_hour + col("id")).alias("hour"),
        (col("id") < training_hours).alias("is_past"),
        explode(lit(list(zones))).alias("zone"),
    )
    observed = demand.select(
        times.period_number("hour_start", times.HOUR).alias("hour"), "*"
    )
    training_trips = when(col("is_past"), col("trips"))

    def mean_by(*partition_cols: Column) -> Column:
        return avg(training_trips).over(Window.partitionBy(*partition_cols))

    def seasonal_factor(period: Column) -> Column:
        return coalesce(try_divide(mean_by(period), mean_by()), lit(1.0))

    hour_of_day = pmod("hour", lit(24))
    weekday = pmod(floor(col("hour") / 24), lit(7))
    zone_level = mean_by(col("zone"))
    predictions = materialize(
        grid.join(observed, ["hour", "zone"], "left")
        .fillna(0, ["trips"])
        .select(
            "zone",
            timestamp_micros(col("hour") * times.to_micros(times.HOUR)).alias(
                "hour_start"
            ),
            col("trips").alias("actual_trips"),
            (
                zone_level * seasonal_factor(hour_of_day) * seasonal_factor(weekday)
            ).alias("predicted_trips"),
            zone_level.alias("baseline"),
            "is_past",
        )
        .filter(~col("is_past"))
    )
    actual = col("actual_trips")
    metrics = predictions.agg(
        avg(F.abs(col("predicted_trips") - actual)).alias("absolute_error"),
        avg(F.abs(col("baseline") - actual)).alias("baseline_absolute_error"),
    ).first()
    BATCH_LOGGER.info("modelling", "demand_forecast_evaluated", **metrics.asDict())
    return predictions.drop("baseline", "is_past")
