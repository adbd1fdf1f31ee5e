"""Validate models against brute-force reference implementations and held-out data."""

import math
from collections import Counter
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from kerbside import schemas
from kerbside.models import demand, drift, fuel, loss_risk, rebalancing
from kerbside.models.rebalancing import Transfer, ZoneLoad
from kerbside.plans import models, period
from tests.builders import (
    claim,
    claims,
    events,
    make_df,
    make_idle_reading,
    make_reading,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    collect_rows,
    collect_sql_rows,
    collect_values,
)


def load_rides(data_dir):
    trips = [
        row for row in collect_sql_rows("trip_milestones", data_dir) if row["pickup"]
    ]
    return [
        [
            (trip[endpoint]["latitude"], trip[endpoint]["longitude"])
            for endpoint in ("pickup", "dropoff")
        ]
        for trip in trips
    ]


def test_hotspots_match_reference_k_means(spark, awkward_dir, sample_data):
    for data_dir in (awkward_dir, str(sample_data / "sf0.01")):
        area_centre = np.array([6.9271, 79.8612])
        points = np.array([pickup for pickup, _ in load_rides(data_dir)])
        points = points[(abs(points - area_centre) < 0.05).all(axis=1)]
        centroids = (
            area_centre
            + np.array([(y, x) for y in (-1, 0, 1) for x in (-1, 0, 1)]) / 30
        )
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            for cluster_id in set(labels):
                centroids[cluster_id] = points[labels == cluster_id].mean(axis=0)
        actual = np.array(collect_values(models.pickup_hotspots(spark, data_dir), "*"))
        expected = np.column_stack(
            [range(9), centroids, np.bincount(labels, minlength=9)]
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-12)


def solve_steady_state(rides):
    routes = [
        [tuple(math.floor(d * 128) for d in endpoint) for endpoint in ride]
        for ride in rides
    ]
    pickups, dropoffs = (Counter(endpoints) for endpoints in zip(*routes, strict=True))
    cells = sorted(pickups | dropoffs)
    transition_matrix = np.zeros((len(cells), len(cells)))
    for origin, target in routes:
        transition_matrix[cells.index(target), cells.index(origin)] += (
            0.85 / pickups[origin]
        )
    weights = np.linalg.solve(
        np.eye(len(cells)) - transition_matrix, np.ones(len(cells))
    )
    return [
        dict(
            cell_y=y,
            cell_x=x,
            pickups=pickups[y, x],
            dropoffs=dropoffs[y, x],
            steady_share=share,
        )
        for (y, x), share in zip(cells, (weights / weights.sum()).tolist(), strict=True)
    ]


def test_steady_state_matches_linear_system_solution(spark, awkward_dir):
    actual = collect_rows(models.fleet_drift_steady_state(spark, awkward_dir))
    assert_same_rows(actual, solve_steady_state(load_rides(awkward_dir)))


def test_steady_state_handles_extreme_coordinates(spark):
    harbour = (6.9, 79.8)
    market = (7.0, 79.9)
    pole = (-90.0, -0.001)
    date_line = (0.0, -180.0)
    rides = [(harbour, market), (harbour, market), (harbour, pole), (market, date_line)]
    readings = [
        make_reading(event_time, trip_id=f"T{i}", lat=lat, lon=lon)
        for i, ride in enumerate(rides)
        for event_time, (lat, lon) in zip(("08:00", "08:10"), ride, strict=True)
    ]
    actual_df = drift.steady_state(events(spark, *readings))
    expected = [tuple(row.values()) for row in solve_steady_state(rides)]
    np.testing.assert_allclose(
        collect_values(actual_df, "*"), expected, rtol=0, atol=1e-12
    )


def test_transfers_fill_the_busiest_zone_first():
    zones = [
        ZoneLoad("quiet", 7, 4, 10),
        ZoneLoad("busy", 2, 2, 40),
        ZoneLoad("busiest", 1, 0, 50),
    ]
    assert rebalancing.plan_transfers(zones) == [Transfer("quiet", "busiest", 4)]


def test_rebalancing_moves_longest_idle_vehicles_up_to_demand_share(spark):
    south = {"lat": 6.9}
    rows = [make_reading(vehicle_id="busy", trip_id=f"T{n}") for n in range(3)]
    rows += [
        make_reading("07:00", vehicle_id="busy", trip_id=f"S{n}", **south)
        for n in range(2)
    ]
    for hour in range(1, 5):
        active_reading = make_reading(
            f"0{hour}:00", vehicle_id=f"V{hour}", status="enroute", **south
        )
        rows += [
            active_reading,
            make_idle_reading("12:00", vehicle_id=f"V{hour}", **south),
        ]
    proposals_df = rebalancing.propose_moves(events(spark, *rows))
    assert collect_values(proposals_df, "vehicle_id", "proposed_zone", "decision") == [
        ("V1", "Colombo_Northeast", "move"),
        ("V2", "Colombo_Northeast", "move"),
        ("V3", None, "no_room"),
        ("V4", None, "no_room"),
    ]


def test_rebalancing_covers_all_idle_alerts_without_oversupply(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    proposals = collect_rows(models.idle_vehicle_rebalancing(spark, data_dir))
    alerted_ids = [
        row["vehicle_id"] for row in collect_sql_rows("idle_alerts", data_dir)
    ]
    assert sorted(row["vehicle_id"] for row in proposals) == sorted(alerted_ids)

    supply = Counter(
        row["zone"] for row in collect_sql_rows("vehicle_latest_state", data_dir)
    )
    trips = collect_sql_rows("trip_summary", data_dir)
    pickups = Counter(row["pickup_zone"] for row in trips if row["pickup_zone"])
    moves = [
        (row["zone"], row["proposed_zone"]) for row in proposals if row["proposed_zone"]
    ]
    assert moves
    for origin, target in moves:
        assert pickups[target] / supply[target] > pickups[origin] / supply[origin]
    for target, arrivals in Counter(target for _, target in moves).items():
        assert (supply[target] + arrivals) / supply.total() <= pickups[
            target
        ] / pickups.total()


def test_loss_risk_beats_base_rate_on_held_out_days(spark, sample_data, logged):
    data_dir = str(sample_data / "sf0.1")
    daily_rows = collect_sql_rows("reconcile_all_days", data_dir)
    train_labels = [
        row["profit"] < 0
        for row in daily_rows
        if row["report_date"] < period.FIRST_SCORED_DAY
    ]
    predictions = collect_rows(models.unprofitable_next_day_model(spark, data_dir))
    assert len(predictions) == len(daily_rows) - len(train_labels)
    assert all(0 <= row["probability"] <= 1 for row in predictions)
    mse = fmean((row["probability"] - row["unprofitable"]) ** 2 for row in predictions)
    baseline_mse = fmean(
        (fmean(train_labels) - row["unprofitable"]) ** 2 for row in predictions
    )
    assert mse <= 0.99 * baseline_mse
    (log,) = logged("loss_risk_evaluated")
    assert (log["squared_error"], log["baseline_squared_error"]) == pytest.approx(
        (mse, baseline_mse)
    )


def test_loss_risk_has_no_leakage_from_prediction_date(spark, awkward_dir):
    daily_rows = collect_sql_rows("reconcile_all_days", awkward_dir)
    prediction_date = date(2026, 3, 1)
    loss_overrides = {
        "earnings": 0.0,
        "maintenance_cost": 1e6,
        "profitability_status": "UNPROFITABLE",
    }
    perturbed_rows = [
        row | loss_overrides if row["report_date"] == prediction_date else row
        for row in daily_rows
    ]
    predictions = [
        loss_risk.predict(
            make_df(spark, schemas.PROFITABILITY, rows), prediction_date
        ).drop("unprofitable")
        for rows in (daily_rows, perturbed_rows[::-1])
    ]
    assert collect_values(predictions[0], "*") == collect_values(predictions[1], "*")


def test_forecast_beats_zone_mean_baseline_on_held_out_hours(
    spark, sample_data, logged
):
    data_dir = str(sample_data / "sf0.1")
    trip_counts = {
        (r["zone"], r["hour_start"]): r["trips"]
        for r in collect_sql_rows("trips_per_hour", data_dir)
    }
    zone_means = Counter()
    for (zone, hour), count in trip_counts.items():
        zone_means[zone] += (
            count / (12 * 24) * (period.START <= hour < period.FORECAST_FROM)
        )
    predictions = collect_rows(models.zone_demand_forecast(spark, data_dir))
    assert (
        len({(row["zone"], row["hour_start"]) for row in predictions})
        == len(predictions)
        == 192
    )
    for row in predictions:
        assert row["actual_trips"] == trip_counts.get(
            (row["zone"], row["hour_start"]), 0
        )
    mae = fmean(
        abs(row["predicted_trips"] - row["actual_trips"]) for row in predictions
    )
    baseline_mae = fmean(
        abs(zone_means[row["zone"]] - row["actual_trips"]) for row in predictions
    )
    assert mae <= 0.9 * baseline_mae
    (log,) = logged("demand_forecast_evaluated")
    assert log["absolute_error"] == pytest.approx(mae)
    assert log["baseline_absolute_error"] == pytest.approx(baseline_mae)


def test_forecast_has_no_leakage_from_forecast_horizon(spark):
    busy_hours = [period.START, period.FORECAST_FROM]
    rows = [{"hour_start": hour, "zone": "only", "trips": 9} for hour in busy_hours]
    hourly_df = make_df(spark, "hour_start timestamp, zone string, trips bigint", rows)
    forecasts = [
        demand.forecast(input_df, period.START, period.FORECAST_FROM, 24 * 7, ["only"])
        for input_df in (hourly_df, hourly_df.limit(1))
    ]
    first, second = (
        collect_values(forecast, "hour_start", "predicted_trips")
        for forecast in forecasts
    )
    assert first == second
    assert max(predicted for _, predicted in first) > 0


def test_fuel_regression_has_zero_slope_for_constant_distance(spark):
    claim_rows = [
        claim(f"V{n}", fuel_cost=100.0 * (n == 0), distance_covered=0.1)
        for n in range(20)
    ]
    fitted = collect_values(
        fuel.flag_outliers(claims(spark, *claim_rows)), "outlier", "expected_fuel_cost"
    )
    assert fitted == [(False, pytest.approx(5))] * 19 + [(True, pytest.approx(5))]


@pytest.mark.parametrize(
    "model, rows",
    [
        (models.pickup_hotspots, 9),
        (models.fleet_drift_steady_state, 0),
        (models.idle_vehicle_rebalancing, 0),
        (models.unprofitable_next_day_model, 1),
        (models.zone_demand_forecast, 192),
    ],
)
def test_models_handle_empty_history(spark, tmp_path, model, rows):
    assert (
        model(spark, write_tables(tmp_path, expense_raw=[claim()])).dropna().count()
        == rows
    )
