"""Tests for selecting max-fare readings without sorting the events, using synthetic rows."""

from random import Random
from kerbside.operators import trips, vehicles
from kerbside.operators.rows import last_per_key
from kerbside.plans import fleet
from tests.builders import events, make_reading
from tests.compare import collect_values

FARES = [0.0, 0.1 + 0.2, 0.3, 5.0, 5.001, 5.01, 99999.99, 100000.0, 1e300]
TIMESTAMPS = [
    "1969-12-31 23:59",
    "2026-02-28 23:59",
    "00:00",
    "08:30",
    "9999-12-30 12:00",
]


def make_events_with_ties(spark):
    choice = Random(7).choice
    rows = [
        make_reading(
            choice(TIMESTAMPS),
            message_id=choice([n, -n, 2**63 - n, n - 2**63]),
            vehicle_id=f"V{n % 100}",
            trip_id=f"T{n % 300}",
            fare=choice(FARES[: 1 + n % 300 % len(FARES)]),
            status=choice(["idle", "enroute", "on_trip"]),
            lat=choice([6.90, 6.94]),
        )
        for n in range(1, 3000)
    ]
    return events(spark, *rows)


def assert_events_aggregated_without_sort(plan):
    *_, scan_stage = plan.split("Exchange")
    assert "FileScan" in scan_stage and "partial_max" in scan_stage
    assert "Sort" not in scan_stage


def test_increasing_fares_yield_single_candidate(spark):
    trip_df = events(
        spark, *[make_reading(f"08:{n:02}", fare=n / 4) for n in range(40)]
    )
    assert collect_values(
        trips.select_max_fare_candidates(trip_df, ["trip_id"]), "fare"
    ) == [(9.75,)]


def test_candidates_always_include_max_fare_reading(spark):
    events_df = make_events_with_ties(spark)
    columns = ["trip_id", *trips.FARE_ORDER]
    max_fare_df = last_per_key(
        trips.select_max_fare_candidates(events_df, ["trip_id"]),
        ["trip_id"],
        trips.FARE_ORDER,
    )
    assert max_fare_df.count() == 300
    assert collect_values(max_fare_df, *columns) == collect_values(
        trips.best_readings(events_df), *columns
    )


def test_trips_per_hour_does_not_sort_events(spark, awkward_dir, capsys):
    fleet.trips_per_hour(spark, awkward_dir).explain()
    assert_events_aggregated_without_sort(capsys.readouterr().out)


def test_vehicle_and_trip_aggregation_keeps_labels_of_max_fare_reading(spark):
    events_df = make_events_with_ties(spark)
    keys = ["is_trip", "member"]
    columns = [*keys, *trips.FARE_ORDER, "zone", "status", "time_of_day"]
    expected_df = last_per_key(
        trips.explode_vehicle_and_trip_rows(events_df), keys, trips.FARE_ORDER
    )
    assert collect_values(
        vehicles.aggregate_vehicles_and_trips(events_df), *columns
    ) == collect_values(expected_df, *columns)


def test_utilization_does_not_sort_events(spark, awkward_dir, capsys):
    fleet.fleet_utilization(spark, awkward_dir).explain()
    assert_events_aggregated_without_sort(capsys.readouterr().out)
