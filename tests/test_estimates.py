"""Compare sketch estimates with exact values on tables large enough to cause approximation error."""

import math
from collections import defaultdict

import pytest

from kerbside.plans import fleet, logs, telemetry
from tests.compare import collect_rows, run_sql, collect_sql_rows


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, sample_data):
    return awkward_dir if request.param == "awkward" else str(sample_data / "sf0.1")


def query_columns(statement, data_dir, *columns):
    table = run_sql(statement, data_dir)
    return zip(*(table[column].to_pylist() for column in columns), strict=True)


def group_and_sort_values(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_percentiles(row, unit, percentiles, values):
    """Assert that the estimates are ordered and each has a rank error of at most 0.5%."""
    estimates = [row[f"p{percentile}_{unit}"] for percentile in percentiles]
    assert estimates == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates, strict=True):
        min_rank = max(math.floor((percentile - 0.5) / 100 * len(values)), 1)
        max_rank = min(
            math.ceil((percentile + 0.5) / 100 * len(values) + 1), len(values)
        )
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_arrival_delay_percentiles(spark, data_dir):
    timestamps = query_columns(
        "telemetry_clean", data_dir, "received_at", "event_timestamp"
    )
    delays_by_date = group_and_sort_values(
        (received.date(), (received - sent).total_seconds())
        for received, sent in timestamps
    )
    for row in collect_rows(telemetry.arrival_delay_percentiles(spark, data_dir)):
        delays = delays_by_date.pop(row["received_date"])
        assert row["events"] == len(delays)
        assert row["over_ten_minutes"] == sum(delay > 600 for delay in delays)
        assert_percentiles(row, "seconds", (50, 95, 99), delays)
    assert not delays_by_date


def test_trip_fare_percentiles(spark, data_dir):
    trips = query_columns("trip_final_fare", data_dir, "zone", "time_of_day", "fare")
    fares_by_group = group_and_sort_values(
        ((zone, time_of_day), fare) for zone, time_of_day, fare in trips if fare > 0
    )
    for row in collect_rows(fleet.trip_fare_percentiles(spark, data_dir)):
        fares = fares_by_group.pop((row["zone"], row["time_of_day"]))
        assert (row["trips"], row["max_fare"]) == (len(fares), fares[-1])
        assert_percentiles(row, "fare", (50, 90, 99), fares)
    assert not fares_by_group


def test_request_latency_percentiles(spark, data_dir):
    requests = query_columns("logged_requests", data_dir, "path", "duration")
    durations_by_path = group_and_sort_values(
        request for request in requests if request[1] is not None
    )
    for row in collect_rows(logs.request_latency_percentiles(spark, data_dir)):
        durations = durations_by_path.pop(row["path"])
        assert (row["requests"], row["over_target"]) == (
            len(durations),
            row["p95_ms"] > 1000,
        )
        assert_percentiles(row, "ms", (50, 95, 99), durations)
    assert not durations_by_path


def test_approx_distinct_counts(spark, data_dir):
    exact_counts = {
        (r["period"], r["zone"]): r
        for r in collect_sql_rows("exact_distinct_counts", data_dir)
    }
    for row in collect_rows(fleet.distinct_vehicles_approx(spark, data_dir)):
        expected = exact_counts.pop((row["period"], row["zone"]))
        assert row["events"] == expected["events"]
        for column in ("vehicles", "drivers", "trips"):
            assert row[column] == pytest.approx(expected[column], rel=0.05)
    assert not exact_counts
