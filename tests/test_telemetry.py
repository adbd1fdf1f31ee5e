"""Tests for telemetry decoding, cleaning and fleet state, using synthetic rows."""

from datetime import date
from hashlib import sha256
from math import inf, nan, radians

import pytest

from kerbside.operators import (
    audits,
    expenses,
    telemetry,
    timelines,
    trips,
    vehicles,
    windows,
)
from kerbside.plans import fleet
from kerbside.plans.telemetry import telemetry_publish, telemetry_rejects
from kerbside.sources.archive import Archive
from tests.builders import (
    DAY,
    at,
    claim,
    claims,
    events,
    make_df,
    make_idle_reading,
    message,
    make_reading,
)
from tests.compare import assert_same_rows, collect_rows, collect_values


def test_clean_normalises_fields_and_adds_derived_columns(spark):
    event_time = "2026-03-01T14:00:00+05:30"
    raw_row = make_reading(
        vehicle_id=" V1 ", driver_id=" D1", status=" IDLE", event_time=event_time
    )
    (event,) = collect_rows(
        events(spark, raw_row | dict.fromkeys(["trip_id", "speed", "fare"]))
    )
    assert event == {
        "message_id": raw_row["message_id"],
        "received_at": raw_row["received_at"],
        "event_id": sha256(f"V1|{event_time}||idle".encode()).hexdigest(),
        "trip_id": None,
        "driver_id": "D1",
        "vehicle_id": "V1",
        "latitude": raw_row["lat"],
        "longitude": raw_row["lon"],
        "speed": 0,
        "status": "idle",
        "fare": 0,
        "zone": "Colombo_Northeast",
        "time_of_day": "morning_peak",
        "event_timestamp": at("08:30"),
    }


def test_invalid_rows_are_rejected_with_reasons(spark):
    invalid_values = {
        "vehicle_id": [None, "  "],
        "event_time": [None, "yesterday"],
        "status": [None, "towed"],
        "lat": [None, nan, 90.5],
        "lon": [None, -181.0],
        "speed": [-0.1, inf],
        "fare": [-0.1, nan],
    }
    cases = [
        (name, make_reading(**{name: value}))
        for name in invalid_values
        for value in invalid_values[name]
    ]
    all_invalid_row = make_reading(
        **{name: values[-1] for name, values in invalid_values.items()}
    )
    rows = [row for _, row in cases] + [all_invalid_row, make_reading(lat=90.0)]
    raw_df = make_df(spark, "telemetry_raw", rows)
    reasons = [
        fields
        for _, fields in collect_values(
            telemetry.get_rejected_rows(raw_df), "message_id", "reasons"
        )
    ]
    assert reasons == [[name] for name, _ in cases] + [list(invalid_values)]
    assert collect_values(telemetry.clean(raw_df), "latitude") == [(90,)]


def test_quarantine_keeps_raw_rows_and_is_idempotent(spark, awkward_dir, warehouse):
    archive = Archive(spark, awkward_dir)
    for _ in range(2):
        telemetry_rejects(spark, awkward_dir, warehouse.root)
    quarantine_df = warehouse.quarantine.read()
    raw_df = archive.table("telemetry_raw")
    assert quarantine_df.columns == [*raw_df.columns, "reasons"]
    assert quarantine_df.count() + archive.events().count() == raw_df.count()


def test_date_filter_accounts_for_utc_offsets(spark):
    in_range = ["  2026-03-01T23:59:59.999Z", "2026-02-28 16:00:00-08:00"]
    in_range += ["2026-03-02T04:00:00+05:30"]
    out_of_range = ["2026-03-02T00:00:00Z", "2026-03-01T05:00:00+05:30"]
    rows = [make_reading(event_time=ts, trip_id=ts) for ts in in_range + out_of_range]
    raw_df = make_df(spark, "telemetry_raw", rows)
    assert [
        trip
        for (trip,) in collect_values(telemetry.clean_days(raw_df, [DAY]), "trip_id")
    ] == in_range
    assert telemetry.clean_days(raw_df, [date.min, date.max]).isEmpty()


def test_type_mismatch_nulls_only_affected_field(spark):
    msg = message(
        make_reading(speed="fast", lat={"degrees": [6]}, fare="-Infinity", driver_id=17)
    )
    decoded_df = telemetry.decode(make_df(spark, "telemetry_topic", [msg]))
    fields = collect_values(decoded_df, "speed", "lat", "fare", "driver_id", "status")
    assert fields == [(None, None, -inf, "17", "on_trip")]


@pytest.mark.parametrize(
    "decode, number", [(telemetry.decode, "speed"), (expenses.decode, "fuel_cost")]
)
def test_decode_is_strict_and_preserves_raw_literals(spark, decode, number):
    payload = f'{{"vehicle_id": "V1", "{number}": 2}}'
    cases = {
        payload: ("V1", 2),
        payload + ',"x":1': (None, None),
        'null,"body":' + payload: (None, None),
        **{
            payload.replace("2", f'"{text}"'): ("V1", None)
            for text in ("+INF", "-INF", "+Infinity")
        },
        payload.replace("2", "Infinity"): ("V1", inf),
        **{
            payload.replace('"V1"', t): (t, 2)
            for t in ("1.50", "12345678901234567890.5", "[1e2]")
        },
    }
    messages_df = make_df(
        spark,
        "telemetry_topic",
        [message(make_reading(), msg_value=text) for text in cases],
    )
    decoded_rows = collect_values(
        decode(messages_df), "message_id", "vehicle_id", number
    )
    assert [row[1:] for row in decoded_rows] == list(cases.values())


def test_publish_and_decode_round_trip(spark, awkward_dir, tmp_path):
    published_df = telemetry_publish(spark, awkward_dir, topic=str(tmp_path))
    topic_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    raw_rows = collect_rows(
        Archive(spark, awkward_dir).table("telemetry_raw").drop("received_at")
    )
    rows_by_id = {row["message_id"]: row for row in raw_rows}
    assert_same_rows(
        collect_rows(telemetry.decode(topic_df).drop("received_at")),
        list(rows_by_id.values()),
    )
    keys = dict(collect_values(published_df, "message_id", "msg_key"))
    assert keys == {
        message_id: row["vehicle_id"] for message_id, row in rows_by_id.items()
    }


def test_window_metrics_use_latest_status_and_max_fare(spark):
    events_df = events(
        spark,
        make_reading("08:33", fare=8.0),
        make_reading("08:31", fare=3.0),
        make_idle_reading("08:34:59.999999", fare=9.0),
        make_reading(
            "08:30", vehicle_id="V2", trip_id="T2", status="enroute", fare=0.0
        ),
        make_reading("08:35", vehicle_id="V2", trip_id="", fare=1.5),
    )
    metrics_df = windows.fleet_metrics(events_df).drop(
        "window_end", "zone", "time_of_day"
    )
    assert collect_values(metrics_df, *metrics_df.columns) == [
        (at("08:30"), 2, 1, 1, 0, 2, 8.0),
        (at("08:35"), 1, 0, 0, 1, 1, 1.5),
    ]


def test_backfill_is_idempotent(spark, awkward_dir, warehouse):
    runs = [
        collect_values(
            fleet.fleet_metrics_backfill(spark, awkward_dir, warehouse.root), "*"
        )
        for _ in range(2)
    ]
    assert runs[0] == runs[1]


def test_trip_spanning_midnight_counts_once_overall_and_once_per_day(spark):
    events_df = events(
        spark,
        make_reading("23:58", fare=4.0),
        make_reading("2026-03-02 00:03", fare=6.5, lat=6.9),
        make_idle_reading("2026-03-02 00:05", fare=7.0),
    )
    assert collect_values(trips.fleet_earnings(events_df), "*") == [
        ("Colombo_Southeast", "night", 1, 6.5)
    ]
    assert collect_values(
        trips.compute_daily_revenue(events_df), "trips", "earnings"
    ) == [(1, 4.0), (1, 6.5)]


def test_latest_state_orders_by_event_time_then_message_id(spark):
    late_row = make_reading("08:00", trip_id="older", received_at=at("12:00"))
    events_df = events(
        spark, make_reading("09:00"), make_idle_reading("09:00"), late_row
    )
    assert collect_values(
        vehicles.get_latest_state(events_df), "status", "trip_id"
    ) == [("idle", None)]


def test_idle_alert_threshold_is_exclusive(spark):
    idle_until = {"exactly": "11:00", "over": "11:00:03", "working": "07:00"}
    rows = [make_reading("08:00", vehicle_id=vehicle) for vehicle in idle_until]
    rows += [
        make_idle_reading(ts, vehicle_id=vehicle) for vehicle, ts in idle_until.items()
    ]
    rows += [make_idle_reading(ts, vehicle_id="never") for ts in ("01:00", "20:00")]
    events_df = events(spark, *rows)
    alerts = collect_values(
        vehicles.idle_alerts(events_df), "vehicle_id", "idle_since", "idle_minutes"
    )
    assert alerts == [("over", at("08:00"), 180.1)]
    assert collect_values(
        vehicles.idle_alerts(events_df, 0), "vehicles_idle_too_long"
    ) == [(2,), (2,)]
    assert collect_values(timelines.find_idle_episodes(events_df, 0), "vehicle_id") == [
        ("exactly",),
        ("over",),
    ]


@pytest.mark.parametrize("threshold", [-1, nan])
def test_invalid_idle_threshold_raises(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        vehicles.idle_alerts(events(spark, make_reading()), threshold)


def test_time_in_status_splits_at_midnight_and_skips_gaps(spark):
    events_df = events(
        spark,
        make_reading("23:55"),
        make_idle_reading("2026-03-02 00:15"),
        make_idle_reading("2026-03-02 00:35:00.000001"),
    )
    daily_df = timelines.compute_time_in_status(events_df)
    minutes = collect_values(daily_df, "report_date", "on_trip_minutes", "idle_minutes")
    assert minutes == [(DAY, 5, 0), (date(2026, 3, 2), 15, 0)]


def test_event_is_late_once_watermark_reaches_window_end(spark):
    late_row = make_reading("08:04", received_at=at("08:20"))
    rows = [
        make_reading("08:15"),
        make_reading("23:00", received_at=at("08:16"), status="towed"),
    ]
    rows += [late_row, late_row, make_reading("08:05", received_at=at("08:20"))]
    late_df = audits.late_events(make_df(spark, "telemetry_raw", rows))
    assert collect_values(late_df, "message_id", "watermark", "behind_seconds") == [
        (late_row["message_id"], at("08:05"), 60)
    ]


def test_snapshot_includes_event_at_exact_snapshot_time(spark):
    events_df = events(
        spark,
        make_reading("2026-02-01 00:00", vehicle_id="old"),
        make_idle_reading("09:00", vehicle_id="old", lat=6.9),
        make_idle_reading("09:00:00.000001", vehicle_id="new"),
    )
    history_df = vehicles.build_state_history(events_df, at("08:00"), at("10:00"))
    assert collect_values(
        history_df, "snapshot_at", "zone", "active_vehicles", "idle_vehicles"
    ) == [
        (at("08:00"), "Colombo_Northeast", 1, 0),
        (at("09:00"), "Colombo_Southeast", 1, 1),
        (at("10:00"), "Colombo_Northeast", 1, 1),
        (at("10:00"), "Colombo_Southeast", 1, 1),
    ]


def test_tracked_distance_counts_only_short_plausible_same_day_segments(spark):
    # A tenth of a degree along the equator is 11.1 km, or 222 km/h if covered in three minutes.
    timestamps = [
        "08:00",
        "08:20",
        "08:40:00.000001",
        "08:43",
        "08:43",
        "23:55",
        "2026-03-02 00:05",
    ]
    rows = [
        make_reading(ts, lat=0.0, lon=step / 10) for step, ts in enumerate(timestamps)
    ]
    events_df = events(spark, *rows, make_reading(vehicle_id="parked"))
    claimed_km = {"V1": 16.7, "parked": 0.0, "silent": 9.0}
    claims_df = claims(
        spark,
        *[claim(vehicle, distance_covered=km) for vehicle, km in claimed_km.items()],
    )
    comparison_df = timelines.distance_check(events_df, claims_df)
    assert collect_values(comparison_df, "vehicle_id", "tracked_km", "overclaimed") == [
        ("V1", pytest.approx(6371 * radians(0.1)), True),
        ("parked", 0, False),
        ("silent", None, None),
    ]


def test_trip_audit_orders_by_event_time_then_message_id(spark):
    same_time = [make_reading(fare=fare) for fare in (5.0, None, 7.0, 6.0)]
    multi_vehicle = [
        make_reading(trip_id="T2", vehicle_id=vehicle) for vehicle in ("V1", "V2")
    ]
    status_reversal = [
        make_reading("08:31", trip_id="T3", status="enroute"),
        make_reading(trip_id="T3"),
    ]
    valid = [
        make_reading("08:31", trip_id="T4"),
        make_reading(trip_id="T4", status="enroute", fare=0.0),
    ]
    events_df = events(
        spark, *same_time, *same_time, *multi_vehicle, *status_reversal, *valid
    )
    assert collect_values(audits.inconsistent_trips(events_df), "*") == [
        ("T1", 2, 0, 1, 7, 6),
        ("T2", 0, 0, 2, 5, 5),
        ("T3", 0, 1, 1, 5, 5),
    ]
