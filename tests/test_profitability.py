"""Tests for expense claims, reconciliation and profitability reports, using synthetic rows."""

from datetime import date

import pytest

from kerbside.operators import expenses, profitability, reports
from tests.builders import DAY, at, claim, claims, events, make_df, make_reading
from tests.compare import collect_rows, collect_values


def run_reconciliation(spark, **vehicles):
    """Reconcile a single day from each vehicle's fares, fuel cost and maintenance cost."""
    readings = [
        make_reading(vehicle_id=vehicle_id, trip_id=f"T{i}", fare=fare)
        for vehicle_id, (fares, _, _) in vehicles.items()
        for i, fare in enumerate(fares)
    ]
    claim_rows = [
        claim(vehicle_id, fuel_cost=fuel_cost, maintenance_cost=maintenance_cost)
        for vehicle_id, (_, fuel_cost, maintenance_cost) in vehicles.items()
    ]
    return profitability.reconcile(events(spark, *readings), claims(spark, *claim_rows))


def test_keeps_latest_received_valid_claim(spark):
    current = claims(
        spark,
        claim(
            fuel_cost=3.0,
            service_flag=None,
            generated_at="",
            received_at=at("2026-03-03"),
        ),
        claim(fuel_cost=1.0, generated_at="2026-03-09T00:00:00Z"),
        claim(fuel_cost=-4.0, received_at=at("2026-03-04 00:00")),
    )
    assert collect_values(current, "fuel_cost", "service_flag", "generated_at") == [
        (3.0, None, None)
    ]


def test_reject_reason_is_first_failed_validation(spark):
    raw_claims = [
        claim("", expense_id=""),
        claim(None, fuel_cost=None),
        claim(expense_date="1 March"),
    ]
    validated = expenses.validate(make_df(spark, "expense_raw", raw_claims))
    reasons = [row["reject_reason"] for row in collect_rows(validated)]
    assert reasons == [None, "vehicle_id", "expense_date"]


def test_unknown_vehicle_can_mask_missing_vehicle_in_completeness_check(spark):
    roster = make_df(
        spark, "fleet_roster", [{"vehicle_id": "V1"}, {"vehicle_id": "V2"}]
    )
    completeness = expenses.check_completeness(
        claims(spark, claim("V1"), claim("v2")), roster
    )
    assert collect_values(completeness, "*") == [(DAY, 2, 2, True, 1, 1)]


def test_profitability_status_at_boundary_values(spark):
    reconciled = run_reconciliation(
        spark,
        a_loss=([20.0], 10.0, 10.01),
        b_even=([0.3], 0.1, 0.2),
        c_thin=([100.0], 90.01, 0.0),
        d_ten=([0.3, 0.4], 0.63, 0.0),
        e_parked=([], 0.0, 0.0),
        f_only_costs=([0.0], 1.0, 0.0),
        g_no_claim=([50.0], None, None),
    )
    assert collect_values(
        reconciled, "vehicle_id", "profit", "profit_margin", "profitability_status"
    ) == [
        ("a_loss", -0.01, -0.05, "UNPROFITABLE"),
        ("b_even", 0, 0, "AT_RISK"),
        ("c_thin", 9.99, 9.99, "AT_RISK"),
        ("d_ten", 0.07, 10, "PROFITABLE"),
        ("e_parked", 0, None, "PROFITABLE"),
        ("f_only_costs", -1, None, "UNPROFITABLE"),
    ]


def test_attention_list_matches_service_flag_exactly(spark):
    flags = {"V1": "SERVICE_REQUIRED", "V2": "service_required", "V3": None}
    claim_rows = [
        claim(vehicle_id, fuel_cost=0.0, service_flag=flag)
        for vehicle_id, flag in flags.items()
    ]
    reconciled = profitability.reconcile(
        events(spark, make_reading()), claims(spark, *claim_rows)
    )
    assert collect_values(reports.build_attention_list(reconciled), "vehicle_id") == [
        ("V1",)
    ]


def test_report_sums_rounded_amounts_and_lists_least_profitable_first(spark):
    reconciled = run_reconciliation(
        spark, b=([1.005], 2.0, 0.0), B=([1.005], 2.0, 0.0), z=([1.005], 2.001, 0.0)
    )
    assert collect_rows(reports.build_consolidated_report(reconciled)) == [
        {
            "report_date": DAY,
            "vehicles": 3,
            "fleet_earnings": 3.03,
            "fleet_operating_cost": 6,
            "fleet_profit": -2.97,
            "status_counts": {"PROFITABLE": 0, "AT_RISK": 0, "UNPROFITABLE": 3},
            "unprofitable_vehicles": ["z", "B", "b"],
            "at_risk_vehicles": [],
        }
    ]


def test_listing_includes_earlier_days_up_to_limit(spark):
    claims_df = claims(
        spark,
        claim("V2"),
        *[claim(vehicle_id, date(2026, 2, 1)) for vehicle_id in ("V3", "V1")],
    )
    page = reports.build_listing(
        profitability.reconcile(events(spark, make_reading()), claims_df), limit=2
    )
    assert collect_values(page, "seq_no", "vehicle_id") == [(1, "V2"), (2, "V1")]


@pytest.mark.parametrize("limit", [0, 101])
def test_listing_rejects_out_of_range_limit(spark, limit):
    with pytest.raises(ValueError, match="from 1 to 100"):
        reports.build_listing(run_reconciliation(spark, V1=([1.0], 0.0, 0.0)), limit)


def test_missing_day_ends_streak_without_extending_weekly_window(spark):
    fuel_costs = {1: 0.0, 7: 1.0, 8: 2.0, 10: 4.0, 15: 8.0}
    claim_rows = [
        claim(day=date(2026, 4, day), fuel_cost=cost)
        for day, cost in fuel_costs.items()
    ]
    reconciled = profitability.reconcile(
        events(spark, make_reading()), claims(spark, *claim_rows)
    )
    assert collect_values(
        reports.find_losing_streaks(reconciled), "days", "loss", "ongoing"
    ) == [(2, 3, False)]
    trend = reports.compute_weekly_trend(reconciled).drop("vehicle_id")
    assert [row[1:] for row in collect_values(trend, "*")] == [
        (1, 0, None, False),
        (2, -1, None, False),
        (2, -3, 0, True),
        (3, -7, 0, True),
        (2, -12, -3, False),
    ]


def test_daily_cost_is_allocated_by_trip_end_zone(spark):
    events_df = events(
        spark,
        make_reading("08:00", fare=6.0),
        make_reading("10:00", fare=6.0, lat=6.9),
        make_reading("08:00", trip_id="T2", fare=2.0),
        make_reading("21:00", trip_id="free", fare=0.0),
    )
    claims_df = claims(spark, claim(fuel_cost=4.0), claim("parked", fuel_cost=1.5))
    assert collect_values(
        profitability.compute_zone_profit(events_df, claims_df).drop("report_date"), "*"
    ) == [
        ("Colombo_Northeast", "morning_peak", 2, 1, 1),
        ("Colombo_Southeast", "midday", 6, 3, 3),
        ("unknown", "unknown", 0, 1.5, -1.5),
    ]
