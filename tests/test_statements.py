"""Test that query results match their reference SQL statements, where one exists."""

import pytest

from kerbside.cli import QUERIES
from kerbside.operators import sequences
from kerbside.plans import sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = sorted(filter(sql.has_statement, QUERIES))

# One query per input table, plus those that bucket timestamps by day or hour.
MAIN_QUERIES = """
    fleet_utilization reconcile_all_days daily_close expense_file_load topics_to_profitability
    fleet_metrics_stream vehicle_time_in_status fleet_state_history alert_episodes outage_diagnosis
""".split()

SLICED_QUERIES = ["vehicle_time_in_status", "distance_check", "trip_integrity_audit"]

# Queries that cache rows on the executors while updating a table.
CACHING_QUERIES = [
    "expense_merge",
    "telemetry_dedupe_stream",
    "fleet_metrics_late_data",
]

# Queries that return rows or write files even when the input is empty.
ALWAYS_NONEMPTY_QUERIES = """
    data_freshness metrics_snapshot daily_report daily_report_export daily_close expense_merge
    profitability_listing streaming_service_restart profitability_stream late_event_audit
""".split()


@pytest.mark.parametrize("name", SLICED_QUERIES)
@pytest.mark.parametrize(
    "slices", [1, 100_000], ids=["no_key_is_hot", "every_key_is_hot"]
)
def test_matches_sql_at_extreme_slice_counts(
    spark, awkward_dir, monkeypatch, name, slices
):
    monkeypatch.setattr(sequences, "_slice_count", lambda _: slices)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", MAIN_QUERIES)
def test_matches_sql_on_sample_data_in_non_utc_time_zone(
    spark, sample_data, set_conf, name
):
    set_conf("spark.sql.session.timeZone", "Asia/Kathmandu")
    data_dir = str(sample_data / "sf0.001")
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)
