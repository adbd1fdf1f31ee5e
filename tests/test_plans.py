"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from kerbside.cli import QUERIES
from kerbside.operators.sequences import with_rank
from kerbside.sources.archive import Archive
from tests.builders import DAY, claim, write_stream_file, make_reading

ORDER_DEPENDENT_QUERIES = """
    vehicle_time_in_status distance_check trip_integrity_audit late_event_audit telemetry_gaps
    idle_episodes alert_evaluation alert_episodes counter_rates vehicle_scorecard crash_loops
""".split()

SINGLE_SCAN_QUERIES = """
    fleet_utilization trips_per_hour driver_daily_metrics earnings_grain_comparison
    trip_integrity_audit
""".split()


@pytest.fixture
def plan_of(set_conf, capsys):
    """Disable automatic broadcast joins and return a function that captures a physical plan."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.maxMetadataStringLength", 5000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_order_dependent_queries_partition_windows_by_slice(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows
    assert all("slice#" in window for window in windows)
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|collect_list|collect_set", plan
    )


@pytest.mark.parametrize(
    "name", ["vehicle_latest_state", "trip_final_fare", "expense_current"]
)
def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, awkward_dir, plan_of, name
):
    _, before_shuffle = plan_of(QUERIES[name](spark, awkward_dir)).split("Exchange")
    assert "partial_max" in before_shuffle


def test_vehicle_idle_aggregates_events_without_sorting(spark, awkward_dir, plan_of):
    *_, scan_stage = plan_of(QUERIES["vehicle_idle"](spark, awkward_dir)).split(
        "Exchange"
    )
    assert "partial_max" in scan_stage
    assert "Sort" not in scan_stage


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_archive_is_scanned_once(spark, awkward_dir, plan_of, name):
    result = QUERIES[name](spark, awkward_dir)
    assert result.collect()
    assert plan_of(result).partition("== Initial Plan ==")[0].count("FileScan") == 1


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["vehicle_daily_revenue"](spark, awkward_dir))
    assert not re.search("driver_id|received_at|message_id|sha2", plan)
    assert "Not(EqualTo(trip_id,))" in plan


def test_reconciliation_pushes_down_date_filter(spark, awkward_dir, plan_of):
    plan = plan_of(Archive(spark, awkward_dir).profitability([DAY]))
    assert "GreaterThanOrEqual(event_time,2026-02-28)" in plan


@pytest.mark.parametrize(
    "name", ["telemetry_decode", "request_rollup", "outage_diagnosis"]
)
def test_json_is_parsed_once(spark, awkward_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, awkward_dir)).count("from_json") == 1


def test_samples_are_never_shuffled_by_rule_or_metric_alone(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["alert_evaluation"](spark, awkward_dir))
    assert all(
        "site#" in keys for keys in re.findall(r"Exchange hashpartitioning(.*)", plan)
    )


@pytest.mark.parametrize("name", ["duplicate_event_audit", "expense_id_conflicts"])
def test_count_join_uses_skew_join_for_hot_key(
    spark, tmp_path, set_conf, plan_of, name
):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates = [make_reading()] * 500
    for part in range(3):
        write_stream_file(
            tmp_path / "telemetry_raw.parquet", "telemetry_raw", duplicates
        )
        claims = [claim(f"V{part}-{n}", expense_id="unset") for n in range(500)]
        write_stream_file(tmp_path / "expense_raw.parquet", "expense_raw", claims)
    result = QUERIES[name](spark, str(tmp_path))
    assert result.collect()
    assert "skew=true" in plan_of(result)


def test_with_rank_uses_skew_join_for_heavily_tied_value(spark, set_conf, plan_of):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    profits = spark.range(0, 9000, 1, 3).selectExpr(
        "id", "double(greatest(id, 8990)) AS profit"
    )
    ranked = with_rank(profits, "profit", "rank")
    assert len(ranked.collect()) == 9000
    assert "skew=true" in plan_of(ranked)
