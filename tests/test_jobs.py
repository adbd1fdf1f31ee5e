"""Tests for batch job output and logging, using synthetic edge-case IDs and simulated failures."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from kerbside.jobs import claims as claim_jobs
from kerbside.jobs import reconciliation
from kerbside.operators import expenses, logs
from kerbside.operators.expenses import CLAIM_COLUMNS
from kerbside.operators.profitability import PROFITABILITY_COLUMNS
from kerbside.plans.expenses import daily_expense_feed, expense_file_load, expense_merge
from kerbside.plans.profitability import (
    daily_close,
    daily_report,
    daily_report_export,
    profitability_restatement,
    reconcile_day,
)
from kerbside.sources import text
from kerbside.sources.archive import Archive
from tests.builders import DAY, claim, claims, make_df, make_reading, write_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sql_rows,
    collect_values,
)

PREVIOUS_DAY = date(2026, 2, 28)
EDGE_CASE_IDS = [
    " V1 ",
    "a,b",
    'say "hi"',
    '"',
    "",
    "Vé\U0001f695",
    "back\\",
    "#1",
    "a\nb",
    "a\r\nb",
]


def read_csv_parts(directory: str) -> list[list[list[str]]]:
    """Read each part file with the standard CSV reader and return its rows, header first."""
    parts = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts


def read_csv_records(directory: str, header) -> list[dict]:
    parts = read_csv_parts(directory)
    assert {tuple(part[0]) for part in parts} == {tuple(header)}
    return [dict(zip(header, row, strict=True)) for part in parts for row in part[1:]]


def get_warned_vehicle_ids(log: dict) -> list[str]:
    """Return the vehicle IDs from an export's unprofitable-vehicle warnings."""
    parts = Path(log["unprofitable_log"]).glob("part-*")
    lines = [line for part in parts for line in part.read_bytes().splitlines()]
    return [json.loads(line)["vehicle_id"] for line in lines]


def test_claims_round_trip_through_exports_and_messages(
    spark, tmp_path, warehouse, logged
):
    raw_claims = [
        claim(vehicle_id, service_flag=vehicle_id or None, fuel_cost=0.1 + 0.2)
        for vehicle_id in EDGE_CASE_IDS
    ]
    raw_claims += [
        claim(
            day=PREVIOUS_DAY,
            service_flag="SERVICE_REQUIRED",
            generated_at=None,
            fuel_cost=1e21,
        )
    ]
    data_dir = write_tables(tmp_path / "in", expense_raw=raw_claims)
    expected = collect_rows(Archive(spark, data_dir).claims().select(*CLAIM_COLUMNS))

    published_df = daily_expense_feed(
        spark, data_dir, None, str(tmp_path / "topic"), warehouse.root
    )

    for row in collect_rows(published_df):
        payload = json.loads(row["msg_value"])
        assert (tuple(payload), payload["vehicle_id"]) == (
            CLAIM_COLUMNS,
            row["msg_key"],
        )
        assert row["export_name"] == f"vehicle_expenses_{payload['expense_date']}"
    topic_df = spark.read.parquet(str(tmp_path / "topic"), recursiveFileLookup=True)
    decoded_df = expenses.get_valid_claims(expenses.decode(topic_df)).select(
        *CLAIM_COLUMNS
    )
    assert_same_rows(collect_rows(decoded_df), expected)
    exports = warehouse.expense_exports
    assert {
        r["vehicle_id"] for r in read_csv_records(exports.path(DAY), CLAIM_COLUMNS)
    } == set(EDGE_CASE_IDS)
    assert_same_rows(
        collect_rows(exports.read(DAY)) + collect_rows(exports.read(PREVIOUS_DAY)),
        expected,
    )
    counts = [
        (log["records"], log["service_required"])
        for log in logged("expense_file_written")
    ]
    assert counts == [(1, 1), (len(EDGE_CASE_IDS), 0)]


def test_republishing_a_day_overwrites_only_its_export(spark, tmp_path, warehouse):
    first_dir = write_tables(
        tmp_path / "first", expense_raw=[claim("old"), claim("old", PREVIOUS_DAY)]
    )
    second_dir = write_tables(
        tmp_path / "second", expense_raw=[claim("new"), claim("new", PREVIOUS_DAY)]
    )
    daily_expense_feed(spark, first_dir, warehouse=warehouse.root)
    daily_expense_feed(spark, second_dir, DAY, warehouse=warehouse.root)
    vehicle_ids = [
        collect_values(warehouse.expense_exports.read(day), "vehicle_id")
        for day in (PREVIOUS_DAY, DAY)
    ]
    assert vehicle_ids == [[("old",)], [("new",)]]


def test_report_is_sorted_across_part_files(
    spark, tmp_path, warehouse, logged, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    costs = dict.fromkeys(EDGE_CASE_IDS, 1.0) | {
        "z": 1.004,
        "worst": 2.675,
        "free": 0.0,
    }
    raw_claims = [
        claim(vehicle_id, fuel_cost=cost) for vehicle_id, cost in costs.items()
    ]
    data_dir = write_tables(tmp_path / "in", expense_raw=raw_claims)

    exported_df = daily_report_export(spark, data_dir, DAY, warehouse.root)

    expected_order = ["worst", "z", *sorted(EDGE_CASE_IDS), "free"]
    records = read_csv_records(warehouse.reports.path(DAY), PROFITABILITY_COLUMNS)
    assert len(read_csv_parts(warehouse.reports.path(DAY))) > 1
    assert [record["vehicle_id"] for record in records] == expected_order
    assert (records[0]["profit"], records[0]["profit_margin"]) == ("-2.68", "")
    assert collect_values(exported_df, "vehicle_id") == [
        (vehicle_id,) for vehicle_id in sorted(expected_order)
    ]
    (log,) = logged("profitability_report_exported")
    assert (log["vehicles"], sorted(get_warned_vehicle_ids(log))) == (
        len(expected_order),
        sorted(expected_order[:-1]),
    )

    assert daily_report_export(
        spark, write_tables(tmp_path / "no"), DAY, warehouse.root
    ).isEmpty()
    assert read_csv_parts(warehouse.reports.path(DAY)) == [
        [list(PROFITABILITY_COLUMNS)]
    ]


def test_export_logs_every_unprofitable_vehicle(spark, tmp_path, warehouse, logged):
    vehicle_ids = [f"V{i:03}" for i in range(200)]
    raw_claims = [*map(claim, vehicle_ids), claim("free", fuel_cost=0.0)]
    daily_report_export(
        spark,
        write_tables(tmp_path / "in", expense_raw=raw_claims),
        DAY,
        warehouse.root,
    )
    (log,) = logged("profitability_report_exported")
    assert (log["unprofitable_count"], sorted(get_warned_vehicle_ids(log))) == (
        200,
        vehicle_ids,
    )
    logs_df = logs.parse_records(text.log_lines(spark, [warehouse.logs.path], "here"))
    assert (
        collect_values(logs_df, "level", "event")
        == [("WARNING", "vehicle_unprofitable")] * 200
    )


def test_reconcile_day_is_idempotent_except_for_calculated_at(
    spark, awkward_dir, warehouse, logged
):
    expected = [
        r
        for r in collect_sql_rows("reconcile_all_days", awkward_dir)
        if r["report_date"] == DAY
    ]
    timestamps = []
    for _ in range(2):
        stored_rows = collect_rows(
            reconcile_day(spark, awkward_dir, DAY, warehouse.root)
        )
        (calculated_at,) = {row.pop("calculated_at") for row in stored_rows}
        timestamps.append(calculated_at)
        assert_same_rows(stored_rows, expected)
    assert timestamps[0] < timestamps[1]
    for log in logged("profitability_reconciled"):
        assert log["rows"] == sum(log["status_counts"].values()) == len(expected)


def test_reconcile_day_retains_vehicles_missing_from_new_input(
    spark, tmp_path, warehouse
):
    for vehicle_id in ("V1", "V2"):
        data_dir = write_tables(tmp_path / vehicle_id, expense_raw=[claim(vehicle_id)])
        stored_df = reconcile_day(spark, data_dir, DAY, warehouse.root)
    assert collect_values(stored_df, "vehicle_id") == [("V1",), ("V2",)]


def test_daily_close_can_be_retried_after_failure(
    spark, tmp_path, warehouse, logged, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in",
        telemetry_raw=[make_reading()],
        expense_raw=[claim("V1"), claim("V2"), claim("V1", PREVIOUS_DAY)],
        fleet_roster=[{"vehicle_id": "V1"}, {"vehicle_id": "V2"}],
    )

    def raise_disk_full(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="no space"):
        patch.setattr(reconciliation, "export_reports", raise_disk_full)
        daily_close(spark, data_dir, warehouse=warehouse.root)
    (failure,) = logged("task_failed")
    assert (failure["level"], failure["task_id"]) == ("ERROR", "export_reports")

    assert collect_values(
        daily_close(spark, data_dir, warehouse=warehouse.root), "*"
    ) == [
        (PREVIOUS_DAY, 1, 2, "incomplete", None, None, None, None, None),
        (DAY, 2, 2, "reported", 1, 0, 1, 1.0, "profitability_report_2026-03-01"),
    ]
    assert warehouse.profitability.partitions() == [str(DAY)]
    assert warehouse.reports.read(DAY).count() == 2
    assert not Path(warehouse.reports.path(PREVIOUS_DAY)).exists()


def test_restatement_updates_profitability_table(spark, awkward_dir, warehouse):
    profitability_restatement(spark, awkward_dir, warehouse.root)
    stored_df = warehouse.profitability.read().drop("calculated_at")
    assert_matches_sql(stored_df, "reconcile_all_days", awkward_dir)


def test_daily_report_writes_per_vehicle_detail(spark, awkward_dir, warehouse):
    daily_report(spark, awkward_dir, warehouse.root)
    assert_matches_sql(
        warehouse.report_detail.read(), "daily_report_detail", awkward_dir
    )


@pytest.mark.parametrize("load", [expense_file_load, expense_merge])
def test_claim_load_is_idempotent(spark, awkward_dir, warehouse, load):
    runs = [
        collect_values(load(spark, awkward_dir, warehouse.root), *CLAIM_COLUMNS)
        for _ in range(2)
    ]
    assert runs[0] == runs[1]


def load_file(warehouse, file_name: str, **fuel_costs: float) -> list[tuple]:
    """Load one depot file and return the stored fuel costs."""
    lines = [
        "header",
        *(f"E,{v},{cost},0,0,OK,{DAY}," for v, cost in fuel_costs.items()),
    ]
    rows = [
        dict(file_name=file_name, line_no=n, line_text=line)
        for n, line in enumerate(lines, 1)
    ]
    claim_jobs.load_lines(make_df(warehouse.spark, "expense_files", rows), warehouse)
    return collect_values(warehouse.expenses.read(), "vehicle_id", "fuel_cost")


def test_corrected_file_updates_claim_despite_lower_line_number(warehouse):
    load_file(warehouse, "depot.csv", V1=5, V2=999)
    for _ in range(2):
        assert load_file(warehouse, "depot.csv", V2=20) == [("V1", 5), ("V2", 20)]


def test_later_file_names_and_other_feeds_take_precedence(spark, warehouse, logged):
    claim_jobs.store(claims(spark, claim("V1", fuel_cost=1.0)), warehouse)
    load_file(warehouse, "b.csv", V2=2)
    assert load_file(warehouse, "a.csv", V1=7, V2=7, V3=7) == [
        ("V1", 1),
        ("V2", 2),
        ("V3", 7),
    ]
    log = logged("expenses_stored")[-1]
    assert (log["rows"], log["outranked"]) == (1, 2)
