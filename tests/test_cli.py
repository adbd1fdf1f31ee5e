"""End-to-end CLI tests covering one day of operation. All input data is synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from kerbside import cli, schemas
from kerbside.operators.expenses import CLAIM_COLUMNS
from kerbside.sinks.ledgers import LoadPartitionedTable
from kerbside.streaming import runner
from tests.builders import (
    DAY,
    claim,
    write_stream_file,
    make_idle_reading,
    message,
    make_reading,
)
from tests.compare import collect_values


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    def run_cli(*args):
        output = str(tmp_path_factory.mktemp("output") / "rows")
        cli.main([*map(str, args), "--output", output])
        return spark.read.parquet(output)

    return run_cli


@pytest.fixture(scope="module")
def installation(spark, tmp_path_factory):
    """Build a warehouse by publishing a depot file, running the streams and closing one day."""
    base_dir = tmp_path_factory.mktemp("installation")
    warehouse, telemetry, claims, roster = (
        base_dir / name for name in ("w", "t", "c", "r")
    )
    readings = [
        make_reading("08:00", fare=9.0),
        make_idle_reading("12:00"),
        make_idle_reading("13:00", vehicle_id="V2"),
    ]
    write_stream_file(telemetry, schemas.TOPIC, map(message, readings))
    write_stream_file(claims, schemas.TOPIC, [message(claim("V1"))])
    write_stream_file(
        roster, "fleet_roster", [{"vehicle_id": "V1"}, {"vehicle_id": "V2"}]
    )
    (base_dir / "depot.csv").write_text(
        f"{','.join(CLAIM_COLUMNS)}\nE2,V2,1.5,30,0,OK,{DAY},\n"
    )
    for command in (
        ["publish_claims", claims, base_dir / "depot.csv"],
        ["service", warehouse, telemetry, claims],
        ["close", warehouse, roster, "--report-date", DAY],
    ):
        cli.main(["run", *map(str, command)])
    return warehouse


@pytest.mark.parametrize(
    "question, columns, answer",
    [
        ("utilization", "active_vehicles idle_ratio earnings", [(2, 1, 9)]),
        ("earnings", "time_of_day trips", [("morning_peak", 1)]),
        ("live_earnings", "time_of_day trips", [("morning_peak", 1)]),
        ("idle_vehicles", "vehicle_id idle_minutes", [("V1", 240)]),
        ("idle_vehicles --threshold 240", "vehicle_id", []),
        ("live_vehicles", "vehicle_id idle_too_long", [("V1", True), ("V2", False)]),
        ("window_metrics", "trips", [(0,), (1,)]),
        ("profitability --limit 1", "vehicle_id profit", [("V1", 7)]),
        ("attention", "vehicle_id", [("V2",)]),
        ("latest_report", "fleet_profit unprofitable_vehicles", [(-24.5, ["V2"])]),
        ("latest_report_detail", "profit_margin", [(77.78,), (None,)]),
        (
            "freshness --now 2001-01-01",
            "telemetry_last_event_age_seconds",
            [(float("inf"),)],
        ),
    ],
)
def test_show_commands_return_expected_rows(
    installation, result_of, question, columns, answer
):
    assert (
        collect_values(
            result_of("show", *question.split(), installation), *columns.split()
        )
        == answer
    )


def test_reconcile_runs_standalone_for_one_day(installation, result_of):
    assert collect_values(
        result_of("run", "reconcile", installation, DAY), "profit"
    ) == [(-31.5,), (7,)]


def test_close_fails_when_claims_are_missing(installation):
    roster = str(installation.parent / "r")
    with pytest.raises(RuntimeError, match="2026-03-02 have landed"):
        cli.main(
            ["run", "close", str(installation), roster, "--report-date", "2026-03-02"]
        )


def test_backfill_includes_open_windows(installation, result_of, tmp_path):
    location_args = ["--location", f"fleet_metrics={tmp_path}"]
    cli.main(["run", "backfill", str(installation), str(DAY), *location_args])
    assert (
        result_of("show", "window_metrics", installation, *location_args).count() == 3
    )


def test_load_claims_ingests_depot_file_without_topic(installation, warehouse):
    cli.main(["run", "load_claims", warehouse.root, str(installation.parent / "*.csv")])
    assert collect_values(warehouse.expenses.read(), "vehicle_id", "line_no") == [
        ("V2", 2)
    ]


def test_monitor_fires_alerts_after_pending_period(installation, result_of):
    start = datetime.now(UTC) + timedelta(minutes=5)
    for seconds in (0, 30):
        now = start + timedelta(seconds=seconds)
        alerts_df = result_of("run", "monitor", installation, "--now", now.isoformat())
    assert collect_values(alerts_df, "rule_name", "alert_state", "active_since") == [
        ("fleet_loss", "firing", start),
        ("high_idle_share", "pending", start),
        ("long_idle_vehicle", "firing", start),
        ("stale_telemetry", "firing", start),
    ]


def test_monitor_and_show_do_not_read_event_table(
    installation, result_of, monkeypatch, tmp_path, logged
):
    monkeypatch.setattr(LoadPartitionedTable, "partitions", None)
    location_args = [
        f"--location={name}={tmp_path / name}"
        for name in ("alert_state", "metric_samples")
    ]
    assert result_of("run", "monitor", installation, *location_args).count()
    assert logged("gauge_refresh_failed") == []
    for view in ("utilization", "earnings", "idle_vehicles", "freshness"):
        assert result_of("show", view, installation).count()


def test_monitor_reports_unevaluable_rules_as_unknown(
    installation, result_of, tmp_path
):
    # Write a deliberately corrupt Parquet file.
    partition_dir = tmp_path / "vehicle_profitability" / f"report_date={DAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.parquet").write_text("torn")
    tables = "vehicle_profitability", "alert_state", "metric_samples"
    location_args = [f"--location={name}={tmp_path / name}" for name in tables]
    later = (datetime.now(UTC) + timedelta(minutes=5)).isoformat()
    alerts_df = result_of(
        "run", "monitor", installation, "--now", later, *location_args
    )
    assert collect_values(
        alerts_df.filter("rule_name NOT LIKE 'stale_r%'"), "alert_state", "summary"
    ) == [
        ("pending", "More than 60% of the fleet is idle"),
        ("pending", "No telemetry received for over 1 minute"),
        ("pending", "Vehicle V1 idle for too long"),
        ("unknown", "fleet_loss could not be evaluated"),
        ("unknown", "many_unprofitable could not be evaluated"),
    ]


def test_compact_runs_on_event_table(installation, result_of):
    assert collect_values(result_of("run", "compact", installation), "*") == [
        (DAY, True, 1, 1)
    ]


def test_service_runs_continuously_with_trigger_interval(spark, tmp_path, monkeypatch):
    calls = []
    monkeypatch.setattr(runner, "run", lambda _, *args: calls.append(args))
    options = [
        "--every",
        "30s",
        "--location",
        "checkpoints=elsewhere",
        "--state-partitions",
        "64",
    ]
    cli.main(["run", "service", *[str(tmp_path)] * 3, *options])
    assert calls == [("elsewhere", timedelta(seconds=30), 64)]


def test_timeline_merges_log_files(result_of, tmp_path):
    for name, minutes_ago in {"recent": 1, "earlier": 20, "too_old": 40}.items():
        written_at = datetime.now(UTC) - timedelta(minutes=minutes_ago)
        record = {"ts": written_at.isoformat(), "event": name}
        (tmp_path / f"{name}.log").write_text(f"starting\n{json.dumps(record)}\n")
    timeline_df = result_of("run", "timeline", *tmp_path.glob("*.log"), "--since", "30")
    assert collect_values(timeline_df, "seq_no", "event") == [
        (1, "earlier"),
        (2, "recent"),
    ]


def test_query_prints_rows(spark, awkward_dir, capsys):
    cli.main(["query", "idle_alerts", awkward_dir, "--threshold", "800"])
    assert "P900" in capsys.readouterr().out


def test_out_of_range_option_exits_with_usage_error(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["query", "profitability_listing", awkward_dir, "--limit", "101"])
    assert "from 1 to 100" in capsys.readouterr().err
