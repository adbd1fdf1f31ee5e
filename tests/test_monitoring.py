"""Tests for alerts, metric time series and logs, using synthetic samples and log lines."""

import json
from datetime import timedelta
from math import inf, nan
from random import Random

import pytest

from kerbside import schemas
from kerbside.operators import alerts, diagnostics, gauges, logs, series
from kerbside.operators.messages import with_messages
from kerbside.plans import monitoring, period
from kerbside.plans.logs import log_parse, log_timeline
from kerbside.sources.archive import Archive
from kerbside.sources.rules import (
    DEFAULT_RULES,
    load_alert_templates,
    build_default_rules,
)
from tests.builders import (
    at,
    write_stream_file,
    make_df,
    make_log_line,
    make_reading,
    rule,
    sample,
    text_line,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sql_rows,
    collect_values,
)


def test_alert_goes_pending_fires_resolves_and_fires_again(spark):
    loads = {0: 10, 5: 11, 13: 11, 15: inf, 20: 3, 25: 11, 35: 11, 40: 11, 45: 11}
    samples = make_df(
        spark, "metric_samples", [sample(*load) for load in loads.items()] * 2
    )
    rules = make_df(spark, "alert_rules", [rule()])
    states = collect_values(
        alerts.evaluate(samples, rules), "sampled_at", "alert_state"
    )
    expected = "inactive pending pending firing inactive pending pending pending firing"
    assert [state for _, state in states] == expected.split()
    episodes = alerts.find_firing_episodes(samples, rules)
    assert collect_values(episodes, "active_since", "fired_at", "resolved_at") == [
        (at("08:00:05"), at("08:00:15"), at("08:00:20")),
        (at("08:00:35"), at("08:00:45"), None),
    ]


def test_alert_runs_continue_across_short_slices(spark, awkward_dir):
    archive = Archive(spark, awkward_dir)
    slice_length = timedelta(seconds=7)
    samples = archive.table("metric_samples")
    rules = archive.rules()
    evaluated = alerts.evaluate(samples, rules, slice_length=slice_length)
    assert_matches_sql(evaluated, "alert_evaluation", awkward_dir)


def test_update_states_shuffles_samples_once_and_keeps_only_run_boundaries(
    spark, monkeypatch, capsys
):
    captured_dfs = []
    with_run_start = alerts.with_run_start

    def spy_with_run_start(df, *args):
        captured_dfs.append(df)
        return with_run_start(df, *args)

    monkeypatch.setattr(alerts, "with_run_start", spy_with_run_start)
    loads = [sample(5 * n, 11 if n >= 100 else 3) for n in range(300)]
    samples = make_df(spark, "metric_samples", loads * 2)
    rules = make_df(spark, "alert_rules", [rule()]).hint("broadcast")
    states = alerts.update_states(
        make_df(spark, schemas.ALERT_STATE, []).hint("broadcast"), samples, rules
    )
    assert collect_values(states, "active_since", "times_fired") == [
        (at("08:08:20"), 1)
    ]

    (checks,) = captured_dfs
    assert checks.count() == 4
    checks.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    # Exclude shuffles on rule_kind, which only carry the sums for the combined rules.
    assert len([line for line in shuffles if "rule_kind" not in line]) == 1


@pytest.mark.parametrize("slice_seconds", [7, 60, 1800])
def test_incremental_state_updates_match_full_evaluation(spark, slice_seconds):
    rng, rows, second, load = Random(3), [], 0, 11
    for _ in range(400):
        second += rng.choice([1, 2, 5, 5, 5, 5, 8, 9])
        load = rng.choice([load] * 5 + [3, 11])
        rows.append(sample(second, load))
    rules = make_df(spark, "alert_rules", [rule()])
    states = []
    for batch in (rows[:150], rows[100:]):
        inputs = make_df(spark, schemas.ALERT_STATE, states), make_df(
            spark, "metric_samples", batch
        )
        updated = alerts.update_states(
            *inputs, rules, slice_length=timedelta(seconds=slice_seconds)
        )
        states = collect_rows(updated)

    evaluated = collect_rows(
        alerts.evaluate(make_df(spark, "metric_samples", rows), rules)
    )
    (state,), latest = states, max(evaluated, key=lambda row: row["sampled_at"])
    episode_starts = {
        row["active_since"] for row in evaluated if row["alert_state"] == alerts.FIRING
    }
    assert state["times_fired"] == len(episode_starts) > 10
    assert all(
        state[name] == latest[name]
        for name in ("observed", "active_since", "alert_state")
    )


def test_update_states_handles_null_keys_duplicates_and_empty_batch(spark):
    null_rows = [
        sample(7, 3) | {name: None}
        for name in ("site", "metric", "label_set", "sampled_at")
    ]
    # A null sample value does not breach the threshold, so it ends the first run.
    null_rows.append(sample(2, 3) | {"sample_value": None})
    rows = [
        *[sample(second, 11) for second in (0, 5, 10, 15)],
        sample(12, nan),
        *null_rows,
    ] * 2
    rules, states = make_df(spark, "alert_rules", [rule()] * 2), []
    for batch in (rows, []):
        inputs = make_df(spark, schemas.ALERT_STATE, states), make_df(
            spark, "metric_samples", batch
        )
        states = collect_rows(alerts.update_states(*inputs, rules))
        actual = [
            (row["active_since"], row["alert_state"], row["times_fired"])
            for row in states
        ]
        assert actual == [(at("08:00:05"), alerts.FIRING, 1)]


def test_observed_negative_zero_is_normalized_to_zero(spark):
    samples = make_df(spark, "metric_samples", [sample(0, -0.0)] * 2)
    rules = make_df(spark, "alert_rules", [rule()])
    (state,) = collect_rows(
        alerts.update_states(make_df(spark, schemas.ALERT_STATE, []), samples, rules)
    )
    assert str(state["observed"]) == "0.0"


def test_sample_data_uses_default_rules(spark, sample_data):
    sample_rules = Archive(spark, str(sample_data / "sf0.001")).rules()
    assert_same_rows(
        collect_rows(build_default_rules(spark)), collect_rows(sample_rules)
    )


def test_stale_telemetry_is_reported_without_any_expense_data(spark, tmp_path):
    write_stream_file(
        tmp_path / "telemetry_raw.parquet", "telemetry_raw", [make_reading()]
    )
    rules = [default_rule._asdict() for default_rule in DEFAULT_RULES]
    write_stream_file(tmp_path / "alert_rules.parquet", "alert_rules", rules)
    assert collect_values(
        monitoring.fleet_alerts(spark, str(tmp_path)), "rule_name", "evaluated"
    ) == [
        ("fleet_loss", False),
        ("many_unprofitable", False),
        ("stale_report", False),
        ("stale_telemetry", True),
    ]


def test_every_gauge_belongs_to_a_group(spark, awkward_dir):
    metrics = collect_values(monitoring.metrics_snapshot(spark, awkward_dir), "metric")
    assert set(metrics) == {
        (name,) for group in gauges.GAUGE_GROUPS.values() for name in group
    }


def test_message_templates_render_labels_and_values(spark):
    active_alerts = [
        ("long_idle_vehicle", "vehicle_id= V,{zone}$1,zone=North", 180.5),
        ("long_idle_vehicle", "old_vehicle_id=V2", inf),
        ("many_unprofitable", "status=UNPROFITABLE", 1234.0),
        ("fleet_loss", "", -2.675),
        ("home {made}", "", 1.5),
    ]
    df = spark.createDataFrame(
        active_alerts, "rule_name string, label_set string, observed double"
    )
    messages = collect_rows(with_messages(df, load_alert_templates(spark)))
    assert [(row["value_text"], row["summary"]) for row in messages] == [
        ("180", "Vehicle  V,{zone}$1 idle for too long"),
        ("+Inf", "Vehicle  idle for too long"),
        ("1234", "1234 vehicles unprofitable on the latest day"),
        ("-2.67", "Fleet made a loss on the latest reconciled day"),
        ("2", "home {made}"),
    ]
    assert all(
        row["value_text"] in row["summary"] + row["description"] for row in messages
    )
    assert "North" in messages[0]["description"]


def test_active_alerts_use_templates_from_file(spark, awkward_dir, tmp_path):
    template = {"rule_name": "slowly", "summary": "{a} at {value_text}", "decimals": 1}
    (tmp_path / "texts.jsonl").write_text(json.dumps(template))
    messages = monitoring.alert_messages(
        spark, awkward_dir, str(tmp_path / "texts.jsonl")
    )
    key = [*alerts.ALERT_KEY, "sampled_at", "alert_state"]
    active_alerts = [
        row
        for row in collect_sql_rows("alert_evaluation", awkward_dir)
        if row["active_since"]
    ]
    assert collect_values(messages, *key) == sorted(
        tuple(row[name] for name in key) for row in active_alerts
    )
    summaries = set(collect_values(messages.filter("rule_name = 'slowly'"), "summary"))
    assert (
        {("1 at 20.0",)}
        <= summaries
        <= {("1 at 20.0",), ("1 at 40.0",), ("1 at +Inf",)}
    )


def test_parse_drops_lines_that_are_not_a_single_json_object(spark):
    valid_json = make_log_line("started")["line_text"]
    lines = [
        valid_json,
        valid_json + ', "x": 1',
        f'null,"body":{valid_json}',
        f"{valid_json},{valid_json}",
    ]
    assert logs.parse(make_df(spark, "log_lines", map(text_line, lines))).count() == 1


def test_counter_decrease_is_treated_as_reset(spark):
    counts = {0: 100, 290: 130, 310: 4, 5000: 10}
    samples = make_df(
        spark, "metric_samples", [sample(*count) for count in counts.items()]
    )
    rates = collect_values(
        series.compute_counter_rates(samples, "load"),
        "window_start",
        "increase",
        "resets",
    )
    assert rates == [(at("08:00"), 30, 0), (at("08:05"), 4, 1), (at("09:20"), 6, 0)]


def test_freshness_ignores_future_timestamps_and_is_infinite_without_data(spark):
    timestamps = ["07:59", "07:59:00.000001", "07:59:58.5", "08:00:01"]
    df = make_df(spark, "t timestamp", [{"t": at(ts)} for ts in timestamps])
    assert collect_values(gauges.freshness(df, df.limit(0), at("08:00")), "*") == [
        (1.5, 2, inf)
    ]


def build_expected_records(data_dir):
    records = collect_sql_rows("log_records", data_dir)
    for record in records:
        fields = json.loads(record.pop("body")).items()
        top_level_keys = {"ts", *logs.LABELS}
        record["details"] = {
            k: v for k, v in fields if v is not None and k not in top_level_keys
        }
    return records


def collect_with_parsed_details(df):
    return [row | {"details": json.loads(row["details"])} for row in collect_rows(df)]


def test_log_parse_preserves_extra_fields_in_details(spark, awkward_dir, sample_data):
    for data_dir in (awkward_dir, str(sample_data / "sf0.01")):
        parsed = collect_with_parsed_details(log_parse(spark, data_dir))
        assert_same_rows(parsed, build_expected_records(data_dir))


@pytest.mark.parametrize(
    "level, labels",
    [
        ("WARNING", {}),
        ("INFO", {"event": "http_request"}),
        ("ERROR", {"service": "api", "stage": "serving"}),
    ],
)
def test_log_timeline_returns_latest_matching_records(
    spark, awkward_dir, level, labels
):
    def get_severity(level_name):
        return {"WARNING": 1, "ERROR": 2}.get(level_name, 0)

    matching_records = [
        record
        for record in build_expected_records(awkward_dir)
        if record["ts"] >= period.LOGS_AS_OF - timedelta(minutes=5)
        and get_severity(record["level"]) >= get_severity(level)
        and labels.items() <= record.items()
    ]
    expected = sorted(
        matching_records, key=lambda record: (record["ts"], record["line_id"])
    )[-40:]
    for seq_no, record in enumerate(expected, start=1):
        record["seq_no"] = seq_no
        del record["log_source"]
    assert expected
    result = log_timeline(spark, awkward_dir, level=level, **labels)
    assert_same_rows(collect_with_parsed_details(result), expected)


@pytest.mark.parametrize("option", [{"level": "DEBUG"}, {"tail": 0}])
def test_log_timeline_rejects_invalid_options(spark, awkward_dir, option):
    with pytest.raises(ValueError, match="must be"):
        log_timeline(spark, awkward_dir, **option)


def test_detects_crash_loop_in_streaming_job_logs(spark):
    batch = {"table": "fleet_metrics", "batch_id": 7}
    lines = [
        make_log_line("table_upsert_failed", ts, **batch) for ts in ("08:01", "08:03")
    ]
    lines += [
        make_log_line("table_upsert", ts, **batch) for ts in ("08:00", "08:05", "08:09")
    ]
    lines += [
        make_log_line("streaming_job_started", ts) for ts in ("08:01", "08:02", "08:04")
    ]
    log_df = make_df(spark, "log_lines", lines)
    loops = diagnostics.crash_loops(
        diagnostics.repeated_failures(log_df, "table"), log_df, "table"
    )
    assert collect_values(loops, "failures", "restarts", "recovered_at") == [
        (2, 2, at("08:05"))
    ]
