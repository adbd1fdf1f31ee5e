"""Tests for stream restarts and micro-batch replay, using simulated failures."""

import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from kerbside import schemas
from kerbside.operators import diagnostics, trips
from kerbside.plans import streams as recorded
from kerbside.session import shared_folder, side_by_side
from kerbside.sinks import ledgers
from kerbside.sinks.ledgers import LoadPartitionedTable
from kerbside.sources.archive import Archive
from kerbside.sources.topics import FolderTopic, stream_files
from kerbside.streaming import earnings, ingest, profitability, states
from kerbside.streaming.runner import CLUSTER_DEFAULTS, run, stream_settings
from kerbside.streaming.service import INGEST_STREAMS, choose_streams
from tests.builders import (
    DAY,
    at,
    claim,
    claims,
    write_stream_file,
    events,
    make_df,
    message,
    make_reading,
    text_line,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_rows, collect_values


class FakeTopic:
    """A file-backed topic that tests can publish messages to."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.folder = folder
        self.messages = FolderTopic(str(folder)).stream(spark)

    def send(self, *rows):
        write_stream_file(self.folder, schemas.TOPIC, map(message, rows))


@pytest.fixture
def readings(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "readings")


@pytest.fixture
def costs(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "costs")


def simulate_crash_before_commit(stream, checkpoint_dir, trigger_interval=None):
    """Write the pending batch, then fail before the commit so that the next run replays it."""

    def write_then_fail(batch_df):
        stream.store(batch_df)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        run([replace(stream, store=write_then_fail)], checkpoint_dir, trigger_interval)


ORDER_INDEPENDENT_STREAMS = {
    "topic_events": (
        ingest.event_stream,
        lambda w: w.events.read().drop("processed_at"),
    ),
    "telemetry_dedupe_stream": (
        ingest.distinct_event_stream,
        lambda w: w.distinct_events.read(),
    ),
    "vehicle_state_stream": (states.vehicle_state_stream, states.current_vehicles),
    "fleet_earnings_stream": (earnings.earnings_stream, earnings.current_earnings),
    "expense_ingest_stream": (
        ingest.expense_stream,
        lambda w: w.expenses.read().select(*schemas.names(schemas.CLAIM)),
    ),
}


@pytest.mark.parametrize("statement", ORDER_INDEPENDENT_STREAMS)
def test_stream_handles_reordering_and_replay(
    spark, awkward_dir, warehouse, readings, statement
):
    build_stream, read_result = ORDER_INDEPENDENT_STREAMS[statement]
    topic = (
        "expense_topic" if build_stream is ingest.expense_stream else "telemetry_topic"
    )
    messages = collect_rows(Archive(spark, awkward_dir).table(topic))
    Random(4).shuffle(messages)
    stream = build_stream(readings.messages, warehouse)

    write_stream_file(readings.folder, schemas.TOPIC, messages[::2])
    run([stream], warehouse.checkpoints)
    write_stream_file(readings.folder, schemas.TOPIC, messages[1::2])
    simulate_crash_before_commit(stream, warehouse.checkpoints)
    run([stream], warehouse.checkpoints)

    assert_matches_sql(read_result(warehouse), statement, awkward_dir)


def test_alert_hold_times_survive_restart_and_replay(
    spark, awkward_dir, warehouse, tmp_path
):
    archive = Archive(spark, awkward_dir)
    input_dir = tmp_path / "samples"
    samples = collect_rows(archive.table("metric_samples"))
    write_stream_file(
        input_dir,
        "metric_samples",
        [s for s in samples if s["sampled_at"] < at("08:31")],
    )
    samples_df = stream_files(spark, str(input_dir), schemas.INPUTS["metric_samples"])
    stream = states.alert_state_stream(samples_df, warehouse, archive.rules())

    simulate_crash_before_commit(stream, warehouse.checkpoints)
    write_stream_file(input_dir, "metric_samples", samples)
    run([stream], warehouse.checkpoints)

    assert_matches_sql(warehouse.alert_state.read(), "alert_state_stream", awkward_dir)


def test_stored_events_have_date_partition_and_ingestion_time(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        stored_df = recorded.telemetry_ingest_stream(spark, awkward_dir, warehouse.root)
    timestamped_df = stored_df.dropna(subset="processed_at")
    assert_matches_sql(timestamped_df.drop("processed_at"), "topic_events", awkward_dir)
    event_dates = {
        str(ts.date()) for (ts,) in collect_values(stored_df, "event_timestamp")
    }
    assert warehouse.events.partitions() == sorted(event_dates)


def test_batch_byte_limit_splits_only_oversized_files(spark, tmp_path, logged):
    topic = tmp_path / "telemetry_topic.parquet"
    for count in (1, 1, 1, 1, 1, 400):
        write_stream_file(
            topic,
            schemas.TOPIC,
            [message(make_reading(fare=n / 7)) for n in range(count)],
        )
    small_size = sorted(file.stat().st_size for file in topic.iterdir())[-2]
    shared_dir = Path(shared_folder(spark))
    existing_dirs = set(shared_dir.glob("pieces-*"))

    assert (
        recorded.vehicle_state_stream(
            spark, str(tmp_path), batch_bytes=3 * small_size
        ).count()
        == 1
    )

    (split_dir,) = set(shared_dir.glob("pieces-*")) - existing_dirs
    assert spark.read.parquet(str(split_dir)).count() == 400
    batch_sizes = [log["input_rows"] for log in logged("query_progress")]
    assert len(logged("query_started")) == 1
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == 405 and max(batch_sizes) < 200


@pytest.fixture
def reads(monkeypatch):
    """Record the table name and row count of each partition read on a LoadPartitionedTable."""
    read_log = []
    original_read = LoadPartitionedTable._read_with_partition

    def read_spy(table, partitions, *args):
        df = original_read(table, partitions, *args)
        files = [urlsplit(file).path for file in df.inputFiles()]
        read_log.append(
            (table.name, sum(pq.read_metadata(file).num_rows for file in files))
        )
        return df

    monkeypatch.setattr(LoadPartitionedTable, "_read_with_partition", read_spy)
    return read_log


def test_micro_batches_avoid_full_day_scans(spark, warehouse, readings, costs, reads):
    costs.send(*[claim(f"V{hour}") for hour in range(20)])
    for hour in range(20):
        ids = {"vehicle_id": f"V{hour}", "trip_id": f"T{hour}"}
        readings.send(
            *[make_reading(f"{hour:02}:0{n}", fare=float(n), **ids) for n in range(5)]
        )
    throttled_df = FolderTopic(
        str(readings.folder), {"maxFilesPerTrigger": "1"}
    ).stream(spark)
    names = ["vehicle_profitability", "fleet_earnings", "distinct_events"]
    streams = choose_streams(throttled_df, costs.messages, warehouse, names)
    queries = run(streams, warehouse.checkpoints)

    assert [query.lastProgress.batchId for query in queries] == [19] * 3
    max_rows_read = dict(sorted(reads))
    assert max_rows_read["telemetry_events"] == max_rows_read["distinct_events"] == 0
    assert (
        0 < max_rows_read["daily_fares"] <= 6
        and 0 < max_rows_read["best_readings"] <= 6
    )
    assert collect_values(warehouse.profitability.read(), "profit") == [(2,)] * 20
    assert (
        sum(
            amount
            for (amount,) in collect_values(warehouse.earnings.read(), "earnings")
        )
        == 80
    )
    assert warehouse.distinct_events.read().count() == 100


def test_late_original_rewrites_only_load_containing_its_duplicate(warehouse, readings):
    stream = ingest.distinct_event_stream(readings.messages, warehouse)
    table_dir = Path(warehouse.distinct_events.folder.path)
    readings.send(make_reading("08:10", fare=1.0))
    run([stream], warehouse.checkpoints)
    unaffected_files = set(table_dir.glob("event_hour=*/*/*.parquet"))
    readings.send(
        make_reading(fare=9.0, received_at=at("09:30")), make_reading("09:30", fare=3.0)
    )
    run([stream], warehouse.checkpoints)
    unaffected_files |= set(table_dir.glob("event_hour=*_9/*/*.parquet"))

    readings.send(make_reading(fare=2.0))
    run([stream], warehouse.checkpoints)

    assert len(unaffected_files) == 2 and all(
        file.exists() for file in unaffected_files
    )
    assert sorted(collect_values(warehouse.distinct_events.read(), "fare")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert not list(table_dir.glob("_staging-*"))


def test_crash_while_replacing_duplicate_loses_no_events(
    warehouse, readings, monkeypatch
):
    stream = ingest.distinct_event_stream(readings.messages, warehouse)
    readings.send(
        make_reading("08:10", fare=1.0), make_reading(fare=9.0, received_at=at("09:30"))
    )
    run([stream], warehouse.checkpoints)
    readings.send(make_reading(fare=2.0), make_reading("08:40", fare=3.0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LoadPartitionedTable, "_put_in_place", None)
        run([stream], warehouse.checkpoints)
    run([stream], warehouse.checkpoints)
    assert sorted(collect_values(warehouse.distinct_events.read(), "fare")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_large_batch_with_few_duplicates_uses_broadcast_join(
    warehouse, readings, set_conf, monkeypatch, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 8000)
    original_gathered = LoadPartitionedTable.gathered

    def explain_spy(table, df):
        df.explain()
        return original_gathered(table, df)

    monkeypatch.setattr(LoadPartitionedTable, "gathered", explain_spy)
    stream = ingest.distinct_event_stream(readings.messages, warehouse)
    for start_id in (0, 1999):
        readings.send(
            *[make_reading(vehicle_id=f"V{start_id + n}") for n in range(2000)]
        )
        run([stream], warehouse.checkpoints)

    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans and "SortMergeJoin" not in plans
    assert warehouse.distinct_events.read().count() == 3999


def test_partition_with_few_late_events_is_scanned_once(
    warehouse, readings, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", 80)
    scanned_hours = []
    original_set_aside = LoadPartitionedTable.set_aside

    def scan_spy(table, df):
        scanned_hours.append(
            set(re.findall(r"event_hour=[\d-]+_(\d+)", " ".join(df.inputFiles())))
        )
        return original_set_aside(table, df)

    monkeypatch.setattr(LoadPartitionedTable, "set_aside", scan_spy)
    stream = ingest.distinct_event_stream(readings.messages, warehouse)
    resend_fields = {"fare": 9.0, "received_at": at("11:00")}
    readings.send(
        make_reading("08:30", **resend_fields), make_reading("09:30", **resend_fields)
    )
    run([stream], warehouse.checkpoints)
    readings.send(
        make_reading("08:30"),
        *[make_reading("09:30", vehicle_id=f"V{n}") for n in range(20)],
    )
    run([stream], warehouse.checkpoints)

    # The first batch had no stored events to look up.
    assert scanned_hours == [{"9"}, {"8", "9"}]
    assert collect_values(warehouse.distinct_events.read(), "fare") == [(5,)] * 21


@pytest.mark.parametrize("limit", [-1, 8, "10MB"])
def test_deduplication_handles_null_ids_duplicates_and_empty_batches(
    warehouse, readings, set_conf, limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", limit)
    stream = ingest.distinct_event_stream(readings.messages, warehouse)
    null_trip = make_reading(trip_id=None, fare=1.0)
    pre_epoch = make_reading("1969-12-31 23:30", fare=2.0)
    resent = pre_epoch | {"received_at": at("09:00"), "fare": 9.0}
    for rows in (
        [null_trip, resent],
        [make_reading(vehicle_id=None)],
        [null_trip, pre_epoch, make_reading()],
    ):
        readings.send(*rows * 2)
        run([stream], warehouse.checkpoints)
    assert collect_values(warehouse.distinct_events.read(), "fare") == [
        (1,),
        (2,),
        (5,),
    ]


def test_in_progress_trip_is_compacted_to_one_row(
    warehouse, readings, costs, monkeypatch
):
    monkeypatch.setattr(ledgers, "LOADS_PER_MERGE", 2)
    names = ["vehicle_profitability", "fleet_earnings"]
    streams = choose_streams(readings.messages, costs.messages, warehouse, names)
    costs.send(claim())
    readings.send(make_reading(fare=3.0))
    run(streams, warehouse.checkpoints)
    readings.send(make_reading(fare=8.0))
    for stream in streams:
        simulate_crash_before_commit(stream, warehouse.checkpoints)
    run(streams, warehouse.checkpoints)
    for table in (warehouse.daily_fares, warehouse.best_readings):
        assert collect_values(table.read(), "fare") == [(8,)]
    assert collect_values(warehouse.earnings.read(), "trips", "earnings") == [(1, 8)]
    assert collect_values(warehouse.profitability.read(), "profit") == [(6,)]


def test_crash_after_writing_totals_does_not_double_count_trips(
    warehouse, readings, monkeypatch
):
    stream = earnings.earnings_stream(readings.messages, warehouse)
    readings.send(make_reading(fare=3.0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LoadPartitionedTable, "append_load", None)
        run([stream], warehouse.checkpoints)
    readings.send(make_reading(fare=8.0))
    run([stream], warehouse.checkpoints)
    assert collect_values(warehouse.earnings.read(), "trips", "earnings") == [(1, 8)]


def test_profitability_stream_includes_previously_stored_events(
    spark, warehouse, readings, costs
):
    warehouse.events.append_load(
        ingest.with_ingestion_time(events(spark, make_reading(fare=9.0))), "earlier"
    )
    costs.send(claim())
    stream = profitability.profitability_stream(
        readings.messages, costs.messages, warehouse
    )
    run([stream], warehouse.checkpoints)
    assert collect_values(warehouse.profitability.read(), "profit") == [(7,)]


def test_state_partitions_are_configurable_and_have_cluster_minimum(
    spark, warehouse, readings
):
    readings.send(make_reading())
    stream = ingest.metrics_stream(readings.messages, warehouse)
    (query,) = run([stream], warehouse.checkpoints, state_partitions=2)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"

    cluster_context = SimpleNamespace(master="yarn", defaultParallelism=2)
    settings = stream_settings(SimpleNamespace(conf={}, sparkContext=cluster_context))
    assert settings["spark.sql.shuffle.partitions"] == "200"


def test_new_checkpoint_does_not_overwrite_stored_events(
    warehouse, readings, costs, tmp_path
):
    for topic in (readings, costs):
        topic.send(make_reading())
        run(
            [ingest.event_stream(topic.messages, warehouse)], f"{topic.folder}-progress"
        )
    assert warehouse.events.read().count() == 2


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_DEFAULTS], ids=["in_memory", "on_disk"]
)
def test_closed_window_is_final_and_its_state_is_evicted(
    warehouse, readings, set_conf, settings
):
    for setting in settings.items():
        set_conf(*setting)
    stream = ingest.metrics_stream(readings.messages, warehouse)
    readings.send(
        make_reading("08:01", fare=1.0),
        make_reading("08:06", fare=2.0),
        make_reading("08:15"),
    )
    run([stream], warehouse.checkpoints)
    assert collect_values(warehouse.fleet_metrics.read(), "window_end", "earnings") == [
        (at("08:05"), 1)
    ]

    late_rows = [make_reading("08:02", fare=50.0), make_reading("07:00")]
    readings.send(
        *late_rows, make_reading("08:07", trip_id="T2", fare=4.0), make_reading("09:00")
    )
    simulate_crash_before_commit(stream, warehouse.checkpoints)
    (query,) = run([stream], warehouse.checkpoints)

    assert collect_values(warehouse.fleet_metrics.read(), "window_end", "earnings") == [
        (at("08:05"), 1),
        (at("08:10"), 6),
        (at("08:20"), 5),
    ]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [2]


def test_metrics_include_pre_epoch_events(warehouse, readings):
    readings.send(make_reading(event_time="1970-01-01T00:00:00+05:30"), make_reading())
    run([ingest.metrics_stream(readings.messages, warehouse)], warehouse.checkpoints)
    assert collect_values(warehouse.fleet_metrics.read(), "window_start") == [
        (at("1969-12-31 18:30"),)
    ]


def test_dropped_late_events_are_logged(spark, tmp_path, logged):
    after_restart = {"received_at": at("10:00")}
    rows = [
        make_reading("08:15"),
        *[make_reading(time, **after_restart) for time in ("08:01", "08:04", "08:05")],
    ]
    data_dir = write_tables(tmp_path, telemetry_topic=map(message, rows))
    recorded.fleet_metrics_late_data(spark, data_dir, restart_at=at("09:00"))
    assert [(log["events"], log["late"]) for log in logged("late_events_dropped")] == [
        (3, 2)
    ]


def test_higher_fare_reading_moves_trip_to_new_group(warehouse, readings):
    stream = earnings.earnings_stream(readings.messages, warehouse)
    for row in (
        make_reading(fare=2.0),
        make_reading("2026-02-01 12:00", fare=3.0, lat=6.9),
    ):
        readings.send(row)
        run([stream], warehouse.checkpoints)
    totals = collect_values(earnings.current_earnings(warehouse), "*")
    assert totals == [("Colombo_Southeast", "midday", 1, 3.0)]


def test_only_dates_with_new_data_are_recomputed(warehouse, readings, costs):
    stream = profitability.profitability_stream(
        readings.messages, costs.messages, warehouse
    )
    costs.send(claim(day=DAY - timedelta(days=1)), claim())
    run([stream], warehouse.checkpoints)
    columns = "report_date", "profit", "calculated_at"
    unaffected_before, affected_before = collect_values(
        warehouse.profitability.read(), *columns
    )

    readings.send(make_reading(fare=5.0))
    simulate_crash_before_commit(stream, warehouse.checkpoints)
    run([stream], warehouse.checkpoints)

    unaffected_after, affected_after = collect_values(
        warehouse.profitability.read(), *columns
    )
    assert unaffected_after == unaffected_before
    assert (affected_before[1], affected_after[1]) == (-2, 3)
    assert warehouse.events.read().count() == 1


def make_counting_udf(spark, return_type):
    """Return an identity UDF and an accumulator that counts its calls."""
    calls = spark.sparkContext.accumulator(0)
    return (
        udf(lambda value: calls.add(1) or value, return_type).asNondeterministic(),
        calls,
    )


def test_batch_is_parsed_once_before_concurrent_writes(
    spark, warehouse, readings, costs, monkeypatch
):
    counting_udf, parse_count = make_counting_udf(spark, "string")
    counts_before_writes = []

    def side_by_side_spy(*args):
        counts_before_writes.append(parse_count.value)
        return side_by_side(*args)

    monkeypatch.setattr(profitability, "side_by_side", side_by_side_spy)
    topics = [
        t.messages.withColumn("msg_value", counting_udf("msg_value"))
        for t in (readings, costs)
    ]
    readings.send(make_reading(fare=3.0), make_reading(fare=8.0))
    costs.send(claim())
    run([profitability.profitability_stream(*topics, warehouse)], warehouse.checkpoints)

    assert counts_before_writes == [3] and parse_count.value == 3
    assert collect_values(warehouse.profitability.read(), "profit") == [(6,)]


def test_affected_dates_are_computed_once_per_batch(
    spark, warehouse, readings, costs, monkeypatch
):
    counting_udf, call_count = make_counting_udf(spark, "date")
    report_date_col = counting_udf(trips.report_date()).alias("report_date")
    monkeypatch.setattr(trips, "report_date", lambda: report_date_col)
    readings.send(make_reading())
    costs.send(claim())
    stream = profitability.profitability_stream(
        readings.messages, costs.messages, warehouse
    )
    run([stream], warehouse.checkpoints)
    # The date is evaluated once for the event's fare and once for its (vehicle, date) key.
    assert call_count.value == 2


def test_history_load_reaggregates_only_when_earlier_fares_exist(
    spark, warehouse, monkeypatch, capsys
):
    original_revenue = trips.revenue
    monkeypatch.setattr(
        trips, "revenue", lambda df: df.explain() or original_revenue(df)
    )
    history_dfs = events(spark, make_reading(fare=3.0), make_reading(fare=4.0)), claims(
        spark, claim()
    )
    profitability.load_history(*history_dfs, warehouse)
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
    assert collect_values(warehouse.profitability.read(), "earnings") == [(4,)]

    warehouse.daily_fares.append_load(
        trips.daily_fares(events(spark, make_reading(fare=9.0))), "live"
    )
    profitability.load_history(*history_dfs, warehouse)
    assert collect_values(warehouse.profitability.read(), "earnings") == [(9,)]


def test_profitability_handles_null_ids_duplicates_and_empty_batches(
    warehouse, readings, costs
):
    stream = profitability.profitability_stream(
        readings.messages, costs.messages, warehouse
    )
    readings.send(make_reading(vehicle_id=None, fare=50.0))
    costs.send(claim(None))
    run([stream], warehouse.checkpoints)
    assert warehouse.profitability.partitions() == []

    readings.send(*[make_reading(fare=9.0), make_reading(trip_id=None, fare=70.0)] * 2)
    costs.send(*[claim(), claim("V2"), claim("V3", expense_date=None)] * 2)
    run([stream], warehouse.checkpoints)
    profits = collect_values(warehouse.profitability.read(), "vehicle_id", "profit")
    assert profits == [("V1", 7), ("V2", -2)]
    assert warehouse.events.read().count() == 4


def test_service_logs_progress_and_reads_input_once(
    spark, warehouse, readings, costs, logged
):
    streams = choose_streams(
        readings.messages, costs.messages, warehouse, INGEST_STREAMS
    )
    readings.send(
        make_reading("08:00"), make_reading("09:00"), make_reading(status="towed")
    )
    costs.send(claim(fuel_cost=-1.0))
    for _ in range(2):
        run(streams, warehouse.checkpoints)

    names = sorted(stream.name for stream in streams)
    for event in ("query_started", "query_terminated"):
        assert sorted(log["query"] for log in logged(event)) == sorted(names * 2)
    writes = logged("table_write") + logged("table_upsert")
    assert [(log["table"], log["rows"]) for log in writes] == [
        ("telemetry_events", 2),
        ("fleet_metrics", 1),
    ]
    log_df = make_df(spark, "log_lines", map(text_line, logged.lines))
    summary_df = diagnostics.stream_progress(log_df)
    progress = collect_values(summary_df, "query_name", "batches", "input_rows")
    assert progress == [
        (name, 1, row_count) for name, row_count in zip(names, (3, 3, 1))
    ]


def test_stream_failure_stops_all_streams(
    spark, warehouse, readings, costs, logged, tmp_path
):
    (tmp_path / "a file").write_text("in the way")
    broken_warehouse = replace(
        warehouse, locations={"vehicle_expenses": str(tmp_path / "a file" / "table")}
    )
    costs.send(claim())
    streams = choose_streams(readings.messages, costs.messages, broken_warehouse)
    with pytest.raises(StreamingQueryException):
        run(streams, warehouse.checkpoints, every=timedelta(seconds=1))
    assert spark.streams.active == []
    assert [log["table"] for log in logged("table_upsert_failed")] == [
        "vehicle_expenses"
    ]
    failed_queries = [
        log["query"] for log in logged("query_terminated") if log["level"] == "ERROR"
    ]
    assert failed_queries == ["vehicle_expenses"]


@pytest.mark.parametrize(
    "names, complaint",
    [
        (["weather"], "no stream is called"),
        (["vehicle_profitability", "vehicle_expenses"], "in place of"),
    ],
)
def test_invalid_stream_selection_raises(warehouse, readings, names, complaint):
    with pytest.raises(ValueError, match=complaint):
        choose_streams(readings.messages, readings.messages, warehouse, names)


def test_database_stream_skips_batches_without_valid_events(warehouse, readings):
    appended = []

    class FakeDatabase:
        def append(self, df, table):
            appended.append((table, df.filter("processed_at IS NOT NULL").count()))

    stream = ingest.database_stream(readings.messages, FakeDatabase())
    for status in ("towed", "idle"):
        readings.send(make_reading(status=status))
        run([stream], warehouse.checkpoints)
    assert appended == [("telemetry_events", 1)]
