"""Tests for event table compaction, using synthetic events and simulated failures."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from kerbside import operations, schemas
from kerbside.jobs.compaction import compact_events
from kerbside.plans import period
from kerbside.plans.streams import event_table_compaction
from kerbside.sinks.ledgers import LoadPartitionedTable
from kerbside.streaming.ingest import with_ingestion_time
from tests.builders import (
    DAY,
    write_stream_file,
    events,
    message,
    make_reading,
    write_tables,
)
from tests.compare import collect_rows, collect_sql_rows, collect_values

OPEN_DAY = date(2026, 3, 2)


def load(warehouse, batch_id: int) -> None:
    """Append a batch with one event on the closed day and one on the open day."""
    rows = [
        make_reading(f"{day} 08:00", fare=float(batch_id)) for day in (DAY, OPEN_DAY)
    ]
    warehouse.events.append_load(
        with_ingestion_time(events(warehouse.spark, *rows)), f"stream-{batch_id}"
    )


def read_fares(warehouse) -> list[float]:
    return [fare for (fare,) in collect_values(warehouse.events.read(), "fare")]


def list_partition_files(warehouse, day: date) -> set[Path]:
    return set(
        Path(warehouse.events.folder.path, f"event_date={day}").rglob("*.parquet")
    )


@pytest.fixture
def loaded(warehouse):
    for batch_id in (8, 9, 10):
        load(warehouse, batch_id)
    return warehouse


def test_compacts_only_fragmented_closed_partitions_and_preserves_data(loaded):
    rows = collect_values(loaded.events.read(), "*")
    open_day_files = list_partition_files(loaded, OPEN_DAY)
    summary_df = compact_events(loaded, OPEN_DAY)
    assert collect_values(summary_df, "*") == [
        (DAY, True, 3, 1),
        (OPEN_DAY, False, 3, 3),
    ]
    assert collect_values(loaded.events.read(), "*") == rows
    compacted_files = list_partition_files(loaded, DAY)
    compact_events(loaded, OPEN_DAY)
    assert (
        list_partition_files(loaded, DAY),
        list_partition_files(loaded, OPEN_DAY),
    ) == (compacted_files, open_day_files)


def test_skips_partition_within_target_file_count(loaded):
    files_before = list_partition_files(loaded, DAY)
    compact_events(loaded, OPEN_DAY, file_bytes=100)
    assert list_partition_files(loaded, DAY) == files_before


def test_replayed_and_late_batches_are_stored_exactly_once(loaded):
    for last_batch_id in (10, 11):
        compact_events(loaded, OPEN_DAY)
        for batch_id in (9, last_batch_id, last_batch_id + 1):
            load(loaded, batch_id)
    assert read_fares(loaded) == sorted([8, 9, 10, 11, 12] * 2)


@pytest.mark.parametrize("next_step", ["compaction", "batch"])
def test_interrupted_compaction_recovers_without_data_loss(
    loaded, monkeypatch, next_step
):
    def truncate_partition_and_fail(table, staged, plan):
        empty_df = table.read([]).selectExpr("*", "'' AS load")
        empty_df.write.parquet(
            table._folder_of(plan["partition"]).path, "overwrite", "load"
        )
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(
            LoadPartitionedTable, "_put_in_place", truncate_partition_and_fail
        )
        compact_events(loaded, OPEN_DAY)
    assert not list_partition_files(loaded, DAY)
    if next_step == "compaction":
        compact_events(loaded, OPEN_DAY)
    else:
        load(loaded, 10)
    assert read_fares(loaded) == [8, 8, 9, 9, 10, 10]
    assert len(list_partition_files(loaded, DAY)) == 1


def test_service_compacts_between_micro_batches(loaded, tmp_path, logged):
    for fare in (11.0, 12.0):
        write_stream_file(
            tmp_path / "topic", schemas.TOPIC, [message(make_reading(fare=fare))]
        )
    topic = f"{tmp_path}/topic?maxFilesPerTrigger=1"
    streams = ["telemetry_events", "vehicle_state"]
    operations.service(
        loaded, topic, topic, streams=streams, compact_every=timedelta(hours=1)
    )
    assert len(logged("events_compacted")) == 1
    assert len(list_partition_files(loaded, DAY)) == 2
    assert read_fares(loaded) == [8, 8, 9, 9, 10, 10, 11, 12]


def test_two_runs_with_compaction_store_every_event_once(spark, awkward_dir):
    summary_rows = collect_rows(event_table_compaction(spark, awkward_dir))
    expected = {}
    for event in collect_sql_rows("topic_events", awkward_dir):
        day = event["event_timestamp"].date()
        for run_no in (1, 2) if event["received_at"] < period.RESTART_AT else (2,):
            expected.setdefault((run_no, day), []).append(event["event_id"])
    actual = {
        (r["run_no"], r["event_date"]): (r["events"], r["event_ids"])
        for r in summary_rows
    }
    assert actual == {key: (len(ids), len(set(ids))) for key, ids in expected.items()}
    assert any(row["closed"] and row["files_before"] > 1 for row in summary_rows)
    for row in summary_rows:
        assert row["closed"] == (row["event_date"] < period.FIRST_OPEN_DAY)
        assert row["files_after"] == (1 if row["closed"] else row["files_before"])


def test_compaction_returns_no_rows_for_empty_topic(spark, tmp_path):
    assert event_table_compaction(spark, write_tables(tmp_path)).isEmpty()
