"""Tests for publishing the archive to a topic and the resulting logs, using synthetic readings."""

from datetime import UTC, date, datetime, timedelta

from kerbside import journal, operations, serving
from kerbside.operators import diagnostics
from kerbside.plans.telemetry import telemetry_publish_log
from tests.builders import (
    DAY,
    at,
    make_df,
    make_idle_reading,
    make_reading,
    text_line,
    write_tables,
)
from tests.compare import collect_rows, collect_values


def test_failed_batch_is_logged_and_publishing_continues(spark, tmp_path):
    first_batch = [
        make_reading("2026-02-27 08:00", status=status)
        for status in (" IDLE", "towed", None)
    ]
    failed_reading = make_reading("2026-02-28 08:00")
    last_reading = make_reading("2026-02-28 23:59:59")
    data_dir = write_tables(
        tmp_path / "in",
        telemetry_raw=[last_reading, failed_reading, *first_batch, *first_batch],
    )

    log_df = telemetry_publish_log(
        spark, data_dir, date(2026, 2, 28), str(tmp_path / "topic")
    )

    assert collect_values(log_df.drop("publish_ms", "error"), "*") == [
        (
            date(2026, 2, 27),
            "telemetry_batch_published",
            "INFO",
            3,
            3,
            0,
            {"idle": 1, "other": 2},
        ),
        (date(2026, 2, 28), "telemetry_batch_failed", "ERROR", 1, 3, 1, None),
        (DAY, "telemetry_batch_published", "INFO", 1, 4, 1, {"on_trip": 1}),
    ]
    for row in collect_rows(log_df):
        assert (
            bool(row["error"])
            == (row["publish_ms"] is None)
            == (row["level"] == "ERROR")
        )
    published = spark.read.parquet(str(tmp_path / "topic"), recursiveFileLookup=True)
    assert collect_values(published, "message_id") == [
        (row["message_id"],) for row in (*first_batch, last_reading)
    ]


def test_empty_archive_produces_empty_publish_log(spark, tmp_path):
    assert telemetry_publish_log(spark, write_tables(tmp_path)).isEmpty()


def test_service_logs_yield_healthy_verdict(
    spark, tmp_path, warehouse, logged, monkeypatch
):
    class FrozenDatetime(datetime):
        @classmethod
        def now(cls, tz):
            return at("08:00")

    monkeypatch.setattr(journal, "datetime", FrozenDatetime)
    data_dir = write_tables(
        tmp_path / "in", telemetry_raw=[make_reading(), make_idle_reading("09:00")]
    )
    topic = str(tmp_path / "topic")
    operations.publish_telemetry(spark, topic, f"{data_dir}/telemetry_raw.parquet")
    operations.service(warehouse, topic, topic, streams=["telemetry_events"])
    now = datetime.now(UTC)

    log_df = make_df(spark, "log_lines", map(text_line, logged.lines))
    assert collect_values(diagnostics.outages(log_df, "table"), "verdict") == [
        ("healthy",)
    ]
    for elapsed, expected_count in [(timedelta(0), 2), (timedelta(days=1), 0)]:
        ((age, event_count, _),) = collect_values(
            serving.freshness(warehouse, now + elapsed), "*"
        )
        assert 0 < age - elapsed.total_seconds() < 60 and event_count == expected_count
