"""Decoding, cleaning and auditing the telemetry feed."""

import uuid
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import STALE_AFTER
from kerbside.jobs import publishing
from kerbside.journal import PRODUCER_LOGGER
from kerbside.operators import audits, telemetry, timelines
from kerbside.plans import period
from kerbside.sources.archive import Archive
from kerbside.sources.topics import Topic, open_topic
from kerbside.warehouse import Warehouse


def telemetry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's JSON into typed columns; a malformed message yields a row of nulls."""
    return telemetry.decode(Archive(spark, data_dir).spread("telemetry_topic"))


def telemetry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid archived telemetry, normalised, with zone, time of day and event id."""
    return Archive(spark, data_dir).events()


def telemetry_rejects(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine the rows that fail validation and return each with all its rejection reasons."""
    quarantine = Warehouse.at(spark, warehouse).quarantine
    raw_df = Archive(spark, data_dir).table("telemetry_raw")
    quarantine.replace_partitions(telemetry.get_rejected_rows(raw_df))
    return quarantine.read().select(
        "message_id", "received_at", "vehicle_id", "reasons"
    )


def telemetry_publish(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Replay the archive as keyed JSON messages into a directory or kafka://host:port/name."""
    destination = open_topic(
        topic or Warehouse.at(spark, warehouse).folder("telemetry_topic").path
    )
    return publishing.publish(
        Archive(spark, data_dir).table("telemetry_raw"), destination
    )


def telemetry_publish_log(
    spark: SparkSession,
    data_dir: str,
    outage_day: date = period.OUTAGE_DAY,
    topic: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish the archive in daily batches with a one-day topic outage, and return the log.

    The outage is simulated. `kerbside run publish_telemetry` does the same without it.
    """
    store = Warehouse.at(spark, warehouse)
    log_dir = store.logs / f"publish-{uuid.uuid4().hex}"
    log_dir.create()

    def connect(batch_date: str) -> Topic:
        if batch_date == outage_day.isoformat():
            raise ConnectionRefusedError(
                f"the topic is down for the batch of {batch_date}"
            )
        return open_topic(topic or store.folder("telemetry_topic").path)

    raw_df = Archive(spark, data_dir).table("telemetry_raw")
    publishing.publish_by_day(raw_df, connect, replace(PRODUCER_LOGGER, copies=log_dir))
    return publishing.read_log(log_dir)


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows received, replayed, stored and dropped per minute, with a status breakdown."""
    return telemetry.compute_throughput(Archive(spark, data_dir).table("telemetry_raw"))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that arrived after their window closed and were dropped from live metrics."""
    return audits.late_events(Archive(spark, data_dir).table("telemetry_raw"))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival delay percentiles to check that the watermark delay is sufficient."""
    return audits.arrival_delays(Archive(spark, data_dir).events())


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events, distinguishing replays and resends from conflicting readings."""
    candidates_df = telemetry.find_duplicate_candidates(
        Archive(spark, data_dir).table("telemetry_raw")
    )
    return audits.duplicate_events(telemetry.clean(candidates_df))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets in both topics, which the streams skip without failing."""
    archive = Archive(spark, data_dir)
    return audits.offset_gaps(
        {name: archive.table(name) for name in ("telemetry_topic", "expense_topic")}
    )


def feed_outages(
    spark: SparkSession, data_dir: str, longer_than: timedelta = STALE_AFTER
) -> DataFrame:
    """Find feed-wide outages, which cause every vehicle's daily results to be understated."""
    return audits.feed_outages(Archive(spark, data_dir).events(), longer_than)


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mid-trip gaps in a tracker's telemetry, which cause daily results to be understated."""
    return timelines.find_telemetry_gaps(Archive(spark, data_dir).events())


def trip_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that violate earnings invariants: rising fare, ordered statuses, one vehicle."""
    archive = Archive(spark, data_dir)
    return audits.inconsistent_trips(archive.events(), archive.event_probes())
