"""Operational entry points for a deployment: topic ingestion, daily close and monitoring."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from kerbside import schemas, serving
from kerbside.domain import LOCAL_SITE, UNKNOWN
from kerbside.jobs import (
    claims,
    closing,
    compaction,
    publishing,
    reconciliation,
    snapshot,
)
from kerbside.operators import alerts, logs, windows
from kerbside.operators.rows import union_all
from kerbside.sinks.database import JdbcSink
from kerbside.sinks.ledgers import TARGET_FILE_BYTES
from kerbside.sources import text
from kerbside.sources.rules import read_rules, build_default_rules
from kerbside.sources.topics import open_topic
from kerbside.streaming import ingest, runner
from kerbside.streaming.service import (
    ESSENTIAL_STREAMS,
    choose_streams,
    with_compaction,
)
from kerbside.warehouse import Warehouse


def service(
    warehouse: Warehouse,
    telemetry_topic: str,
    expense_topic: str,
    every: timedelta | None = None,
    streams: Sequence[str] = ESSENTIAL_STREAMS,
    database_url: str | None = None,
    state_partitions: int | None = None,
    compact_every: timedelta | None = None,
) -> None:
    """Stream both topics into the event, metrics, expense, vehicle and earnings tables.

    A topic is a directory or kafka://host:port/name. Streams resume from their checkpoints. `every`
    is the trigger interval; without it they process all available data and stop. `database_url`
    adds a stream that copies events to that JDBC database. `state_partitions` sets the number of
    state store partitions for the window metrics and cannot change after the first run.
    `compact_every` enables periodic compaction of small event files from past days.
    """
    telemetry = open_topic(telemetry_topic).stream(warehouse.spark)
    expenses = open_topic(expense_topic).stream(warehouse.spark)
    selected_streams = choose_streams(telemetry, expenses, warehouse, streams)
    if compact_every is not None:
        selected_streams = [
            with_compaction(stream, warehouse, compact_every)
            for stream in selected_streams
        ]
    if database_url:
        selected_streams.append(
            ingest.database_stream(telemetry, JdbcSink(database_url))
        )
    runner.run(selected_streams, warehouse.checkpoints, every, state_partitions)


def compact(
    warehouse: Warehouse,
    first_open_day: date | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact small event files from past days. Run only while no stream writes to the table."""
    first_open_day = first_open_day or datetime.now(UTC).date()
    return compaction.compact_events(warehouse, first_open_day, file_bytes)


def publish_telemetry(spark: SparkSession, telemetry_topic: str, archive: str) -> None:
    """Publish a Parquet archive of tracker messages to the topic, one batch per arrival date."""
    raw = spark.read.schema(schemas.INPUTS["telemetry_raw"]).parquet(archive)
    topic = open_topic(telemetry_topic)
    if failed_batches := publishing.publish_by_day(raw, lambda _: topic):
        raise RuntimeError(
            f"the topic refused {failed_batches} of the batches; the log names them"
        )


def publish_claims(
    spark: SparkSession, expense_topic: str, files: Sequence[str]
) -> None:
    """Publish valid claims from the depot CSV files to the topic that the service consumes."""
    claims.publish_lines(
        text.read_numbered_lines(spark, files), open_topic(expense_topic)
    )


def load_claims(warehouse: Warehouse, files: Sequence[str]) -> None:
    """Load depot CSVs directly into the expense table. Run only while no stream writes to it."""
    claims.load_lines(text.read_numbered_lines(warehouse.spark, files), warehouse)


def backfill(warehouse: Warehouse, days: Sequence[date]) -> None:
    """Recompute window metrics for the given days, including late events.

    Run only while no stream writes to the metrics table.
    """
    warehouse.fleet_metrics.upsert(windows.fleet_metrics(warehouse.events.read(days)))


def reconcile(warehouse: Warehouse, report_date: date) -> DataFrame:
    """Reconcile one day from the stored events and claims, even if the data is incomplete."""
    reconciliation.store(
        reconciliation.reconcile_from_warehouse(warehouse, [report_date]), warehouse
    )
    return warehouse.profitability.read([report_date])


def close(
    warehouse: Warehouse, roster: str, report_date: date | None = None
) -> DataFrame:
    """Reconcile and report every stored day that has as many claims as `roster` has vehicles.

    If `report_date` is set, close only that day and raise an error if its claims are incomplete.
    """
    vehicles = warehouse.spark.read.schema(schemas.INPUTS["fleet_roster"]).parquet(
        roster
    )
    days = [report_date] if report_date else None
    outcomes = closing.report_complete_days(
        warehouse.events.read, vehicles, warehouse, days
    )
    if (
        report_date
        and outcomes.filter(outcomes["outcome"] == closing.REPORTED).isEmpty()
    ):
        raise RuntimeError(f"not all claims for {report_date} have landed yet")
    return outcomes


def monitor(
    warehouse: Warehouse,
    rules: str | None = None,
    max_gap: timedelta = timedelta(minutes=2),
    site: str = LOCAL_SITE,
    now: datetime | None = None,
    texts: str | None = None,
) -> DataFrame:
    """Refresh the gauges, evaluate the alert rules against them, and return the active alerts.

    Intended to run on a schedule. Hold times carry over from the previous run unless it was more
    than `max_gap` ago. `rules` is the path of a Parquet table that replaces the default rules. Rules
    whose gauges could not be computed are also returned, with state "unknown".
    """
    spark = warehouse.spark
    now = now or datetime.now(UTC)
    alert_rules = read_rules(spark, rules) if rules else build_default_rules(spark)
    missing_metrics = snapshot.refresh(
        snapshot.kept_groups(warehouse, now), warehouse
    ).missing
    snapshot.evaluate_alerts(alert_rules, warehouse, site, now, max_gap)
    unknown_alerts = alerts.find_unevaluated_rules(alert_rules, missing_metrics).select(
        lit(site).alias("site"),
        "rule_name",
        "label_set",
        lit(UNKNOWN).alias("alert_state"),
        concat("rule_name", lit(" could not be evaluated")).alias("summary"),
        lit("Its gauges failed. The log has the cause.").alias("description"),
    )
    return union_all([serving.active_alerts(warehouse, texts), unknown_alerts])


def timeline(
    spark: SparkSession,
    files: Sequence[str],
    since: timedelta = logs.DEFAULT_SINCE,
    level: str = logs.LEVELS[0],
    service: str | None = None,
    stage: str | None = None,
    event: str | None = None,
    tail: int = logs.DEFAULT_TAIL,
    site: str = LOCAL_SITE,
) -> DataFrame:
    """Merge log files into one timeline of the latest records."""
    lines = text.log_lines(spark, files, site)
    records = logs.build_timeline(
        lines, datetime.now(UTC), since, level, service, stage, event, tail
    )
    return records.orderBy("seq_no")
