"""Log queries for failure diagnosis and service metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import diagnostics, logs, requests
from kerbside.plans import period
from kerbside.session import materialize
from kerbside.sources.archive import Archive


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).spread("log_lines")


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw logs from all services into one table of structured records."""
    return logs.parse(_read_log_lines(spark, data_dir))


def log_timeline(
    spark: SparkSession,
    data_dir: str,
    now: datetime = period.LOGS_AS_OF,
    since: timedelta = logs.DEFAULT_SINCE,
    level: str = "WARNING",
    service: str | None = None,
    stage: str | None = None,
    event: str | None = None,
    tail: int = logs.DEFAULT_TAIL,
) -> DataFrame:
    """Build a timeline of the latest logs from all services, for tracing failures across stages."""
    return logs.build_timeline(
        _read_log_lines(spark, data_dir), now, since, level, service, stage, event, tail
    )


def log_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize warnings and errors by service, stage and event, with scope and latest message."""
    return logs.summarize_errors(_read_log_lines(spark, data_dir))


def request_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate API requests, slow requests and durations by method, endpoint and status."""
    return requests.summarize_requests(
        requests.parse_requests(_read_log_lines(spark, data_dir))
    )


def request_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request and server error rates per site and endpoint in five-minute windows."""
    return requests.compute_error_rates(
        requests.parse_requests(_read_log_lines(spark, data_dir))
    )


def request_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative histogram of request latency per method and endpoint."""
    return requests.compute_latency_histogram(
        requests.parse_requests(_read_log_lines(spark, data_dir))
    )


def request_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median, P95 and P99 latency per endpoint and check against the one-second target."""
    return requests.compute_latency_percentiles(
        requests.parse_requests(_read_log_lines(spark, data_dir))
    )


def stream_progress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize batches, throughput, largest catch-up and watermark per streaming query."""
    return diagnostics.stream_progress(_read_log_lines(spark, data_dir))


def outage_diagnosis(
    spark: SparkSession, data_dir: str, store: str = diagnostics.DEFAULT_STORE
) -> DataFrame:
    """Identify the failing stage for each minute from producer and streaming logs."""
    return diagnostics.outages(_read_log_lines(spark, data_dir), store)


def crash_loops(
    spark: SparkSession, data_dir: str, store: str = diagnostics.DEFAULT_STORE
) -> DataFrame:
    """Find batches whose writes failed repeatedly across restarts, with their recovery times."""
    lines = _read_log_lines(spark, data_dir)
    repeated_failures = materialize(diagnostics.repeated_failures(lines, store))
    return diagnostics.crash_loops(repeated_failures, lines, store)
