"""Ingestion health diagnostics derived from the producer and streaming job logs.

Storage events are prefixed with the store name: postgres_write, postgres_upsert_failed and so on.
This package's streaming jobs log table_write; pass `store="table"` to analyse those events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    stack,
    try_divide,
    try_sum,
    when,
)

from kerbside.functions import times
from kerbside.functions.numbers import is_finite
from kerbside.operators import logs
from kerbside.operators.rows import last_per_key, union_all
from kerbside.operators.sequences import with_total_before

DEFAULT_STORE = "postgres"
JOB_STARTED = "streaming_job_started"
PUBLISHED = "telemetry_batch_published"
PUBLISH_FAILED = "telemetry_batch_failed"

_BATCH_KEY = ["site", "table_name", "batch_id"]


def _write_events(store: str) -> list[str]:
    return [f"{store}_write", f"{store}_upsert"]


def _write_failure_events(store: str) -> list[str]:
    return [f"{event}_failed" for event in _write_events(store)]


def stream_progress(lines: DataFrame) -> DataFrame:
    """Summarize batch count, throughput, largest batch and watermark per site and streaming query.

    Retried batches are deduplicated, keeping the latest progress record.
    """
    progress_records = logs.parse_event_records(
        lines,
        ["query_progress"],
        query=logs.TEXT,
        batch_id=logs.INTEGER,
        input_rows=logs.INTEGER,
        batch_duration_ms=logs.NUMBER,
        watermark=logs.TEXT,
    ).dropna(subset=["query", "batch_id", "input_rows"])
    duration = col("batch_duration_ms")
    batches = progress_records.select(
        "site",
        col("query").alias("query_name"),
        "batch_id",
        *logs.RECORD_ORDER,
        col("input_rows").alias("rows"),
        when((duration > 0) & is_finite("batch_duration_ms"), duration).alias("ms"),
        times.parse_timestamp("watermark").alias("watermark"),
    )
    timed_row_count = F.sum(when(isnotnull("ms"), col("rows").cast("double")))
    return (
        last_per_key(batches, ["site", "query_name", "batch_id"], logs.RECORD_ORDER)
        .groupBy("site", "query_name")
        .agg(
            count("*").alias("batches"),
            try_sum("rows").alias("input_rows"),
            F.max("rows").alias("max_input_rows"),
            avg("ms").alias("mean_batch_ms"),
            try_divide(timed_row_count, F.sum("ms") / 1000).alias("rows_per_second"),
            F.max("ts").alias("last_progress_at"),
            F.max("watermark").alias("watermark"),
        )
    )


def outages(lines: DataFrame, store: str = DEFAULT_STORE) -> DataFrame:
    """Count publishes and writes per site and minute, and identify the failing stage, if any."""
    events_by_metric = {
        "published": [PUBLISHED],
        "publish_failures": [PUBLISH_FAILED],
        "writes": _write_events(store),
        "write_failures": _write_failure_events(store),
    }
    verdict = (
        when(col("publish_failures") > 0, "broker")
        .when(col("write_failures") > 0, "storage")
        .when(col("published") == 0, "producer")
        .when(col("writes") == 0, "processing")
        .otherwise("healthy")
    )
    return (
        logs.parse_records(lines)
        .groupBy("site", times.period_start("ts", times.MINUTE).alias("minute_start"))
        .agg(
            *[
                count_if(col("event").isin(events_by_metric[name])).alias(name)
                for name in events_by_metric
            ]
        )
        .withColumn("verdict", verdict)
    )


def _batch_records(lines: DataFrame, events: list[str]) -> DataFrame:
    records = logs.parse_event_records(
        lines, events, table=logs.TEXT, batch_id=logs.INTEGER
    )
    return records.select(
        "site", col("table").alias("table_name"), "batch_id", "ts"
    ).dropna()


def repeated_failures(lines: DataFrame, store: str = DEFAULT_STORE) -> DataFrame:
    """Find batches with write failures at two or more distinct timestamps.

    Each row includes the first and last failure time.
    """
    return (
        _batch_records(lines, _write_failure_events(store))
        .groupBy(*_BATCH_KEY)
        .agg(
            count_distinct("ts").alias("failures"),
            F.min("ts").alias("first_failed_at"),
            F.max("ts").alias("last_failed_at"),
        )
        .filter(col("failures") >= 2)
    )


def _count_restarts(failed_batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return two signed running counts per crash loop that sum to the job starts during the loop.

    Joining loops to job starts would produce a Cartesian product per site. Instead, each loop's
    boundaries are unioned with the site's starts and assigned the running count of earlier starts.
    """
    loop_start = lit(-1)
    job_start = lit(0)
    loop_end = lit(1)
    start_events = (
        logs.parse_event_records(lines, [JOB_STARTED]).select("site", "ts").distinct()
    )
    boundaries = failed_batches.select(
        *_BATCH_KEY,
        stack(lit(2), "first_failed_at", loop_start, "last_failed_at", loop_end),
    ).toDF(*_BATCH_KEY, "ts", "role")
    timeline = union_all(
        [boundaries, start_events.withColumns({"role": job_start, "starts": lit(1)})]
    )
    hour = times.period_number("ts", times.HOUR)
    return (
        with_total_before(timeline, ["site"], ["ts", "role"], hour, "starts")
        .filter(col("role") != job_start)
        .select(*_BATCH_KEY, (col("role") * col("total_before")).alias("restarts"))
    )


def crash_loops(
    failed_batches: DataFrame, lines: DataFrame, store: str = DEFAULT_STORE
) -> DataFrame:
    """Enrich `repeated_failures` with the restart count between failures and the recovery time."""
    recoveries = (
        _batch_records(lines, _write_events(store))
        .join(failed_batches, _BATCH_KEY)
        .filter(col("ts") > col("last_failed_at"))
        .select(*_BATCH_KEY, col("ts").alias("recovered_at"))
    )
    return (
        union_all([failed_batches, _count_restarts(failed_batches, lines), recoveries])
        .groupBy(*_BATCH_KEY)
        .agg(
            *[
                F.max(name).alias(name)
                for name in failed_batches.columns
                if name not in _BATCH_KEY
            ],
            F.sum("restarts").alias("restarts"),
            F.min("recovered_at").alias("recovered_at"),
        )
    )
