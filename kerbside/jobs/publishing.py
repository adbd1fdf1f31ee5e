"""Publish archived telemetry to its topic, logging each batch to help diagnose outages."""

import time
from collections import defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json

from kerbside.domain import LOCAL_SITE
from kerbside.files import Folder, Staging
from kerbside.functions import json_text, times
from kerbside.journal import PRODUCER_LOGGER, StructuredLogger
from kerbside.operators import logs, telemetry
from kerbside.operators.diagnostics import PUBLISH_FAILED, PUBLISHED
from kerbside.session import shared_folder
from kerbside.sources import text
from kerbside.sources.topics import Topic

_STAGE = "ingestion"


def _elapsed_ms(start_time: float) -> float:
    return round(1000 * (time.monotonic() - start_time), 1)


def publish(raw_df: DataFrame, topic: Topic) -> DataFrame:
    """Publish each archived message once, in a single batch, and return the published messages."""
    messages_df = telemetry.encode(raw_df)
    start_time = time.monotonic()
    try:
        published_df = topic.publish(messages_df)
    except Exception as exc:
        PRODUCER_LOGGER.error(_STAGE, PUBLISH_FAILED, exc)
        raise
    duration_ms = _elapsed_ms(start_time)
    PRODUCER_LOGGER.info(
        _STAGE, PUBLISHED, events=published_df.count(), publish_ms=duration_ms
    )
    return published_df


def _daily_batches(
    raw_df: DataFrame, staging: Folder
) -> Iterator[tuple[str, DataFrame, dict]]:
    """Yield (date, messages, counts by status) for each UTC arrival date, oldest first."""
    arrival_date = times.utc_date("received_at").cast("string")
    status = telemetry.status_or_other()
    messages_df = telemetry.encode(
        raw_df, status.alias("status"), arrival_date.alias("day")
    )
    messages_df.hint("rebalance", "day").write.parquet(staging.path, partitionBy="day")
    staged_df = staging.spark.read.schema(messages_df.schema).parquet(staging.path)
    counts_by_date = defaultdict(dict)
    for batch_date, status_name, count in (
        staged_df.groupBy("day", "status").count().collect()
    ):
        counts_by_date[batch_date][status_name] = count
    for batch_date in sorted(counts_by_date):
        batch_df = staged_df.filter(col("day") == batch_date).drop("day", "status")
        yield batch_date, batch_df, counts_by_date[batch_date]


def publish_by_day(
    raw_df: DataFrame,
    get_topic: Callable[[str], Topic],
    logger: StructuredLogger = PRODUCER_LOGGER,
) -> int:
    """Publish one batch per day to `get_topic(batch_date)` and return the number of failed batches.

    Success is logged only after the topic accepts the entire batch. Failures are logged and do not
    stop later batches. The archive is read once and staged in the shared folder, partitioned by
    day.
    """
    staging = Staging.inside(
        Folder(raw_df.sparkSession, shared_folder(raw_df.sparkSession))
    )
    totals = {"total_events": 0, "failed_batches": 0}
    try:
        for batch_date, batch_df, counts in _daily_batches(raw_df, staging):
            log_fields = {"batch_date": batch_date, "events": sum(counts.values())}
            start_time = time.monotonic()
            try:
                get_topic(batch_date).publish(batch_df)
            except Exception as exc:
                totals["failed_batches"] += 1
                logger.error(_STAGE, PUBLISH_FAILED, exc, **log_fields, **totals)
            else:
                totals["total_events"] += log_fields["events"]
                log_fields |= {
                    "status_counts": counts,
                    "publish_ms": _elapsed_ms(start_time),
                }
                logger.info(_STAGE, PUBLISHED, **log_fields, **totals)
    finally:
        staging.discard()
    return totals["failed_batches"]


def read_log(folder: Folder) -> DataFrame:
    """Read the `publish_by_day` logs in a folder, returning one row per batch."""
    count_fields = dict.fromkeys(
        ["events", "total_events", "failed_batches"], logs.INTEGER
    )
    records_df = logs.parse_event_records(
        text.log_lines(folder.spark, [folder.path], LOCAL_SITE),
        [PUBLISHED, PUBLISH_FAILED],
        batch_date=logs.TEXT,
        status_counts=json_text.ANY_TEXT,
        publish_ms=logs.NUMBER,
        error=logs.TEXT,
        **count_fields,
    )
    return records_df.select(
        col("batch_date").cast("date"),
        "event",
        "level",
        *count_fields,
        from_json("status_counts", "map<string,bigint>").alias("status_counts"),
        "publish_ms",
        "error",
    )
