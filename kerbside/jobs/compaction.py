"""Compact the small files that streaming writes create in the event table."""

from datetime import date

from pyspark.sql import DataFrame

from kerbside.journal import BATCH_LOGGER
from kerbside.operators.rows import create_literal_df
from kerbside.sinks.ledgers import TARGET_FILE_BYTES
from kerbside.warehouse import Warehouse

_RESULT_SCHEMA = (
    "event_date date, closed boolean, files_before bigint, files_after bigint"
)


def compact_events(
    warehouse: Warehouse, first_open_day: date, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the partitions before `first_open_day` into files of about `file_bytes`.

    The data is unchanged, and open or already compacted partitions are skipped. Returns each
    partition's file count before and after. If interrupted, the next compaction or batch finishes
    the operation.
    """
    if file_bytes < 1:
        raise ValueError(f"a file needs at least one byte, not {file_bytes}")
    table = warehouse.events
    table.recover()
    counts_before = {day: len(table.file_sizes(day)) for day in table.partitions()}
    # The lower bound excludes five-digit years, whose leading plus sign sorts before all digits.
    closed_days = [
        day for day in counts_before if "0" < day < first_open_day.isoformat()
    ]
    table.compact(closed_days, file_bytes)
    counts_after = counts_before | {
        day: len(table.file_sizes(day)) for day in closed_days
    }
    metrics = {
        "files_before": sum(counts_before.values()),
        "files_after": sum(counts_after.values()),
    }
    BATCH_LOGGER.info(
        "storage", "events_compacted", closed_days=len(closed_days), **metrics
    )
    rows = [
        (day, day in closed_days, counts_before[day], counts_after[day])
        for day in counts_before
    ]
    return create_literal_df(warehouse.spark, rows, _RESULT_SCHEMA)
