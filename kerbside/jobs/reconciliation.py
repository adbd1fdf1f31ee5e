"""Store and restate daily reconciliation results, and export their reports."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, current_timestamp

from kerbside.domain import PROFITABILITY_STATUSES, UNPROFITABLE
from kerbside.functions import money, times
from kerbside.journal import BATCH_LOGGER
from kerbside.operators import expenses, profitability, reports
from kerbside.session import materialize, side_by_side
from kerbside.warehouse import Warehouse

# Delay between the end of a day and its first reconciliation.
CLOSING_DELAY = timedelta(hours=2)


def with_write_timestamp(days: DataFrame) -> DataFrame:
    """Add the `calculated_at` write timestamp to match the profitability table's schema."""
    return days.withColumn("calculated_at", current_timestamp())


def reconcile_from_warehouse(
    warehouse: Warehouse, days: Collection[object] | None = None
) -> DataFrame:
    """Reconcile the stored events and claims, reading only the partitions for `days`."""
    return profitability.reconcile(
        warehouse.events.read(days), warehouse.expenses.read(days)
    )


def store(days: DataFrame, warehouse: Warehouse) -> None:
    """Upsert reconciled rows and log the report dates, row count and counts by status."""
    stats = warehouse.profitability.upsert(
        with_write_timestamp(days), *reports.status_counts()
    )
    warehouse.reconciliation_receipts.add(stats.rows)
    BATCH_LOGGER.info(
        "processing",
        "profitability_reconciled",
        report_dates=stats.partitions,
        rows=stats.rows,
        status_counts={
            s: stats.figures.get(s.lower(), 0) for s in PROFITABILITY_STATUSES
        },
    )


def reconcile_as_of_close(
    events: DataFrame, raw_claims: DataFrame, delay: timedelta = CLOSING_DELAY
) -> DataFrame:
    """Reconcile each day using only records received before its cutoff (end of day + `delay`)."""

    def is_before_cutoff(day: Column) -> Column:
        return col("received_at") < times.shift_timestamp(
            times.start_of_day(day), times.DAY + delay
        )

    return profitability.reconcile(
        events.filter(is_before_cutoff(times.utc_date("event_timestamp"))),
        expenses.get_latest_claims(
            raw_claims.filter(is_before_cutoff(times.parse_date("expense_date")))
        ),
    )


def restate(days: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert new reconciliation results and return the vehicle-days that changed."""
    table = warehouse.profitability
    table.recover()
    days = materialize(days)
    existing_df = table.read(table.tally(with_write_timestamp(days)).partitions)
    changed_df = materialize(profitability.find_changed_rows(existing_df, days))
    store(days, warehouse)
    return changed_df


def export_reports(
    days: DataFrame, warehouse: Warehouse, expected: Sequence[date] = ()
) -> None:
    """Write or overwrite each day's CSV report, with the least profitable vehicle first.

    A warning for each unprofitable vehicle is written to the warehouse logs. Each day's summary log
    entry includes its counts and the location of those warnings. `expected` dates with no rows get
    a header-only report. `days` is scanned several times, so read it from storage or `materialize`
    it first.
    """
    exports = warehouse.reports
    is_unprofitable = reports.has_status(UNPROFITABLE)
    sorted_df = exports.named(days).orderBy("export", *reports.REPORT_ORDER)
    report_df = sorted_df.withColumns(
        {name: money.format_amount(name) for name in reports.METRIC_COLUMNS}
    )
    unprofitable_df = days.filter(is_unprofitable).select(
        "report_date", "vehicle_id", "profit"
    )
    daily_counts, warnings_path, _ = side_by_side(
        warehouse.spark,
        days.groupBy("report_date").agg(count("*"), count_if(is_unprofitable)).collect,
        lambda: BATCH_LOGGER.warn_of_each(
            unprofitable_df, "serving", "vehicle_unprofitable", warehouse.logs
        ),
        lambda: exports.write(report_df),
    )
    zero_counts = [
        (day, 0, 0) for day in set(expected) - {day for day, *_ in daily_counts}
    ]
    for day, vehicle_count, unprofitable_count in sorted([*daily_counts, *zero_counts]):
        if not vehicle_count:
            exports.write_empty(day)
        BATCH_LOGGER.info(
            "serving",
            "profitability_report_exported",
            path=exports.path(day),
            report_date=day,
            vehicles=vehicle_count,
            unprofitable_count=unprofitable_count,
            unprofitable_log=warnings_path,
        )


def deliver_report(days: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the per-vehicle report detail and return the consolidated report for the same rows."""
    days = materialize(days)
    warehouse.report_detail.replace_partitions(reports.build_report_detail(days))
    return reports.build_consolidated_report(days)
