"""Daily close: load expense claims, compute and store profitability, and export reports."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kerbside.functions import money
from kerbside.jobs import claims as claim_jobs
from kerbside.jobs import reconciliation
from kerbside.journal import BATCH_LOGGER
from kerbside.operators import expenses, profitability, reports
from kerbside.session import materialize, side_by_side
from kerbside.sources.topics import Topic
from kerbside.warehouse import Warehouse

REPORTED, INCOMPLETE = "reported", "incomplete"

EventLoader = Callable[[Sequence[date]], DataFrame]


def close_days(
    claims_df: DataFrame,
    load_events: EventLoader,
    roster_df: DataFrame,
    warehouse: Warehouse,
    topic: Topic,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Export, publish and upsert the current claims, then run `report_complete_days`.

    Each step processes all dates at once, so the Spark job count does not grow with the date range.
    """
    with BATCH_LOGGER.task("validate_expenses"):
        claims_df = materialize(claims_df)

    @BATCH_LOGGER.task("send_out_expenses")
    def export_and_publish_claims() -> None:
        claim_jobs.export_and_publish(claims_df, warehouse, topic)

    @BATCH_LOGGER.task("store_expenses")
    def store_claims() -> None:
        claim_jobs.store(claims_df, warehouse)

    side_by_side(warehouse.spark, export_and_publish_claims, store_claims)
    return report_complete_days(load_events, roster_df, warehouse, dates)


def report_complete_days(
    load_events: EventLoader,
    roster_df: DataFrame,
    warehouse: Warehouse,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Reconcile, store and export the `dates` whose claims have all landed in the expense table.

    Returns one row per date with its outcome. An incomplete date does not block the others.
    """
    with BATCH_LOGGER.task("check_expenses_landed"):
        checks_df = materialize(
            expenses.check_claim_counts(warehouse.expenses.read(dates), roster_df)
        )
        checks = sorted(checks_df.collect())
        for check in checks:
            BATCH_LOGGER.info("storage", "expenses_landed_check", **check.asDict())
        complete_dates = [
            check["expense_date"] for check in checks if check["complete"]
        ]

    with BATCH_LOGGER.task("reconcile"):
        reconciled_df = profitability.reconcile(
            load_events(complete_dates), warehouse.expenses.read(complete_dates)
        )
        reconciliation.store(reconciled_df, warehouse)

    profitability_df = warehouse.profitability.read(complete_dates)
    with BATCH_LOGGER.task("export_reports"):
        reconciliation.export_reports(profitability_df, warehouse)

    summary_df = profitability_df.groupBy("report_date").agg(
        *reports.status_counts(),
        money.total("profit").alias("fleet_profit"),
        warehouse.reports.name().alias("report_name"),
    )
    return checks_df.select(
        col("expense_date").alias("report_date"),
        "landed",
        "expected",
        when(col("complete"), REPORTED).otherwise(INCOMPLETE).alias("outcome"),
    ).join(summary_df, "report_date", "left")
