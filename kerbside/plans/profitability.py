"""Queries for earnings and cost reconciliation, the daily close and downstream reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.jobs import closing, reconciliation
from kerbside.operators import profitability, reports, timelines
from kerbside.plans import period
from kerbside.session import materialize
from kerbside.sources.archive import Archive
from kerbside.sources.topics import open_topic
from kerbside.warehouse import Warehouse


def reconcile_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit, margin and profitability status for each vehicle-day with a claim."""
    return Archive(spark, data_dir).profitability()


def reconcile_day(
    spark: SparkSession,
    data_dir: str,
    report_date: date = period.REPORT_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Reconcile one UTC day, upsert it into the profitability table, and return its stored rows."""
    store = Warehouse.at(spark, warehouse)
    reconciliation.store(Archive(spark, data_dir).profitability([report_date]), store)
    return store.profitability.read([report_date])


def daily_report_export(
    spark: SparkSession,
    data_dir: str,
    report_date: date = period.REPORT_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Write one day's report as CSV, least profitable vehicle first, and read it back."""
    store = Warehouse.at(spark, warehouse)
    daily_profitability = materialize(
        Archive(spark, data_dir).profitability([report_date])
    )
    reconciliation.export_reports(daily_profitability, store, expected=[report_date])
    return store.reports.read(report_date)


def daily_close(
    spark: SparkSession,
    data_dir: str,
    report_date: date | None = None,
    topic: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Close one day or all days: publish, load and check claims, then reconcile and report."""
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    days = [report_date] if report_date else None
    destination = open_topic(topic or store.folder("expense_topic").path)
    claims = archive.claims(days)
    roster = archive.table("fleet_roster")
    return closing.close_days(claims, archive.events, roster, store, destination, days)


def profitability_restatement(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store results as of each day's close, reconcile again with all data and return changes."""
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    initial_results = reconciliation.reconcile_as_of_close(
        archive.events(), archive.table("expense_raw")
    )
    reconciliation.store(initial_results, store)
    return reconciliation.restate(archive.profitability(), store)


def profitability_listing(
    spark: SparkSession, data_dir: str, limit: int = reports.DEFAULT_LISTING_ROWS
) -> DataFrame:
    """Return the latest `limit` vehicle-days, where `limit` is between 1 and 100.

    Row selection depends only on claims, so only the selected vehicles and days are reconciled.
    """
    archive = Archive(spark, data_dir)
    latest_claims = reports.get_latest_rows(
        archive.claims(), "expense_date", limit
    ).toArrow()
    days, vehicle_ids = (
        latest_claims[name].unique().to_pylist()
        for name in ("expense_date", "vehicle_id")
    )
    events = archive.events(days).filter(col("vehicle_id").isin(vehicle_ids))
    return reports.build_listing(
        profitability.reconcile(events, spark.createDataFrame(latest_claims)), limit
    )


def daily_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the latest day's consolidated report and write per-vehicle detail to the warehouse."""
    latest_profitability = Archive(spark, data_dir).latest_profitability()
    return reconciliation.deliver_report(
        latest_profitability, Warehouse.at(spark, warehouse)
    )


def daily_report_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-vehicle rows of the latest day's report, with amounts to the cent."""
    return reports.build_report_detail(Archive(spark, data_dir).latest_profitability())


def attention_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle-days that need service, are at risk or are unprofitable."""
    return reports.build_attention_list(Archive(spark, data_dir).profitability())


def fleet_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet earnings, cost, profit and status counts for each reconciled day."""
    return reports.compute_daily_totals(Archive(spark, data_dir).profitability())


def vehicle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by total profit, with costs per kilometre and counts of problem days."""
    totals = reports.compute_vehicle_totals(Archive(spark, data_dir).profitability())
    return reports.build_scorecard(materialize(totals))


def unprofitable_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that were unprofitable for several consecutive days."""
    return reports.find_losing_streaks(Archive(spark, data_dir).profitability())


def profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling profit week over week to identify vehicles that are becoming unprofitable."""
    return reports.compute_weekly_trend(Archive(spark, data_dir).profitability())


def zone_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily profit by zone and time of day, allocating costs by earnings."""
    archive = Archive(spark, data_dir)
    return profitability.compute_zone_profit(archive.events(), archive.claims())


def unreconciled_vehicle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find earnings unreported due to a missing claim, and days driven without telemetry."""
    archive = Archive(spark, data_dir)
    roster = archive.table("fleet_roster")
    return profitability.find_unreconciled(archive.events(), archive.claims(), roster)


def distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's claimed daily distance with the distance derived from telemetry."""
    archive = Archive(spark, data_dir)
    return timelines.distance_check(
        archive.events(), archive.claims(), archive.event_probes()
    )
