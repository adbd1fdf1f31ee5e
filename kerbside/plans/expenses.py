"""Queries that validate, load, publish and audit daily expense claims."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.jobs import claims as claim_jobs
from kerbside.operators import expenses
from kerbside.operators.expenses import CLAIM_COLUMNS, ClaimSource
from kerbside.session import materialize
from kerbside.sources.archive import Archive
from kerbside.sources.topics import open_topic
from kerbside.warehouse import Warehouse


def expense_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived claims with typed columns and a rejection reason for invalid rows."""
    return expenses.validate(Archive(spark, data_dir).table("expense_raw"))


def expense_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current claim per vehicle and day, after corrections and deduplication."""
    return Archive(spark, data_dir).claims().select(*CLAIM_COLUMNS)


def expense_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize received, rejected and superseded claims per day, with service cases and costs."""
    return expenses.summarize_batches(Archive(spark, data_dir).table("expense_raw"))


def expense_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's claim count against the number of vehicles in the fleet."""
    archive = Archive(spark, data_dir)
    return expenses.check_completeness(archive.claims(), archive.table("fleet_roster"))


def expense_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current claims whose expense ID is used for more than one vehicle-day."""
    return expenses.find_id_conflicts(Archive(spark, data_dir).claims())


def expense_file_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load lines from the depots' CSV files into the expense table and return the table."""
    store = Warehouse.at(spark, warehouse)
    claim_jobs.load_lines(Archive(spark, data_dir).table("expense_files"), store)
    return store.expenses.read().select(*CLAIM_COLUMNS, "file_name", "line_no")


def expense_merge(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store archived claims, merge in claims from the topic and return each row's outcome."""
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    claim_jobs.store(expenses.get_valid_claims(archive.table("expense_raw")), store)
    incoming = expenses.get_latest_claims(
        expenses.decode(archive.spread("expense_topic")), ClaimSource.TOPIC
    )
    return claim_jobs.merge(incoming, store)


def daily_expense_feed(
    spark: SparkSession,
    data_dir: str,
    expense_date: date | None = None,
    topic: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Export claims for one day or all days as CSV and publish them keyed by vehicle."""
    store = Warehouse.at(spark, warehouse)
    claims = Archive(spark, data_dir).claims([expense_date] if expense_date else None)
    destination = open_topic(topic or store.folder("expense_topic").path)
    return claim_jobs.export_and_publish(materialize(claims), store, destination)
