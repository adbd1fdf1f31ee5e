"""Queries for gauges, data freshness, alert rules and metric series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.domain import LOCAL_SITE
from kerbside.jobs import snapshot
from kerbside.operators import alerts, expenses, gauges, series, vehicles
from kerbside.operators.messages import with_messages
from kerbside.operators.rows import union_all
from kerbside.plans import period
from kerbside.session import materialize
from kerbside.sources.archive import Archive
from kerbside.sources.rules import load_alert_templates
from kerbside.warehouse import Warehouse


def profitability_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's per-vehicle profit and margin and fleet totals as metric samples."""
    return gauges.profitability(
        materialize(Archive(spark, data_dir).latest_profitability())
    )


def data_freshness(
    spark: SparkSession, data_dir: str, now: datetime = period.GAUGES_AS_OF
) -> DataFrame:
    """Return the age of the latest event and claim at `now`, and the prior minute's event count."""
    archive = Archive(spark, data_dir)
    claims = expenses.get_valid_claims(archive.table("expense_raw"))
    stored_at = archive.events().select("received_at")
    reconciled_at = claims.select("received_at")
    return snapshot.freshness(stored_at, reconciled_at, now)


def _refresh_gauges(
    archive: Archive, now: datetime, warehouse: str | None
) -> snapshot.Refreshed:
    get_vehicles_and_trips = snapshot.once(
        lambda: vehicles.aggregate_vehicles_and_trips(archive.events())
    )
    gauge_groups = snapshot.fleet_groups(
        states=lambda: vehicles.extract_vehicle_states(get_vehicles_and_trips()),
        earnings=lambda: vehicles.extract_earnings(get_vehicles_and_trips()),
        latest_day=snapshot.once(archive.latest_profitability),
        stored_at=lambda: archive.events().select("received_at"),
        reconciled_at=lambda: expenses.get_valid_claims(
            archive.table("expense_raw")
        ).select("received_at"),
        now=now,
    )
    return snapshot.refresh(gauge_groups, Warehouse.at(archive.spark, warehouse))


def metrics_snapshot(
    spark: SparkSession,
    data_dir: str,
    now: datetime = period.GAUGES_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Overwrite and return the stored vehicle, earnings, profitability and freshness gauges."""
    return _refresh_gauges(Archive(spark, data_dir), now, warehouse).samples


def fleet_alerts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = period.GAUGES_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the alert rules breached by the local fleet's gauges at `now`, ignoring hold times.

    Rules whose gauges could not be computed are included with `evaluated` false and a null value.
    """
    archive = Archive(spark, data_dir)
    (samples, missing_metrics), rules = (
        _refresh_gauges(archive, now, warehouse),
        archive.rules(),
    )
    breaches = alerts.find_breaches(
        gauges.to_metric_samples(samples, LOCAL_SITE, now), rules
    )
    rule_results = union_all(
        [
            breaches.drop("site", "sampled_at"),
            alerts.find_unevaluated_rules(rules, missing_metrics),
        ]
    )
    return rule_results.selectExpr("*", "observed IS NOT NULL AS evaluated")


def _read_samples_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, data_dir)
    return archive.table("metric_samples"), archive.rules()


def alert_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert rule's value at every scrape and whether it breaches the threshold."""
    return alerts.evaluate_conditions(*_read_samples_and_rules(spark, data_dir))


def alert_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each alert as inactive, pending or firing at every scrape, applying hold times."""
    return alerts.evaluate(*_read_samples_and_rules(spark, data_dir))


def alert_messages(
    spark: SparkSession, data_dir: str, texts: str | None = None
) -> DataFrame:
    """Render the summary and description of each pending or firing alert at every scrape.

    `texts` is the path to a JSON Lines file of templates that replace the defaults.
    """
    active_alerts = alert_evaluation(spark, data_dir).filter(
        f"alert_state != '{alerts.INACTIVE}'"
    )
    return with_messages(active_alerts, load_alert_templates(spark, texts)).drop(
        "observed", "active_since"
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of fired alerts with their pending, firing and resolution times."""
    return alerts.find_firing_episodes(*_read_samples_and_rules(spark, data_dir))


def counter_rates(
    spark: SparkSession, data_dir: str, counter: str = series.REQUEST_COUNTER
) -> DataFrame:
    """Compute five-minute increases and rates for a scraped counter, handling counter resets."""
    return series.compute_counter_rates(
        Archive(spark, data_dir).table("metric_samples"), counter
    )


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each metric series to one row per minute."""
    return series.aggregate_per_minute(Archive(spark, data_dir).table("metric_samples"))
