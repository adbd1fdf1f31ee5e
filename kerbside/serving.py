"""Serving queries over the tables maintained by the streams and the daily close.

No query scans the event table, so latency does not grow with the event history. Results are
sorted for display.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kerbside.domain import IDLE_ALERT_MINUTES
from kerbside.jobs import snapshot
from kerbside.operators import alerts, reports, vehicles
from kerbside.operators.gauges import freshness as ages_at
from kerbside.operators.messages import with_messages
from kerbside.sources.rules import load_alert_templates
from kerbside.streaming.earnings import current_earnings
from kerbside.streaming.states import current_vehicles
from kerbside.warehouse import Warehouse


def _read_latest_days(warehouse: Warehouse, days: int = 1) -> DataFrame:
    table = warehouse.profitability
    return table.read(table.partitions()[-days:])


def utilization(warehouse: Warehouse) -> DataFrame:
    """Return current vehicle counts by status, idle ratio, trips and earnings for each zone."""
    utilization_df = vehicles.compute_utilization_from_states(
        current_vehicles(warehouse), warehouse.earnings.read()
    )
    return utilization_df.orderBy("zone")


def earnings(warehouse: Warehouse) -> DataFrame:
    """Return trips and earnings by zone and time of day; each trip counts once at its final fare."""
    return current_earnings(warehouse).orderBy("zone", "time_of_day")


def idle_vehicles(
    warehouse: Warehouse, threshold: float = IDLE_ALERT_MINUTES
) -> DataFrame:
    """Return vehicles that have been idle for more than `threshold` minutes, longest first."""
    idle_df = vehicles.find_idle_alerts_from_states(
        current_vehicles(warehouse), threshold
    )
    return idle_df.orderBy(desc("idle_minutes"), "vehicle_id")


def window_metrics(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Return the closed five-minute windows for `day` (default: the latest), newest first."""
    table = warehouse.fleet_metrics
    metrics_df = table.read([day] if day else table.partitions()[-1:])
    return metrics_df.orderBy(desc("window_start"), "zone")


def live_vehicles(warehouse: Warehouse) -> DataFrame:
    """Return each vehicle's latest state from the vehicle_state stream, longest idle first."""
    return current_vehicles(warehouse).orderBy(desc("idle_minutes"), "vehicle_id")


def live_earnings(warehouse: Warehouse) -> DataFrame:
    """Return earnings as stored by the fleet_earnings stream, before rounding to cents."""
    return warehouse.earnings.read().orderBy("zone", "time_of_day")


def profitability(
    warehouse: Warehouse, limit: int = reports.DEFAULT_LISTING_ROWS
) -> DataFrame:
    """Return the latest `limit` vehicle-days, where `limit` ranges from 1 to 100."""
    return reports.build_listing(
        _read_latest_days(warehouse, days=limit), limit
    ).orderBy("seq_no")


def attention(warehouse: Warehouse) -> DataFrame:
    """Return vehicle-days that need service, are at risk or made a loss, newest first."""
    flagged_df = reports.build_attention_list(warehouse.profitability.read())
    return flagged_df.orderBy(desc("report_date"), "vehicle_id")


def latest_report(warehouse: Warehouse) -> DataFrame:
    """The consolidated report of the latest reconciled day; no row if there is none."""
    return reports.build_consolidated_report(_read_latest_days(warehouse))


def latest_report_detail(warehouse: Warehouse) -> DataFrame:
    """Return the per-vehicle rows of the latest report, least profitable first."""
    return reports.build_report_detail(
        _read_latest_days(warehouse).orderBy(*reports.REPORT_ORDER)
    )


def freshness(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return the time elapsed since the last event write and the last reconciliation."""
    now = now or datetime.now(UTC)
    audit_logs = warehouse.event_receipts, warehouse.reconciliation_receipts
    return ages_at(*(audit_log.latest(now) for audit_log in audit_logs), now)


def gauges(
    warehouse: Warehouse,
    now: datetime | None = None,
    threshold: float = IDLE_ALERT_MINUTES,
) -> DataFrame:
    """Refresh and return the stored snapshot of all gauges."""
    gauge_groups = snapshot.kept_groups(warehouse, now or datetime.now(UTC), threshold)
    return snapshot.refresh(gauge_groups, warehouse).samples.orderBy(
        "metric", "label_set"
    )


def active_alerts(warehouse: Warehouse, texts: str | None = None) -> DataFrame:
    """Return firing then pending alerts, oldest first, each with a summary and a description.

    `texts` is the path to a JSON Lines file of templates to use instead of the defaults.
    """
    active_df = alerts.active(warehouse.alert_state.read())
    annotated_df = with_messages(
        active_df, load_alert_templates(warehouse.spark, texts)
    )
    return annotated_df.orderBy("alert_state", "active_since", *alerts.ALERT_KEY)
